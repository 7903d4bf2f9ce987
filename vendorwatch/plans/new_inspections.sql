-- after: ingest_base
SELECT * FROM new_rows
