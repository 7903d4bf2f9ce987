-- after: ingest_base
SELECT * FROM clean
