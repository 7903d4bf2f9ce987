-- after: ingest_base
SELECT * FROM online
