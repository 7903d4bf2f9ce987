-- after: ingest_base
SELECT id FROM loaded
