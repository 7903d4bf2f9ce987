-- after: ingest_base
SELECT CAST(coalesce(max(id), 93995) AS BIGINT) AS mark, count(*) AS online_rows FROM new_rows WHERE path = 'QIM'
