-- after: ingest_base
, e AS (SELECT ncmr_number, count(*) AS export_rows FROM eligible GROUP BY ncmr_number),
r AS (SELECT ncmr_number, count(*) AS reports FROM clean GROUP BY ncmr_number HAVING count(*) > 1)
SELECT r.ncmr_number, r.reports, e.export_rows, r.reports * e.export_rows AS output_rows
FROM r JOIN e ON r.ncmr_number IS NOT DISTINCT FROM e.ncmr_number
