-- after: audit_base
SELECT inspector, CAST(date_trunc('month', inspection_date) AS DATE) AS month, count(*) AS inspections,
       count(*) FILTER (WHERE results = 'R') AS rejects
FROM deduped WHERE inspection_date IS NOT NULL GROUP BY 1, 2
