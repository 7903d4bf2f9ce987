-- after: audit_base
SELECT vendor, CAST(date_trunc('month', inspection_date) AS DATE) AS month, count(*) AS inspections,
       count(*) FILTER (WHERE results = 'R') AS rejects,
       (count(*) FILTER (WHERE results = 'R'))::DOUBLE / count(*) AS reject_rate
FROM deduped WHERE vendor IS NOT NULL AND inspection_date IS NOT NULL GROUP BY 1, 2
