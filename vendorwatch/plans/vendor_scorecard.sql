-- after: audit_base
SELECT vendor, count(*) AS inspections,
       count(*) FILTER (WHERE results = 'A') AS passes,
       count(*) FILTER (WHERE results = 'R') AS rejects,
       count(*) FILTER (WHERE reject_code = 'Functional') AS functional,
       count(DISTINCT item_number) AS items,
       min(inspection_date) AS first_date, max(inspection_date) AS latest_date,
       (count(*) FILTER (WHERE results = 'R'))::DOUBLE / count(*) AS reject_rate
FROM deduped WHERE vendor IS NOT NULL GROUP BY vendor
