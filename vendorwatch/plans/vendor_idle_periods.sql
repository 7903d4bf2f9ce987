-- after: audit_base
, d AS (SELECT DISTINCT vendor, inspection_date FROM timeline WHERE vendor IS NOT NULL AND inspection_date IS NOT NULL),
p AS (
  SELECT vendor, inspection_date AS idle_from,
         coalesce(lead(inspection_date) OVER (PARTITION BY vendor ORDER BY inspection_date), DATE '2027-01-01') AS idle_to
  FROM d
)
SELECT vendor, idle_from, idle_to, CAST(date_diff('day', idle_from, idle_to) AS INTEGER) AS idle_days
FROM p WHERE date_diff('day', idle_from, idle_to) > 90
