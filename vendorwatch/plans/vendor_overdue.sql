-- after: audit_base
, gaps AS (
  SELECT vendor, position, inspection_date,
         CAST(CASE WHEN position = 1 THEN date_diff('day', inspection_date, DATE '2027-01-01')
              ELSE date_diff('day', inspection_date, lag(inspection_date) OVER (PARTITION BY vendor ORDER BY position)) END AS INTEGER) AS gap
  FROM ranked_vendors
),
first_gap AS (
  SELECT vendor, min(position) AS p FROM gaps WHERE gap > 90 GROUP BY vendor
)
SELECT g.vendor, g.gap AS time_diff, g.inspection_date AS gap_date, l.inspection_date AS latest_date,
       CAST(g.position AS INTEGER) AS position
FROM first_gap f
JOIN gaps g ON g.vendor = f.vendor AND g.position = f.p
JOIN gaps l ON l.vendor = f.vendor AND l.position = 1
WHERE f.p < 5
