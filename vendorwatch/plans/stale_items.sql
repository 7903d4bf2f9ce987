-- after: audit_base
, newest AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor, item_number
    ORDER BY inspection_date DESC NULLS LAST, branch, CASE WHEN branch < 2 THEN id END DESC NULLS LAST, src_seq) AS rn
  FROM timeline WHERE vendor IS NOT NULL AND item_number IS NOT NULL
)
SELECT id, vendor, item_number, inspection_date,
       CAST(date_diff('day', inspection_date, DATE '2027-01-01') AS INTEGER) AS days_difference,
       true AS overdue, item_number || vendor AS key
FROM newest WHERE rn = 1 AND date_diff('day', inspection_date, DATE '2027-01-01') > 180
