-- after: audit_base
, r AS (
  SELECT *, row_number() OVER (
      PARTITION BY vendor, item_number
      ORDER BY inspection_date DESC NULLS LAST, branch, CASE WHEN branch < 2 THEN id END DESC NULLS LAST, src_seq) AS rn,
    count(*) OVER (PARTITION BY vendor, item_number) AS rows
  FROM timeline WHERE vendor IS NOT NULL AND item_number IS NOT NULL
)
SELECT vendor, item_number, rows, id, inspection_date, results, CAST(branch AS INTEGER) AS branch,
       CAST(date_diff('day', inspection_date, DATE '2027-01-01') AS INTEGER) AS days_since
FROM r WHERE rn = 1
