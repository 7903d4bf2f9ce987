-- after: audit_base
, items AS (
  SELECT item_key, CASE WHEN count(*) >= 5 THEN 'N' ELSE 'Y' END AS judge
  FROM ranked_items WHERE position <= 5 AND results = 'A' GROUP BY item_key
),
rek AS (SELECT DISTINCT item_key FROM ranked_items WHERE position <= 5 AND reject_code = 'Functional'),
gaps AS (
  SELECT vendor, position,
         CASE WHEN position = 1 THEN date_diff('day', inspection_date, DATE '2027-01-01')
              ELSE date_diff('day', inspection_date, lag(inspection_date) OVER (PARTITION BY vendor ORDER BY position)) END AS gap
  FROM ranked_vendors
),
overdue AS (SELECT vendor FROM gaps WHERE gap > 90 GROUP BY vendor HAVING min(position) < 5),
est AS (
  SELECT vendor, item_number FROM deduped
  WHERE inspection_date > DATE '2027-01-01' - INTERVAL 1825 DAY AND vendor IS NOT NULL
  GROUP BY vendor, item_number HAVING count(*) >= 5
),
newest AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor, item_number
    ORDER BY inspection_date DESC NULLS LAST, branch, CASE WHEN branch < 2 THEN id END DESC NULLS LAST, src_seq) AS rn
  FROM timeline WHERE vendor IS NOT NULL AND item_number IS NOT NULL
),
stale AS (SELECT vendor, item_number FROM newest WHERE rn = 1 AND date_diff('day', inspection_date, DATE '2027-01-01') > 180),
pairs AS (SELECT DISTINCT vendor, item_number, item_number || vendor AS item_key FROM deduped WHERE vendor IS NOT NULL)
SELECT p.vendor, p.item_number, p.item_key, i.judge,
       p.item_key IN (SELECT item_key FROM rek) AS functional_reject,
       p.vendor IN (SELECT vendor FROM overdue) AS vendor_overdue,
       EXISTS (SELECT 1 FROM est e WHERE e.vendor = p.vendor AND e.item_number = p.item_number) AS established,
       EXISTS (SELECT 1 FROM stale s WHERE s.vendor = p.vendor AND s.item_number = p.item_number) AS stale
FROM pairs p LEFT JOIN items i ON i.item_key = p.item_key
