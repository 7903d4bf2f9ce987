-- after: audit_base
, g AS (
  SELECT lot_number, vendor, item_number, inspector, inspection_date, count(*) AS rows, count(DISTINCT id) AS ids
  FROM branched WHERE branch = 1
  GROUP BY lot_number, vendor, item_number, inspector, inspection_date HAVING count(*) > 1
)
SELECT g.*, k.src_seq AS kept_src_seq
FROM g JOIN offline_kept k
  ON g.lot_number IS NOT DISTINCT FROM k.lot_number AND g.vendor IS NOT DISTINCT FROM k.vendor
 AND g.item_number IS NOT DISTINCT FROM k.item_number AND g.inspector IS NOT DISTINCT FROM k.inspector
 AND g.inspection_date IS NOT DISTINCT FROM k.inspection_date
