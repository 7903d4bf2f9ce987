-- The whole audit once per quarter's end, each time over the rows dated by then.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w
),
dates AS (
  SELECT last_day(DATE '2018-03-01' + to_months(CAST(3 * i AS INTEGER))) AS as_of FROM range(36) r(i)
),
pf AS (
  SELECT trim(upper(coalesce(p.material_number, 'nan')), ws.w) AS material, trim(upper(p.product_family), ws.w) AS family
  FROM product_family p, ws
  QUALIFY row_number() OVER (PARTITION BY material ORDER BY p.src_seq DESC) = 1
),
h AS (
  SELECT d.as_of, h.src_seq, h.id, h.lot_number, h.inspector, h.inspection_date, h.results, h.reject_code,
         trim(h.vendor, ws.w) AS vendor, trim(upper(coalesce(h.item_number, 'None')), ws.w) AS item_number,
         CASE WHEN starts_with(h.path, 'QIM') THEN 0 ELSE 1 END AS branch
  FROM inspection_history h JOIN dates d ON h.inspection_date <= d.as_of, ws
  WHERE h.results IN ('A', 'R')
),
deduped AS (
  SELECT * FROM (FROM h WHERE branch = 0 QUALIFY row_number() OVER (
    PARTITION BY as_of, id ORDER BY inspection_date, src_seq DESC) = 1)
  UNION ALL
  SELECT * FROM (FROM h WHERE branch = 1 QUALIFY row_number() OVER (
    PARTITION BY as_of, lot_number, vendor, item_number, inspector, inspection_date ORDER BY id NULLS FIRST, src_seq DESC) = 1)
),
keyed AS (
  SELECT d.*, d.item_number || coalesce(vendor, 'None') AS item_key,
         coalesce(pf.family, 'nan') || coalesce(vendor, 'None') AS family_key
  FROM deduped d LEFT JOIN pf ON pf.material = d.item_number
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY as_of, item_key ORDER BY inspection_date DESC, branch, id DESC NULLS LAST, src_seq) AS in_item,
         row_number() OVER (PARTITION BY as_of, family_key ORDER BY inspection_date DESC, branch, id DESC NULLS LAST, src_seq) AS in_family
  FROM keyed
),
timeline AS (
  SELECT as_of, vendor, item_number, inspection_date, branch, id, src_seq FROM deduped
  UNION ALL
  SELECT d.as_of, h.vendor, h.item_number, h.inspection_date, 2, NULL, h.src_seq
  FROM inspection_history h JOIN dates d ON h.inspection_date <= d.as_of WHERE h.results IN ('G', 'W')
),
gaps AS (
  SELECT as_of, vendor,
         row_number() OVER w AS position,
         date_diff('day', inspection_date, coalesce(lag(inspection_date) OVER w, as_of)) AS gap
  FROM timeline WHERE vendor IS NOT NULL
  WINDOW w AS (PARTITION BY as_of, vendor ORDER BY inspection_date DESC, branch, id DESC NULLS LAST, src_seq)
),
entries AS (
  SELECT as_of, 'items' AS report, CASE WHEN count(*) >= 5 THEN 'N' ELSE 'Y' END AS judge
  FROM ranked WHERE in_item <= 5 AND results = 'A' GROUP BY as_of, item_key
  UNION ALL
  SELECT as_of, 'product_family', CASE WHEN count(*) >= 5 THEN 'N' ELSE 'Y' END
  FROM ranked WHERE in_family <= 5 AND results = 'A' GROUP BY as_of, family_key
  UNION ALL
  SELECT as_of, 'rek_key', NULL FROM ranked WHERE in_item <= 5 AND reject_code = 'Functional' GROUP BY as_of, item_key
  UNION ALL
  SELECT as_of, 'overdue', NULL FROM gaps WHERE position < 5 AND gap > 90 GROUP BY as_of, vendor
  UNION ALL
  SELECT as_of, 'unNewItem', NULL FROM deduped
  WHERE vendor IS NOT NULL AND inspection_date > as_of - 1825 GROUP BY as_of, vendor, item_number HAVING count(*) >= 5
  UNION ALL
  SELECT as_of, 'overdue_6month', NULL FROM timeline WHERE vendor IS NOT NULL AND item_number IS NOT NULL
  GROUP BY as_of, vendor, item_number HAVING date_diff('day', max(inspection_date), as_of) > 180
)
SELECT as_of, report, judge, count(*) AS entries FROM entries GROUP BY ALL
