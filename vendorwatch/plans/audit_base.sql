-- Shared steps of the audit, for DuckDB over the stored tables:
-- normalised family sheet, enriched and de-duplicated inspections, timeline.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w
),
pf_norm AS (
  SELECT p.src_seq,
         trim(upper(coalesce(CAST(p.material_number AS VARCHAR), 'nan')), ws.w) AS material_number,
         trim(upper(p.product_family), ws.w) AS product_family
  FROM product_family p, ws
),
pf AS (
  SELECT material_number, product_family
  FROM (SELECT *, row_number() OVER (PARTITION BY material_number ORDER BY src_seq DESC) AS rn FROM pf_norm)
  WHERE rn = 1
),
h_norm AS (
  SELECT h.src_seq, h.id, h.po_number, h.lot_number, h.vendor_code,
         trim(h.vendor, ws.w) AS vendor, h.division, h.inspection_date, h.inspector,
         trim(upper(coalesce(h.item_number, 'None')), ws.w) AS item_number,
         h.results, h.reject_code, h.path
  FROM inspection_history h, ws
  WHERE h.results IN ('A', 'R')
),
enriched AS (
  SELECT h.*, pf.product_family,
         h.item_number || coalesce(h.vendor, 'None') AS item_key,
         coalesce(pf.product_family, 'nan') || coalesce(h.vendor, 'None') AS product_family_key
  FROM h_norm h LEFT JOIN pf ON h.item_number = pf.material_number
),
branched AS (
  SELECT *, CASE WHEN starts_with(path, 'QIM') THEN 0 ELSE 1 END AS branch FROM enriched
),
online_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY inspection_date ASC NULLS FIRST, src_seq DESC) AS rn
    FROM branched WHERE branch = 0)
  WHERE rn = 1
),
offline_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY lot_number, vendor, item_number, inspector, inspection_date
      ORDER BY id ASC NULLS FIRST, src_seq DESC) AS rn
    FROM branched WHERE branch = 1)
  WHERE rn = 1
),
deduped AS (
  SELECT * FROM online_kept UNION ALL SELECT * FROM offline_kept
),
timeline AS (
  SELECT * FROM deduped
  UNION ALL
  SELECT src_seq, id, po_number, lot_number, vendor_code, vendor, division, inspection_date, inspector,
         item_number, results, reject_code, path, NULL, NULL, NULL, 2
  FROM inspection_history WHERE results IN ('G', 'W')
),
ranked_items AS (
  SELECT *, row_number() OVER (
    PARTITION BY item_key
    ORDER BY inspection_date DESC NULLS LAST, branch, CASE WHEN branch < 2 THEN id END DESC NULLS LAST, src_seq) AS position
  FROM deduped
),
ranked_families AS (
  SELECT *, row_number() OVER (
    PARTITION BY product_family_key
    ORDER BY inspection_date DESC NULLS LAST, branch, CASE WHEN branch < 2 THEN id END DESC NULLS LAST, src_seq) AS position
  FROM deduped
),
ranked_vendors AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor
    ORDER BY inspection_date DESC NULLS LAST, branch, CASE WHEN branch < 2 THEN id END DESC NULLS LAST, src_seq) AS position
  FROM timeline WHERE vendor IS NOT NULL
)
