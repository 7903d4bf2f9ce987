-- Shared steps of the ingest, for DuckDB over the stored tables: live defect
-- reports, eligible export rows, canonical online rows, stored ids, new rows.
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w
),
clean AS (
  SELECT ncmr_number, description, defect_code, disposition_type, current_phase,
         ncmr_number || ',' || disposition_type || ',' || defect_code AS comments
  FROM (
    SELECT ncmr_number, description,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(defect_code,
             '.*Functional.*', 'Functional', 'g'),
             '.*Dimensional.*', 'Dimensional', 'g'),
             '.*Foreign Particulate.*', 'Foreign Particulate', 'g'),
             '.*Packaging/Labeling.*', 'Labeling', 'g'),
             '.*Visual.*', 'Visual', 'g') AS defect_code,
           CASE WHEN disposition_type IN ('Return to Supplier', 'Accept As Is') THEN disposition_type
                WHEN disposition_type = 'Forward to QA' THEN 'Accept As Is'
                ELSE 'unknown' END AS disposition_type,
           current_phase
    FROM ncmr
    WHERE current_phase IN ('Completed', 'Functional Review', 'Clinical Review', 'Disposition', 'Verification')
  )
),
eligible AS (
  SELECT DISTINCT * FROM inspection_status
  WHERE re_inspection IS DISTINCT FROM 'Yes' AND date >= DATE '2022-01-01' AND inspection_number > 93995
),
online AS (
  SELECT e.inspection_number AS id, e.po_number, e.lot_number, e.supplier_number AS vendor_code,
         e.supplier_name AS vendor, CAST(NULL AS VARCHAR) AS factory,
         replace(e.division, 'Division ', '') AS division, e.date AS inspection_date,
         e.inspector_name AS inspector,
         CASE WHEN e.manufacturing_year BETWEEN 1 AND 9999 AND e.manufacturing_month BETWEEN 1 AND 12
              THEN make_date(e.manufacturing_year, e.manufacturing_month, 1) END AS manufacture_date,
         e.part_number AS item_number, e.total_quantity_received AS qty_ea,
         CASE e.result WHEN 'PASS' THEN 'A' WHEN 'FAIL' THEN 'R' END AS results,
         c.defect_code AS reject_code, c.description AS reject_description, c.comments,
         CAST(NULL AS TIMESTAMP) AS created, CAST(NULL AS VARCHAR) AS created_by,
         CAST(NULL AS TIMESTAMP) AS modified, CAST(NULL AS VARCHAR) AS modified_by,
         'QIM' AS path, e.shipping_destination, c.current_phase
  FROM eligible e LEFT JOIN clean c ON e.ncmr_number IS NOT DISTINCT FROM c.ncmr_number
),
loaded AS (
  SELECT DISTINCT id FROM inspection_history
  WHERE path = 'QIM' AND inspection_date >= DATE '2022-01-01' AND id IS NOT NULL
),
combined AS (
  SELECT * FROM online o WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.id = o.id)
  UNION ALL
  SELECT id, po_number, lot_number, vendor_code, vendor, factory, division, inspection_date, inspector,
         manufacture_date, item_number, qty_ea, results, reject_code, reject_description, comments,
         CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR),
         path, shipping_destination, CAST(NULL AS VARCHAR)
  FROM offline_inspections
),
new_rows AS (
  SELECT c.id, trim(c.po_number, ws.w) AS po_number, c.lot_number, c.vendor_code, c.vendor, c.factory,
         c.division, c.inspection_date, c.inspector, c.manufacture_date,
         CASE WHEN regexp_full_match(trim(c.item_number, ws.w), '[0-9]{1,4}')
              THEN lpad(trim(c.item_number, ws.w), 5, '0') ELSE trim(c.item_number, ws.w) END AS item_number,
         c.qty_ea, c.results,
         CASE WHEN c.results = 'A' THEN NULL ELSE c.reject_code END AS reject_code,
         c.reject_description, c.comments, c.created, c.created_by, c.modified, c.modified_by,
         c.path, c.shipping_destination, c.current_phase
  FROM combined c, ws
  WHERE (c.id IS NULL OR c.id NOT IN (7923, 1, 125824))
    AND (c.inspector IS NULL OR NOT regexp_matches(c.inspector, 'Test Account|Training Login'))
)
