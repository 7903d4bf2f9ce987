WITH RECURSIVE current_rows AS (
  SELECT * FROM inspection_feed QUALIFY row_number() OVER (PARTITION BY inspection_number ORDER BY feed_seq DESC) = 1
),
chain AS (
  SELECT inspection_number AS head, inspection_number AS number
  FROM current_rows
  WHERE result = 'FAIL' AND re_inspection IS DISTINCT FROM 'Yes'
    AND (repeats_number IS NULL OR repeats_number NOT IN (SELECT inspection_number FROM current_rows))
  UNION ALL
  SELECT c.head, r.inspection_number FROM chain c JOIN current_rows r ON r.repeats_number = c.number
),
ranked AS (
  SELECT c.head, r.inspection_number AS final_number, r.result AS final_result, r.date AS final_date,
         count(*) OVER (PARTITION BY c.head) - 1 AS repeats,
         row_number() OVER (PARTITION BY c.head ORDER BY r.date DESC NULLS LAST, r.inspection_number DESC) AS rn
  FROM chain c JOIN current_rows r ON r.inspection_number = c.number
)
SELECT f.inspection_number, f.supplier_number, f.part_number, f.lot_number, k.repeats, k.final_number, k.final_result,
       CAST(date_diff('day', f.date, k.final_date) AS INTEGER) AS days_open
FROM ranked k JOIN current_rows f ON f.inspection_number = k.head
WHERE k.rn = 1
