WITH deliveries AS (
  SELECT *,
         struct_pack(repeats_number, re_inspection, date, supplier_number, supplier_name, part_number, lot_number,
                     inspector_name, total_quantity_received, result, defect_code) AS content,
         row_number() OVER (PARTITION BY inspection_number ORDER BY feed_seq DESC) AS newest,
         first_value(result) OVER (PARTITION BY inspection_number ORDER BY feed_seq) AS first_result
  FROM inspection_feed
),
changes AS (
  SELECT *, lag(content) OVER w IS DISTINCT FROM content AS changed
  FROM deliveries WINDOW w AS (PARTITION BY inspection_number ORDER BY feed_seq)
),
counted AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY inspection_number) AS versions FROM changes
)
SELECT inspection_number, feed_seq, file_name, delivered_at, repeats_number, re_inspection, date, supplier_number,
       supplier_name, part_number, lot_number, inspector_name, total_quantity_received, result, defect_code,
       first_result, versions
FROM counted WHERE newest = 1
