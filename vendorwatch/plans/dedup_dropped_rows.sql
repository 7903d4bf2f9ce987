-- after: audit_base
, all_ranked AS (
  SELECT src_seq, branch, id, inspection_date,
         first_value(src_seq) OVER (PARTITION BY id ORDER BY inspection_date ASC NULLS FIRST, src_seq DESC) AS kept_src_seq
  FROM branched WHERE branch = 0
  UNION ALL
  SELECT src_seq, branch, id, inspection_date,
         first_value(src_seq) OVER (PARTITION BY lot_number, vendor, item_number, inspector, inspection_date
                                    ORDER BY id ASC NULLS FIRST, src_seq DESC) AS kept_src_seq
  FROM branched WHERE branch = 1
)
SELECT src_seq, CAST(branch AS INTEGER) AS branch, id, inspection_date, kept_src_seq
FROM all_ranked WHERE src_seq <> kept_src_seq
