-- after: audit_base
SELECT item_key, CAST(position AS INTEGER) AS position, src_seq, inspection_date, results, reject_code
FROM ranked_items WHERE position <= 5
