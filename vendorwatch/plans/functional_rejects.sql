-- after: audit_base
SELECT DISTINCT item_key FROM ranked_items WHERE position <= 5 AND reject_code = 'Functional'
