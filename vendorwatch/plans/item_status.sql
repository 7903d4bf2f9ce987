-- after: audit_base
SELECT item_key, CASE WHEN count(*) >= 5 THEN 'N' ELSE 'Y' END AS judge
FROM ranked_items WHERE position <= 5 AND results = 'A' GROUP BY item_key
