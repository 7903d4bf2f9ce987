-- after: audit_base
, first_r AS (SELECT item_key, min(position) AS p FROM ranked_items WHERE results = 'R' GROUP BY item_key)
SELECT r.item_key, CAST(coalesce(min(f.p) - 1, count(*)) AS INTEGER) AS streak, count(*) AS rows
FROM ranked_items r LEFT JOIN first_r f ON f.item_key = r.item_key
GROUP BY r.item_key
