-- after: audit_base
SELECT product_family_key, CASE WHEN count(*) >= 5 THEN 'N' ELSE 'Y' END AS judge
FROM ranked_families WHERE position <= 5 AND results = 'A' GROUP BY product_family_key
