-- after: audit_base
, per AS (
  SELECT material_number, count(DISTINCT product_family) + max(CASE WHEN product_family IS NULL THEN 1 ELSE 0 END) AS families
  FROM pf_norm GROUP BY material_number
)
SELECT per.material_number, CAST(per.families AS BIGINT) AS families, pf.product_family AS kept_family
FROM per JOIN pf ON pf.material_number = per.material_number WHERE per.families > 1
