-- after: audit_base
SELECT vendor, item_number, count(*) AS rows FROM enriched WHERE product_family IS NULL GROUP BY vendor, item_number
