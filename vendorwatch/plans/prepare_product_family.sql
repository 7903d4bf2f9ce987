-- after: audit_base
SELECT material_number, product_family FROM pf
