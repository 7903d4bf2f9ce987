-- after: audit_base
SELECT * FROM enriched
