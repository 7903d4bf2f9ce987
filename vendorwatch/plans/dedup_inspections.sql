-- after: audit_base
SELECT * FROM deduped
