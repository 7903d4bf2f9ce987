-- after: audit_base
SELECT * FROM timeline
