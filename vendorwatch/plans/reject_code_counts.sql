-- after: audit_base
SELECT vendor, reject_code, count(*) AS rejects
FROM deduped WHERE results = 'R' AND vendor IS NOT NULL GROUP BY vendor, reject_code
