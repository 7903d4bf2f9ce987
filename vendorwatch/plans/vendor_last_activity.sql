-- after: audit_base
SELECT vendor, count(*) AS rows, max(inspection_date) AS latest_date,
       CAST(date_diff('day', max(inspection_date), DATE '2027-01-01') AS INTEGER) AS days_idle
FROM timeline WHERE vendor IS NOT NULL GROUP BY vendor
