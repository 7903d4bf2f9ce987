-- after: audit_base
SELECT src_seq, vendor, CAST(position AS INTEGER) AS position,
       CAST(CASE WHEN position = 1 THEN date_diff('day', inspection_date, DATE '2027-01-01')
            ELSE date_diff('day', inspection_date, lag(inspection_date) OVER (PARTITION BY vendor ORDER BY position)) END AS INTEGER) AS gap_days
FROM ranked_vendors
