-- Defect reports per stored workflow phase and normalised disposition.
SELECT current_phase,
       CASE WHEN disposition_type IN ('Return to Supplier', 'Accept As Is') THEN disposition_type
            WHEN disposition_type = 'Forward to QA' THEN 'Accept As Is' ELSE 'unknown' END AS disposition_type,
       count(*) AS reports, count(DISTINCT ncmr_number) AS numbers
FROM ncmr GROUP BY 1, 2
