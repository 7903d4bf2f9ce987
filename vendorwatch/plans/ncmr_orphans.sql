-- Defect report numbers that no export row refers to.
SELECT ncmr_number, count(*) AS reports FROM ncmr
WHERE ncmr_number IS NOT NULL
  AND ncmr_number NOT IN (SELECT ncmr_number FROM inspection_status WHERE ncmr_number IS NOT NULL)
GROUP BY ncmr_number
