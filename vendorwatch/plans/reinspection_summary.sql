-- Re-inspection rows of the export per supplier name and result (DuckDB).
SELECT supplier_name, result, count(*) AS rows, count(DISTINCT inspection_number) AS inspections,
       min(date) AS first_date, max(date) AS last_date
FROM inspection_status
WHERE re_inspection = 'Yes'
GROUP BY 1, 2
