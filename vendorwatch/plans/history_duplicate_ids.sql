-- Online inspection numbers stored more than once, with their date spread.
SELECT id, count(*) AS rows, count(DISTINCT inspection_date) AS dates,
       min(inspection_date) AS first_date, max(inspection_date) AS last_date
FROM inspection_history WHERE id IS NOT NULL AND starts_with(path, 'QIM')
GROUP BY id HAVING count(*) > 1
