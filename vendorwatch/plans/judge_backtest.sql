-- after: audit_base
, judged AS (
  SELECT inspection_date, results,
         coalesce(sum(CASE WHEN results = 'A' THEN 1 ELSE 0 END) OVER (
           PARTITION BY item_key ORDER BY position ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), 0) AS passes
  FROM ranked_items
)
SELECT CAST(year(inspection_date) AS INTEGER) AS year,
       CASE WHEN passes = 5 THEN 'N' WHEN passes > 0 THEN 'Y' END AS judge_before,
       count(*) AS inspections, count(*) FILTER (results = 'R') AS rejects,
       count(*) FILTER (results = 'R') / count(*) AS reject_rate
FROM judged GROUP BY 1, 2
