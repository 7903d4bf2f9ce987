-- Days from manufacture to inspection per trimmed vendor (DuckDB).
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w
),
aged AS (
  SELECT trim(h.vendor, ws.w) AS vendor, date_diff('day', h.manufacture_date, h.inspection_date) AS age
  FROM inspection_history h, ws
  WHERE h.results IN ('A', 'R') AND h.manufacture_date IS NOT NULL AND h.inspection_date IS NOT NULL
)
SELECT vendor, count(*) AS rows, avg(age) AS mean_age_days, max(age) AS max_age_days,
       count(*) FILTER (WHERE age < 0) AS inspected_before_manufacture
FROM aged
WHERE vendor IS NOT NULL
GROUP BY 1
