-- Monthly inspections and rejects per vendor over the whole history read in
-- src_seq order, leaving out rows dated more than 30 days before the newest
-- counted row with a smaller src_seq (DuckDB over the stored tables).
WITH ws AS (
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w
),
counted AS (
  SELECT h.src_seq, trim(h.vendor, ws.w) AS vendor, h.inspection_date, h.results
  FROM inspection_history h, ws
  WHERE h.results IN ('A', 'R') AND h.inspection_date IS NOT NULL AND trim(h.vendor, ws.w) IS NOT NULL
),
prior AS (
  SELECT *, max(inspection_date) OVER (ORDER BY src_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM counted
)
SELECT vendor,
       CAST(date_trunc('month', inspection_date) AS DATE) AS month,
       count(*) AS inspections,
       count(*) FILTER (WHERE results = 'R') AS rejects
FROM prior
WHERE newest_before IS NULL OR inspection_date >= newest_before - INTERVAL 30 DAY
GROUP BY 1, 2
