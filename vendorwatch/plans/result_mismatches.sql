-- Inspection numbers whose exported result disagrees with the stored online result.
SELECT DISTINCT s.inspection_number AS id, s.result AS export_result, h.results AS stored_results
FROM inspection_status s JOIN inspection_history h ON s.inspection_number = h.id
WHERE starts_with(h.path, 'QIM')
  AND (CASE s.result WHEN 'PASS' THEN 'A' WHEN 'FAIL' THEN 'R' END) IS DISTINCT FROM h.results
