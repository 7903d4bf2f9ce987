-- Export rows that cannot become complete canonical inspections, with the rules they break.
SELECT s.*, list_filter([
    CASE WHEN date IS NULL THEN 'no_date' END,
    CASE WHEN result IS NULL OR result NOT IN ('PASS', 'FAIL') THEN 'unmapped_result' END,
    CASE WHEN manufacturing_year IS NULL OR manufacturing_month IS NULL
              OR manufacturing_month NOT BETWEEN 1 AND 12 THEN 'bad_manufacture_month' END,
    CASE WHEN part_number IS NULL OR length(trim(part_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = 0 THEN 'no_part' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM inspection_status s
WHERE date IS NULL OR result IS NULL OR result NOT IN ('PASS', 'FAIL')
   OR manufacturing_year IS NULL OR manufacturing_month IS NULL OR manufacturing_month NOT BETWEEN 1 AND 12
   OR part_number IS NULL OR length(trim(part_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = 0
