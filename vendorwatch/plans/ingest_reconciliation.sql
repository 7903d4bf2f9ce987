-- after: ingest_base
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY inspection_number, po_number, lot_number, supplier_number,
         supplier_name, division, date, inspector_name, manufacturing_year, manufacturing_month, part_number,
         total_quantity_received, result, re_inspection, ncmr_number, shipping_destination) AS copy_no
  FROM inspection_status
),
outcomes AS (
  SELECT CASE
    WHEN re_inspection = 'Yes' THEN 're_inspection'
    WHEN date IS NULL OR date < DATE '2022-01-01' THEN 'before_start'
    WHEN inspection_number IS NULL OR inspection_number <= 93995 THEN 'at_or_below_mark'
    WHEN copy_no > 1 THEN 'duplicate'
    WHEN inspection_number IN (SELECT id FROM loaded) THEN 'already_loaded'
    WHEN inspection_number IN (7923, 1, 125824) THEN 'excluded_id'
    WHEN regexp_matches(coalesce(inspector_name, ''), 'Test Account|Training Login') AND inspector_name IS NOT NULL THEN 'excluded_inspector'
    ELSE 'new' END AS outcome
  FROM numbered
),
names(outcome) AS (
  VALUES ('re_inspection'), ('before_start'), ('at_or_below_mark'), ('duplicate'),
         ('already_loaded'), ('excluded_id'), ('excluded_inspector'), ('new')
)
SELECT n.outcome, CAST(count(o.outcome) AS BIGINT) AS rows
FROM names n LEFT JOIN outcomes o ON o.outcome = n.outcome GROUP BY n.outcome
