-- Typed export rows from raw workbook rows: header on row 6, blank rows skipped.
WITH r AS (
  SELECT DISTINCT ON (file_name, row_number) file_name, row_number, cells FROM sheet_rows
),
h AS (SELECT file_name, cells AS header FROM r WHERE row_number = 6),
d AS (
  SELECT r.file_name, r.row_number, r.cells, h.header
  FROM r LEFT JOIN h ON h.file_name = r.file_name
  WHERE r.row_number > 6
    AND NOT coalesce(list_bool_and(list_transform(r.cells, lambda x: x IS NULL OR x = '')), true)
),
v AS (
  SELECT file_name, row_number,
         nullif(cells[list_position(header, 'Inspection Number')], '') AS inspection_number,
         nullif(cells[list_position(header, 'PO Number')], '') AS po_number,
         nullif(cells[list_position(header, 'Lot Number')], '') AS lot_number,
         nullif(cells[list_position(header, 'Supplier Number')], '') AS supplier_number,
         nullif(cells[list_position(header, 'Supplier Name')], '') AS supplier_name,
         nullif(cells[list_position(header, 'Division')], '') AS division,
         nullif(cells[list_position(header, 'Date')], '') AS date,
         nullif(cells[list_position(header, 'Inspector Name')], '') AS inspector_name,
         nullif(cells[list_position(header, 'Manufacturing Year')], '') AS manufacturing_year,
         nullif(cells[list_position(header, 'Manufacturing Month')], '') AS manufacturing_month,
         nullif(cells[list_position(header, 'Part Number')], '') AS part_number,
         nullif(cells[list_position(header, 'Total Quantity Received')], '') AS total_quantity_received,
         nullif(cells[list_position(header, 'Result')], '') AS result,
         nullif(cells[list_position(header, 'Re-Inspection')], '') AS re_inspection,
         nullif(cells[list_position(header, 'NCMR Number')], '') AS ncmr_number,
         nullif(cells[list_position(header, 'Shipping Destination')], '') AS shipping_destination
  FROM d
)
SELECT file_name, row_number,
       TRY_CAST(regexp_extract(inspection_number, '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT) AS inspection_number,
       po_number, lot_number, supplier_number, supplier_name, division,
       coalesce(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END,
                DATE '1899-12-30' + TRY_CAST(regexp_extract(date, '^(-?[0-9]+)(\.0+)?$', 1) AS INTEGER)) AS date,
       inspector_name,
       TRY_CAST(regexp_extract(manufacturing_year, '^(-?[0-9]+)(\.0+)?$', 1) AS INTEGER) AS manufacturing_year,
       TRY_CAST(regexp_extract(manufacturing_month, '^(-?[0-9]+)(\.0+)?$', 1) AS INTEGER) AS manufacturing_month,
       part_number,
       TRY_CAST(regexp_extract(total_quantity_received, '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT) AS total_quantity_received,
       result, re_inspection, ncmr_number, shipping_destination
FROM v
