-- The history's input order and the twelve columns the audit reads.
SELECT src_seq, id, po_number, lot_number, vendor_code, vendor, division, inspection_date, inspector,
       item_number, results, reject_code, path
FROM inspection_history
