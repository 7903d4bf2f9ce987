-- after: audit_base
SELECT vendor, item_number, count(*) AS size, item_number || vendor AS new_item
FROM deduped WHERE inspection_date > DATE '2027-01-01' - INTERVAL 1825 DAY AND vendor IS NOT NULL
GROUP BY vendor, item_number HAVING count(*) >= 5
