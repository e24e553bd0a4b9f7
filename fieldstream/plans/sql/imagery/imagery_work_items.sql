WITH $vendor
SELECT * FROM work_items
