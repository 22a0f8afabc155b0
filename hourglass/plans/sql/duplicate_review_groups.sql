-- Groups of identical raw rows: first row id, size and all member ids.
SELECT min(row_id) AS first_row_id, count(*) AS copies, list(row_id ORDER BY row_id) AS row_ids
FROM reviews GROUP BY username, product_id, text, hours, early_access, date, products, page_order, page, found_funny, compensation HAVING count(*) > 1
