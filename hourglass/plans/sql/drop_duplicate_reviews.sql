-- Raw rows without repeats: the smallest row_id of each group of identical rows.
SELECT * FROM reviews
QUALIFY row_number() OVER (PARTITION BY username, product_id, text, hours, early_access, date, products, page_order, page, found_funny, compensation ORDER BY row_id) = 1
