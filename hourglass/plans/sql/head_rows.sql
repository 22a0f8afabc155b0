-- The first 1000 raw rows in file order.
SELECT * FROM reviews ORDER BY row_id LIMIT 1000
