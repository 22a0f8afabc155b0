-- Rows belonging to a group of identical rows (all columns but row_id), and the groups.
WITH g AS (
  SELECT count(*) AS copies FROM reviews GROUP BY username, product_id, text, hours, early_access, date, products, page_order, page, found_funny, compensation HAVING count(*) > 1
)
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS duplicate_rows, count(*) AS groups FROM g
