-- Whether each required column exists in the review table.
SELECT r.column_name AS "column", EXISTS (
         SELECT 1 FROM information_schema.columns c
         WHERE c.table_name = 'reviews' AND c.column_name = r.column_name) AS present
FROM (VALUES ('hours'), ('early_access'), ('text')) AS r(column_name)
