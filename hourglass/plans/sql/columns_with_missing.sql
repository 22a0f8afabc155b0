-- Columns with NULLs after stripping and blank/NaN to NULL, with how many rows miss each.
WITH stripped AS (
  SELECT row_id, regexp_replace(username, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS username, regexp_replace(product_id, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS product_id,
         regexp_replace(text, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text, hours, early_access, regexp_replace(date, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS date, products,
         page_order, page, found_funny, regexp_replace(compensation, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS compensation
  FROM reviews
), normalized AS (
  SELECT row_id, nullif(username, '') AS username, nullif(product_id, '') AS product_id,
         nullif(text, '') AS text, CASE WHEN isnan(hours) THEN NULL ELSE hours END AS hours, early_access, nullif(date, '') AS date,
         CASE WHEN isnan(products) THEN NULL ELSE products END AS products, page_order, page, CASE WHEN isnan(found_funny) THEN NULL ELSE found_funny END AS found_funny,
         nullif(compensation, '') AS compensation
  FROM stripped
), cleaned AS (
  SELECT * FROM normalized WHERE hours IS NOT NULL AND early_access IS NOT NULL AND text IS NOT NULL
), per_column AS (
  SELECT 'username' AS "column", count(*) FILTER (WHERE username IS NULL) AS missing_rows FROM normalized
  UNION ALL SELECT 'product_id' AS "column", count(*) FILTER (WHERE product_id IS NULL) AS missing_rows FROM normalized
  UNION ALL SELECT 'text' AS "column", count(*) FILTER (WHERE text IS NULL) AS missing_rows FROM normalized
  UNION ALL SELECT 'hours' AS "column", count(*) FILTER (WHERE hours IS NULL) AS missing_rows FROM normalized
  UNION ALL SELECT 'early_access' AS "column", count(*) FILTER (WHERE early_access IS NULL) AS missing_rows FROM normalized
  UNION ALL SELECT 'date' AS "column", count(*) FILTER (WHERE date IS NULL) AS missing_rows FROM normalized
  UNION ALL SELECT 'products' AS "column", count(*) FILTER (WHERE products IS NULL) AS missing_rows FROM normalized
  UNION ALL SELECT 'page_order' AS "column", count(*) FILTER (WHERE page_order IS NULL) AS missing_rows FROM normalized
  UNION ALL SELECT 'page' AS "column", count(*) FILTER (WHERE page IS NULL) AS missing_rows FROM normalized
  UNION ALL SELECT 'found_funny' AS "column", count(*) FILTER (WHERE found_funny IS NULL) AS missing_rows FROM normalized
  UNION ALL SELECT 'compensation' AS "column", count(*) FILTER (WHERE compensation IS NULL) AS missing_rows FROM normalized
)
SELECT * FROM per_column WHERE missing_rows > 0
