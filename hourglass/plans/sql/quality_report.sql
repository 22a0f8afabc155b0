-- Before/after quality report of the review table in long form.
WITH stripped AS (
  SELECT row_id,
         regexp_replace(username, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS username,
         regexp_replace(product_id, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS product_id,
         regexp_replace(text, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text,
         hours, early_access,
         regexp_replace(date, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS date,
         products, page_order, page, found_funny,
         regexp_replace(compensation, '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS compensation
  FROM reviews
), normalized AS (
  SELECT row_id, nullif(username, '') AS username, nullif(product_id, '') AS product_id,
         nullif(text, '') AS text, CASE WHEN isnan(hours) THEN NULL ELSE hours END AS hours, early_access,
         nullif(date, '') AS date, CASE WHEN isnan(products) THEN NULL ELSE products END AS products,
         page_order, page, CASE WHEN isnan(found_funny) THEN NULL ELSE found_funny END AS found_funny,
         nullif(compensation, '') AS compensation
  FROM stripped
), cleaned AS (
  SELECT * FROM normalized WHERE hours IS NOT NULL AND early_access IS NOT NULL AND text IS NOT NULL
), dup AS (
  SELECT coalesce(sum(n), 0) AS v FROM (
    SELECT count(*) AS n FROM reviews
    GROUP BY username, product_id, text, hours, early_access, date, products, page_order, page, found_funny, compensation
    HAVING count(*) > 1)
), users AS (
  SELECT sum(n) - count(*) AS v FROM (SELECT username, count(*) AS n FROM reviews GROUP BY username)
), missing AS (
  SELECT count(*) AS v FROM normalized
  WHERE username IS NULL OR product_id IS NULL OR text IS NULL OR hours IS NULL OR early_access IS NULL
     OR date IS NULL OR products IS NULL OR page_order IS NULL OR page IS NULL OR found_funny IS NULL
     OR compensation IS NULL
), column_nulls AS (
  SELECT (count(*) FILTER (WHERE username IS NULL) > 0)::INT + (count(*) FILTER (WHERE product_id IS NULL) > 0)::INT
       + (count(*) FILTER (WHERE text IS NULL) > 0)::INT + (count(*) FILTER (WHERE hours IS NULL) > 0)::INT
       + (count(*) FILTER (WHERE early_access IS NULL) > 0)::INT + (count(*) FILTER (WHERE date IS NULL) > 0)::INT
       + (count(*) FILTER (WHERE products IS NULL) > 0)::INT + (count(*) FILTER (WHERE page_order IS NULL) > 0)::INT
       + (count(*) FILTER (WHERE page IS NULL) > 0)::INT + (count(*) FILTER (WHERE found_funny IS NULL) > 0)::INT
       + (count(*) FILTER (WHERE compensation IS NULL) > 0)::INT AS v
  FROM normalized
), raw_num AS (
  SELECT 'hours' AS c, CASE WHEN isnan(hours) THEN NULL ELSE hours END AS v FROM reviews
  UNION ALL SELECT 'products', CASE WHEN isnan(products) THEN NULL ELSE products END FROM reviews
  UNION ALL SELECT 'page_order', CAST(page_order AS DOUBLE) FROM reviews
  UNION ALL SELECT 'page', CAST(page AS DOUBLE) FROM reviews
  UNION ALL SELECT 'found_funny', CASE WHEN isnan(found_funny) THEN NULL ELSE found_funny END FROM reviews
), clean_num AS (
  SELECT 'hours' AS c, hours AS v FROM cleaned
  UNION ALL SELECT 'products', products FROM cleaned
  UNION ALL SELECT 'page_order', CAST(page_order AS DOUBLE) FROM cleaned
  UNION ALL SELECT 'page', CAST(page AS DOUBLE) FROM cleaned
  UNION ALL SELECT 'found_funny', found_funny FROM cleaned
), ranges AS (
  SELECT 'before' AS stage, c, count(v) AS n, min(v) AS lo, max(v) AS hi FROM raw_num GROUP BY c
  UNION ALL
  SELECT 'after', c, count(v), min(v), max(v) FROM clean_num GROUP BY c
)
SELECT 'before' AS stage, 'rows' AS metric, '*' AS "column", CAST((SELECT count(*) FROM reviews) AS DOUBLE) AS value
UNION ALL SELECT 'before', 'duplicate_rows', '*', CAST((SELECT v FROM dup) AS DOUBLE)
UNION ALL SELECT 'before', 'duplicate_users', '*', CAST((SELECT v FROM users) AS DOUBLE)
UNION ALL SELECT 'before', 'rows_with_missing', '*', CAST((SELECT v FROM missing) AS DOUBLE)
UNION ALL SELECT 'before', 'columns_with_missing', '*', CAST((SELECT v FROM column_nulls) AS DOUBLE)
UNION ALL SELECT 'before', 'rows_dropped', '*', CAST((SELECT count(*) FROM reviews) - (SELECT count(*) FROM cleaned) AS DOUBLE)
UNION ALL SELECT 'after', 'rows', '*', CAST((SELECT count(*) FROM cleaned) AS DOUBLE)
UNION ALL SELECT stage, 'count', c, CAST(n AS DOUBLE) FROM ranges
UNION ALL SELECT stage, 'min', c, lo FROM ranges
UNION ALL SELECT stage, 'max', c, hi FROM ranges
