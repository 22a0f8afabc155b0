-- Dev rows whose user and product appear on a kept (trimmed) train row.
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
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY row_id) AS pos, count(*) OVER () AS n FROM cleaned
), split AS (
  SELECT * EXCLUDE (pos, n), CASE WHEN pos <= (n * 8) // 10 THEN 'train' ELSE 'dev' END AS split FROM numbered
), train AS (SELECT * FROM split WHERE split = 'train'),
kept AS (SELECT * FROM train WHERE hours <= (SELECT quantile_cont(hours, 0.9) FROM train)),
dev AS (SELECT * FROM split WHERE split = 'dev'),
known_users AS (SELECT DISTINCT username FROM kept WHERE username IS NOT NULL),
seen_users AS (SELECT DISTINCT username FROM train WHERE username IS NOT NULL),
seen_products AS (SELECT DISTINCT product_id FROM train WHERE product_id IS NOT NULL),
known_products AS (SELECT DISTINCT product_id FROM kept WHERE product_id IS NOT NULL),
other_user AS (SELECT count(*) > 0 AS ok FROM kept WHERE username IS NULL),
other_product AS (SELECT count(*) > 0 AS ok FROM kept WHERE product_id IS NULL),
flags AS (
  SELECT (CASE WHEN d.username IN (SELECT username FROM known_users) THEN true
               WHEN d.username IN (SELECT username FROM seen_users) THEN false
               ELSE (SELECT ok FROM other_user) END) AS user_ok,
         (CASE WHEN d.product_id IN (SELECT product_id FROM known_products) THEN true
               WHEN d.product_id IN (SELECT product_id FROM seen_products) THEN false
               ELSE (SELECT ok FROM other_product) END) AS product_ok
  FROM dev d
)
SELECT count(*) AS dev_rows, count(*) FILTER (WHERE user_ok) AS known_user_rows,
       count(*) FILTER (WHERE product_ok) AS known_product_rows,
       count(*) FILTER (WHERE user_ok AND product_ok) AS scorable_rows,
       count(*) FILTER (WHERE user_ok AND product_ok) / count(*) AS coverage
FROM flags
