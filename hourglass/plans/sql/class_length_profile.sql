-- Text length and early-access share per split and two-bin hours class.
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
)
, labelled AS (
  SELECT s.*,
         CASE WHEN (SELECT quantile_cont(hours, 0.5) - min(hours) FROM split WHERE split = 'train') > 1e-8
               AND (SELECT max(hours) - quantile_cont(hours, 0.5) FROM split WHERE split = 'train') > 1e-8
               AND s.hours >= (SELECT quantile_cont(hours, 0.5) FROM split WHERE split = 'train')
              THEN 1 ELSE 0 END AS hours_class
  FROM split s
)
SELECT split, hours_class, count(*) AS reviews, avg(length(text)) AS mean_length,
       quantile_cont(length(text), 0.5) AS median_length,
       avg(CASE WHEN early_access THEN 1.0 ELSE 0.0 END) AS early_access_share
FROM labelled GROUP BY split, hours_class
