-- (user, product) pairs with two or more cleaned rows.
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
)
SELECT username, product_id, count(*) AS reviews, min(hours) AS min_hours, max(hours) AS max_hours,
       (count(text) = 0 OR (count(text) = count(*) AND min(text) = max(text))) AND (count(hours) = 0 OR (count(hours) = count(*) AND min(hours) = max(hours))) AND (count(early_access) = 0 OR (count(early_access) = count(*) AND min(early_access) = max(early_access))) AND (count(date) = 0 OR (count(date) = count(*) AND min(date) = max(date))) AND (count(products) = 0 OR (count(products) = count(*) AND min(products) = max(products))) AND (count(page_order) = 0 OR (count(page_order) = count(*) AND min(page_order) = max(page_order))) AND (count(page) = 0 OR (count(page) = count(*) AND min(page) = max(page))) AND (count(found_funny) = 0 OR (count(found_funny) = count(*) AND min(found_funny) = max(found_funny))) AND (count(compensation) = 0 OR (count(compensation) = count(*) AND min(compensation) = max(compensation))) AS identical
FROM cleaned WHERE username IS NOT NULL AND product_id IS NOT NULL
GROUP BY username, product_id HAVING count(*) > 1
