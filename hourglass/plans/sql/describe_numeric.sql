-- Count, min, max and type of each raw numeric column.
SELECT 'hours' AS "column", count(v) AS count, min(v) AS min, max(v) AS max, 'double' AS dtype
FROM (SELECT CASE WHEN isnan(CAST(hours AS DOUBLE)) THEN NULL ELSE CAST(hours AS DOUBLE) END AS v FROM reviews)
UNION ALL
SELECT 'products' AS "column", count(v) AS count, min(v) AS min, max(v) AS max, 'double' AS dtype
FROM (SELECT CASE WHEN isnan(CAST(products AS DOUBLE)) THEN NULL ELSE CAST(products AS DOUBLE) END AS v FROM reviews)
UNION ALL
SELECT 'page_order' AS "column", count(v) AS count, min(v) AS min, max(v) AS max, 'bigint' AS dtype
FROM (SELECT CASE WHEN isnan(CAST(page_order AS DOUBLE)) THEN NULL ELSE CAST(page_order AS DOUBLE) END AS v FROM reviews)
UNION ALL
SELECT 'page' AS "column", count(v) AS count, min(v) AS min, max(v) AS max, 'bigint' AS dtype
FROM (SELECT CASE WHEN isnan(CAST(page AS DOUBLE)) THEN NULL ELSE CAST(page AS DOUBLE) END AS v FROM reviews)
UNION ALL
SELECT 'found_funny' AS "column", count(v) AS count, min(v) AS min, max(v) AS max, 'double' AS dtype
FROM (SELECT CASE WHEN isnan(CAST(found_funny AS DOUBLE)) THEN NULL ELSE CAST(found_funny AS DOUBLE) END AS v FROM reviews)
