-- Reviews with empty strings and NaN doubles turned into NULL.
SELECT row_id, nullif(username, '') AS username, nullif(product_id, '') AS product_id,
       nullif(text, '') AS text, CASE WHEN isnan(hours) THEN NULL ELSE hours END AS hours, early_access, nullif(date, '') AS date,
       CASE WHEN isnan(products) THEN NULL ELSE products END AS products, page_order, page, CASE WHEN isnan(found_funny) THEN NULL ELSE found_funny END AS found_funny,
       nullif(compensation, '') AS compensation
FROM reviews
