-- Reviews whose hours (not NULL, not NaN), early_access and text are all present.
SELECT * FROM reviews
WHERE hours IS NOT NULL AND NOT isnan(hours) AND early_access IS NOT NULL AND text IS NOT NULL
