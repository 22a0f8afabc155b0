-- Rows whose raw username appeared on an earlier row; NULL counts as one value.
WITH g AS (SELECT username, count(*) AS n FROM reviews GROUP BY username)
SELECT CAST(sum(n) - count(*) AS BIGINT) AS duplicate_users, count(*) AS distinct_users FROM g
