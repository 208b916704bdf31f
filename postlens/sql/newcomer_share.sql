-- DuckDB SQL over the post tables registered as views under their names.
-- Per UTC day of post: authors, authors seen for the first time in the lake, and their share.
WITH da AS (
    SELECT DISTINCT CAST(timezone('UTC', datetime) AS DATE) AS day, username
    FROM lake_batches WHERE username IS NOT NULL AND datetime IS NOT NULL
),
f AS (SELECT username, min(day) AS first_day FROM da GROUP BY username)
SELECT da.day, count(*) AS authors, count(*) FILTER (WHERE f.first_day = da.day) AS newcomers,
    CAST(count(*) FILTER (WHERE f.first_day = da.day) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS newcomer_share
FROM da JOIN f ON da.username = f.username GROUP BY da.day
