-- DuckDB SQL over the post tables registered as views under their names.
-- At most n newest daily-feed rows per collection batch.
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST, favorite_count DESC NULLS LAST, retweet_count DESC NULLS LAST) AS rn FROM api_feed) WHERE rn <= 30000
