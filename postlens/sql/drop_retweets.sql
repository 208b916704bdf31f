-- DuckDB SQL over the post tables registered as views under their names.
-- Daily-feed posts that are not reposts.
SELECT * FROM api_feed WHERE NOT coalesce(is_retweet, false)
