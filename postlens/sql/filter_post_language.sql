-- DuckDB SQL over the post tables registered as views under their names.
-- Daily-feed posts in one language.
SELECT * FROM api_feed WHERE lang = 'en'
