-- DuckDB SQL over the post tables registered as views under their names.
-- Daily-feed posts mentioning the topic term as a whole word.
SELECT * FROM api_feed WHERE regexp_matches(text, '(?i)(?:^|[^\p{L}\p{N}_])inec(?:$|[^\p{L}\p{N}_])')
