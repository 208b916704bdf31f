-- DuckDB SQL over the post tables registered as views under their names.
-- Distinct post timestamps of the post table.
SELECT DISTINCT datetime AS time_tweet_was_made FROM post_store WHERE datetime IS NOT NULL
