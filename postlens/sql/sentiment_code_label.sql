-- DuckDB SQL over the post tables registered as views under their names.
-- Stored sentiment codes with their Positive / Neutral / Negative label.
SELECT tweet_sentiment, CASE WHEN CAST(tweet_sentiment AS BIGINT) = 1 THEN 'Positive' WHEN CAST(tweet_sentiment AS BIGINT) = 0 THEN 'Neutral' ELSE 'Negative' END AS label FROM post_store
