-- DuckDB SQL over the post tables registered as views under their names.
-- Per author and day of the post table: posts, mean sentiment and influence.
SELECT username, CAST(timezone('UTC', datetime) AS DATE) AS day, count(*) AS posts, avg(CAST(tweet_sentiment AS BIGINT)) AS mean_sentiment, avg(CASE WHEN number_of_followers > 5000 THEN CAST(number_of_following AS DOUBLE) / CAST(number_of_followers AS DOUBLE) ELSE 1.0 END) AS mean_influencer_index FROM post_store WHERE username IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
