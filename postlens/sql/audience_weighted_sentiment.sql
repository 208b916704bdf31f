-- DuckDB SQL over the post tables registered as views under their names.
-- Per UTC day and sentiment label: posts, authors and the followers of those authors on that day.
WITH d AS (SELECT DISTINCT * FROM post_store),
r AS (
    SELECT CAST(timezone('UTC', datetime) AS DATE) AS day,
        CASE WHEN CAST(tweet_sentiment AS BIGINT) = 1 THEN 'Positive' WHEN CAST(tweet_sentiment AS BIGINT) = 0 THEN 'Neutral' ELSE 'Negative' END AS tweet_sentiment,
        username, datetime, number_of_followers
    FROM d WHERE username IS NOT NULL AND datetime IS NOT NULL
),
latest AS (
    SELECT day, username, number_of_followers AS audience FROM (
        SELECT day, username, number_of_followers,
            row_number() OVER (PARTITION BY day, username ORDER BY datetime DESC, number_of_followers DESC NULLS LAST) AS rn
        FROM r
    ) WHERE rn = 1
),
per_author AS (SELECT day, tweet_sentiment, username, count(*) AS posts FROM r GROUP BY ALL)
SELECT p.day, p.tweet_sentiment, CAST(sum(p.posts) AS BIGINT) AS posts, count(*) AS authors, CAST(sum(l.audience) AS BIGINT) AS reach
FROM per_author p JOIN latest l ON p.day = l.day AND p.username = l.username
GROUP BY p.day, p.tweet_sentiment
