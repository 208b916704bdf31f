-- DuckDB SQL over the post tables registered as views under their names.
-- Daily-feed posts collected in two or more batches, with their repost gain per day.
WITH b AS (SELECT id, batch_date, max(retweet_count) AS retweets FROM api_feed GROUP BY id, batch_date),
p AS (
    SELECT id, count(*) AS batches, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
        arg_min_null(retweets, batch_date) AS first_retweets, arg_max_null(retweets, batch_date) AS last_retweets
    FROM b GROUP BY id HAVING count(*) >= 2
)
SELECT id, batches, first_batch, last_batch, first_retweets, last_retweets,
    CAST(last_retweets - first_retweets AS DOUBLE) / CAST(date_diff('day', first_batch, last_batch) AS DOUBLE) AS retweets_per_day
FROM p
