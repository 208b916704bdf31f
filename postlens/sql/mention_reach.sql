-- DuckDB SQL over the post tables registered as views under their names.
-- Per mentioned account and election period: posts, authors and likes.
WITH m AS (
    SELECT CASE WHEN datetime <= TIMESTAMPTZ '2023-02-25 07:00:00+00' THEN 'Yes' ELSE 'No' END AS before_presidential_election,
        username, number_of_tweet_like,
        unnest(list_distinct(regexp_extract_all(twitter_text, '@([A-Za-z0-9_]+)', 1))) AS handle
    FROM lake_batches WHERE twitter_text IS NOT NULL
)
SELECT handle, before_presidential_election, count(*) AS posts, count(DISTINCT username) AS authors,
    CAST(sum(number_of_tweet_like) AS BIGINT) AS likes
FROM m GROUP BY ALL
