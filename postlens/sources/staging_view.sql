WITH author_labels AS (
    SELECT
        username,
        CASE WHEN avg(
            CASE WHEN number_of_followers > {min_followers}
                 THEN CAST(number_of_following AS DOUBLE) / CAST(number_of_followers AS DOUBLE)
                 ELSE 1.0 END
        ) < 1 THEN 'Influencer' ELSE 'Non-influencer' END AS user_is_influencer
    FROM {raw}
    WHERE username IS NOT NULL
    GROUP BY username
)
SELECT
    p.datetime AS date_of_tweet,
    p.twitter_text,
    p.username,
    CASE WHEN p.user_is_verified THEN 'Verified' ELSE 'Not-Verified' END AS user_is_verified,
    p.number_of_retweet_count,
    p.number_of_tweet_like,
    a.user_is_influencer,
    CASE WHEN p.tweet_sentiment IS NOT NULL AND try_cast(p.tweet_sentiment AS BIGINT) IS NULL
              THEN raise_error(concat('sentiment code is not an integer: ', p.tweet_sentiment))
         WHEN try_cast(p.tweet_sentiment AS BIGINT) = 1 THEN 'Positive'
         WHEN try_cast(p.tweet_sentiment AS BIGINT) = 0 THEN 'Neutral'
         ELSE 'Negative' END AS tweet_sentiment,
    CASE WHEN p.datetime <= timestamp_micros({cutoff_micros}) THEN 'Yes' ELSE 'No' END
        AS before_presidential_election
FROM {raw} AS p
-- The hash lets adaptive execution split a busy author: the labels were not grouped by it.
JOIN author_labels AS a ON p.username = a.username AND xxhash64(p.username) = xxhash64(a.username)
WHERE p.datetime IS NOT NULL
