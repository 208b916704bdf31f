-- DuckDB SQL over the post tables registered as views under their names.
-- Select, cap, flatten and land the daily feed; read the lake back.
SELECT CAST(batch_date - INTERVAL 1 DAY AS DATE) AS batch_date, 'daily' AS feed, created_at AS datetime, text AS twitter_text, "user".screen_name AS username, "user".verified AS user_is_verified, "user".followers_count AS number_of_followers, "user".friends_count AS number_of_following, CAST(NULL AS BIGINT) AS number_of_replies, retweet_count AS number_of_retweet_count, favorite_count AS number_of_tweet_like FROM (SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST, favorite_count DESC NULLS LAST, retweet_count DESC NULLS LAST) AS rn FROM api_feed WHERE regexp_matches(text, '(?i)(?:^|[^\p{L}\p{N}_])inec(?:$|[^\p{L}\p{N}_])') AND NOT coalesce(is_retweet, false) AND NOT coalesce(is_reply, false) AND NOT regexp_matches(regexp_replace(text, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g'), '#[A-Za-z0-9_]') AND lang = 'en') WHERE rn <= 30000
