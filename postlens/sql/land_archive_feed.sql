-- DuckDB SQL over the post tables registered as views under their names.
-- Select, flatten and land the archive, one batch per post day; read it back.
SELECT CAST(timezone('UTC', date) AS DATE) AS batch_date, 'backfill' AS feed, date AS datetime, rawContent AS twitter_text, "user".username AS username, "user".verified AS user_is_verified, "user".followersCount AS number_of_followers, "user".friendsCount AS number_of_following, replyCount AS number_of_replies, retweetCount AS number_of_retweet_count, likeCount AS number_of_tweet_like FROM archive_feed WHERE date IS NOT NULL AND regexp_matches(rawContent, '(?i)(?:^|[^\p{L}\p{N}_])inec(?:$|[^\p{L}\p{N}_])') AND NOT coalesce(is_retweet, false) AND NOT coalesce(is_reply, false) AND NOT regexp_matches(regexp_replace(rawContent, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g'), '#[A-Za-z0-9_]')
