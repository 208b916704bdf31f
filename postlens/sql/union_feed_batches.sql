-- DuckDB SQL over the post tables registered as views under their names.
-- Both feeds flattened under one raw schema, tagged by feed.
SELECT 'daily' AS feed, created_at AS datetime, text AS twitter_text, "user".screen_name AS username, "user".verified AS user_is_verified, "user".followers_count AS number_of_followers, "user".friends_count AS number_of_following, CAST(NULL AS BIGINT) AS number_of_replies, retweet_count AS number_of_retweet_count, favorite_count AS number_of_tweet_like FROM api_feed UNION ALL SELECT 'backfill' AS feed, date AS datetime, rawContent AS twitter_text, "user".username AS username, "user".verified AS user_is_verified, "user".followersCount AS number_of_followers, "user".friendsCount AS number_of_following, replyCount AS number_of_replies, retweetCount AS number_of_retweet_count, likeCount AS number_of_tweet_like FROM archive_feed
