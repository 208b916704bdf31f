-- DuckDB SQL over the post tables registered as views under their names.
-- Flattened daily posts under the declared nine-column raw schema.
SELECT created_at AS datetime, text AS twitter_text, "user".screen_name AS username, "user".verified AS user_is_verified, "user".followers_count AS number_of_followers, "user".friends_count AS number_of_following, CAST(NULL AS BIGINT) AS number_of_replies, retweet_count AS number_of_retweet_count, favorite_count AS number_of_tweet_like FROM api_feed
