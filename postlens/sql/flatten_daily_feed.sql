-- DuckDB SQL over the post tables registered as views under their names.
-- Daily-feed records as eight flat raw columns.
SELECT created_at AS datetime, text AS twitter_text, "user".screen_name AS username, "user".verified AS user_is_verified, "user".followers_count AS number_of_followers, "user".friends_count AS number_of_following, retweet_count AS number_of_retweet_count, favorite_count AS number_of_tweet_like FROM api_feed
