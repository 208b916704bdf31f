-- DuckDB SQL over the post tables registered as views under their names.
-- The stored columns the mart keeps.
SELECT datetime AS date_of_tweet, twitter_text, username, user_is_verified, number_of_retweet_count, number_of_tweet_like, tweet_sentiment FROM post_store
