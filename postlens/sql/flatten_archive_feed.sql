-- DuckDB SQL over the post tables registered as views under their names.
-- Archive records as the nine flat raw columns.
SELECT date AS datetime, rawContent AS twitter_text, "user".username AS username, "user".verified AS user_is_verified, "user".followersCount AS number_of_followers, "user".friendsCount AS number_of_following, replyCount AS number_of_replies, retweetCount AS number_of_retweet_count, likeCount AS number_of_tweet_like FROM archive_feed
