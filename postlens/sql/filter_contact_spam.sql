-- DuckDB SQL over the post tables registered as views under their names.
-- Landed posts, cleaned, without contact solicitations.
SELECT batch_date, feed, datetime, twitter_text, username, user_is_verified, number_of_followers, number_of_following, number_of_replies, number_of_retweet_count, number_of_tweet_like FROM (SELECT batch_date, feed, datetime, regexp_replace(regexp_replace(regexp_replace(regexp_replace(twitter_text, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'), '#[A-Za-z0-9_]+', '', 'g'), '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+', '', 'g') AS twitter_text, username, user_is_verified, number_of_followers, number_of_following, number_of_replies, number_of_retweet_count, number_of_tweet_like FROM lake_batches) WHERE CASE WHEN regexp_matches(twitter_text, '^(?:contact[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+(?:us|me)|contact:[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*\p{Nd})') THEN 0 ELSE 1 END = 1
