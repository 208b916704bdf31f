-- DuckDB SQL over the post tables registered as views under their names.
-- Per landed column: rows, NULLs and distinct values.
SELECT 'batch_date' AS column_name, count(*) AS row_count, count(*) - count(batch_date) AS nulls, count(DISTINCT batch_date) AS distinct_values FROM lake_batches UNION ALL SELECT 'feed' AS column_name, count(*) AS row_count, count(*) - count(feed) AS nulls, count(DISTINCT feed) AS distinct_values FROM lake_batches UNION ALL SELECT 'datetime' AS column_name, count(*) AS row_count, count(*) - count(datetime) AS nulls, count(DISTINCT datetime) AS distinct_values FROM lake_batches UNION ALL SELECT 'twitter_text' AS column_name, count(*) AS row_count, count(*) - count(twitter_text) AS nulls, count(DISTINCT twitter_text) AS distinct_values FROM lake_batches UNION ALL SELECT 'username' AS column_name, count(*) AS row_count, count(*) - count(username) AS nulls, count(DISTINCT username) AS distinct_values FROM lake_batches UNION ALL SELECT 'user_is_verified' AS column_name, count(*) AS row_count, count(*) - count(user_is_verified) AS nulls, count(DISTINCT user_is_verified) AS distinct_values FROM lake_batches UNION ALL SELECT 'number_of_followers' AS column_name, count(*) AS row_count, count(*) - count(number_of_followers) AS nulls, count(DISTINCT number_of_followers) AS distinct_values FROM lake_batches UNION ALL SELECT 'number_of_following' AS column_name, count(*) AS row_count, count(*) - count(number_of_following) AS nulls, count(DISTINCT number_of_following) AS distinct_values FROM lake_batches UNION ALL SELECT 'number_of_replies' AS column_name, count(*) AS row_count, count(*) - count(number_of_replies) AS nulls, count(DISTINCT number_of_replies) AS distinct_values FROM lake_batches UNION ALL SELECT 'number_of_retweet_count' AS column_name, count(*) AS row_count, count(*) - count(number_of_retweet_count) AS nulls, count(DISTINCT number_of_retweet_count) AS distinct_values FROM lake_batches UNION ALL SELECT 'number_of_tweet_like' AS column_name, count(*) AS row_count, count(*) - count(number_of_tweet_like) AS nulls, count(DISTINCT number_of_tweet_like) AS distinct_values FROM lake_batches
