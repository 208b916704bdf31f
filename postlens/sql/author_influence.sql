-- DuckDB SQL over the post tables registered as views under their names.
-- Per author, the mean influencer index and the Influencer label.
SELECT username, avg(CASE WHEN number_of_followers > 5000 THEN CAST(number_of_following AS DOUBLE) / CAST(number_of_followers AS DOUBLE) ELSE 1.0 END) AS average_influencer_index, CASE WHEN avg(CASE WHEN number_of_followers > 5000 THEN CAST(number_of_following AS DOUBLE) / CAST(number_of_followers AS DOUBLE) ELSE 1.0 END) < 1 THEN 'Influencer' ELSE 'Non-influencer' END AS user_is_influencer FROM post_store WHERE username IS NOT NULL GROUP BY username
