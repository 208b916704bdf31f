-- DuckDB SQL over the post tables registered as views under their names.
-- Per stored post, the author's following-to-followers index.
SELECT username, number_of_followers, number_of_following, CASE WHEN number_of_followers > 5000 THEN CAST(number_of_following AS DOUBLE) / CAST(number_of_followers AS DOUBLE) ELSE 1.0 END AS influencer_index FROM post_store
