-- DuckDB SQL over the post tables registered as views under their names.
-- Stored verified flags with their Verified / Not-Verified label.
SELECT user_is_verified, CASE WHEN user_is_verified THEN 'Verified' ELSE 'Not-Verified' END AS label FROM post_store
