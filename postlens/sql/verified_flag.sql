-- DuckDB SQL over the post tables registered as views under their names.
-- Stored verified flags as 1 or 0.
SELECT user_is_verified, CAST(CASE WHEN user_is_verified THEN 1 ELSE 0 END AS INTEGER) AS flag FROM post_store
