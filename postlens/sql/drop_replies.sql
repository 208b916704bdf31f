-- DuckDB SQL over the post tables registered as views under their names.
-- Archive posts that are not replies.
SELECT * FROM archive_feed WHERE NOT coalesce(is_reply, false)
