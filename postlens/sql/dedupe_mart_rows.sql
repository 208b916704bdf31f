-- DuckDB SQL over the post tables registered as views under their names.
-- The post table with exact repeats removed.
SELECT DISTINCT * FROM post_store
