-- DuckDB SQL over the post tables registered as views under their names.
-- NULL post times and texts in the post table, as warn-only results.
SELECT column_name, failures, CASE WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status FROM (SELECT 'datetime' AS column_name, CAST(count(*) FILTER (WHERE datetime IS NULL) AS BIGINT) AS failures FROM post_store UNION ALL SELECT 'twitter_text', CAST(count(*) FILTER (WHERE twitter_text IS NULL) AS BIGINT) FROM post_store)
