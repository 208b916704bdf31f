-- DuckDB SQL over the post tables registered as views under their names.
-- Landed post texts with ASCII #hashtags deleted.
SELECT twitter_text, regexp_replace(twitter_text, '#[A-Za-z0-9_]+', '', 'g') AS cleaned FROM lake_batches
