-- DuckDB SQL over the post tables registered as views under their names.
-- Landed post texts with web links deleted.
SELECT twitter_text, regexp_replace(twitter_text, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g') AS cleaned FROM lake_batches
