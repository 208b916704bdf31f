-- DuckDB SQL over the post tables registered as views under their names.
-- Landed post texts with emoji of the four blocks deleted.
SELECT twitter_text, regexp_replace(twitter_text, '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+', '', 'g') AS cleaned FROM lake_batches
