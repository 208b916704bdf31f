-- DuckDB SQL over the post tables registered as views under their names.
-- Cleaned landed texts flagged 0 when they open with a contact solicitation.
SELECT twitter_text, cleaned, CASE WHEN regexp_matches(cleaned, '^(?:contact[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+(?:us|me)|contact:[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*\p{Nd})') THEN 0 ELSE 1 END AS relevance FROM (SELECT twitter_text, regexp_replace(regexp_replace(regexp_replace(regexp_replace(twitter_text, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'), '#[A-Za-z0-9_]+', '', 'g'), '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+', '', 'g') AS cleaned FROM lake_batches)
