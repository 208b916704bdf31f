-- DuckDB SQL over the post tables registered as views under their names.
-- Running non-stop word counts of cleaned landed text, read as a stream.
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(twitter_text, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'), '#[A-Za-z0-9_]+', '', 'g'), '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+', '', 'g')), ' ')) AS word FROM lake_batches) tok WHERE word <> '' AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = tok.word) GROUP BY word
