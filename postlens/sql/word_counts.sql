-- DuckDB SQL over the post tables registered as views under their names.
-- Occurrences of each non-stop word over all stored posts.
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(lower(twitter_text), ' ')) AS word FROM post_store) tok WHERE word <> '' AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = tok.word) GROUP BY word
