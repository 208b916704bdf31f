-- DuckDB SQL over the post tables registered as views under their names.
-- Stored-post tokens without empty tokens and stop words.
SELECT word FROM (SELECT unnest(string_split(lower(twitter_text), ' ')) AS word FROM post_store) tok WHERE word <> '' AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = tok.word)
