-- DuckDB SQL over the post tables registered as views under their names.
-- Lower-cased space-split tokens of every stored post text.
SELECT unnest(string_split(lower(twitter_text), ' ')) AS word FROM post_store
