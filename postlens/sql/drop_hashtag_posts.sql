-- DuckDB SQL over the post tables registered as views under their names.
-- Archive posts without an ASCII hashtag outside links.
SELECT * FROM archive_feed WHERE NOT regexp_matches(regexp_replace(rawContent, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g'), '#[A-Za-z0-9_]')
