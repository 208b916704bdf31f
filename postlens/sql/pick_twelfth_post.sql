-- DuckDB SQL over the post tables registered as views under their names.
-- Per day, the twelfth newest selected archive post.
SELECT day, id, date, rawContent FROM (SELECT CAST(timezone('UTC', date) AS DATE) AS day, id, date, rawContent, row_number() OVER (PARTITION BY CAST(timezone('UTC', date) AS DATE) ORDER BY date DESC NULLS LAST, id DESC NULLS LAST, likeCount DESC NULLS LAST) AS rn FROM archive_feed WHERE date IS NOT NULL AND regexp_matches(rawContent, '(?i)(?:^|[^\p{L}\p{N}_])inec(?:$|[^\p{L}\p{N}_])') AND NOT coalesce(is_retweet, false) AND NOT coalesce(is_reply, false) AND NOT regexp_matches(regexp_replace(rawContent, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g'), '#[A-Za-z0-9_]')) WHERE rn = 12
