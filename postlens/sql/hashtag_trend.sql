-- DuckDB SQL over the post tables registered as views under their names.
-- Daily posts and uses of each ASCII hashtag in raw landed text.
WITH t AS (
    SELECT CAST(timezone('UTC', datetime) AS DATE) AS day,
        list_transform(regexp_extract_all(regexp_replace(twitter_text, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g'), '#([A-Za-z0-9_]+)', 1), lambda x: lower(x)) AS tags
    FROM lake_batches WHERE datetime IS NOT NULL AND twitter_text IS NOT NULL
),
u AS (SELECT day, tags, unnest(list_distinct(tags)) AS tag FROM t)
SELECT day, tag, count(*) AS posts, CAST(sum(len(list_filter(tags, lambda x: x = tag))) AS BIGINT) AS uses
FROM u GROUP BY ALL
