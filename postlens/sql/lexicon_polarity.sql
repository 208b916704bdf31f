-- DuckDB SQL over the post tables registered as views under their names.
-- Polarity in [-1, 1] of every cleaned landed text.
WITH rows_ AS (SELECT twitter_text, regexp_replace(regexp_replace(regexp_replace(regexp_replace(twitter_text, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'), '#[A-Za-z0-9_]+', '', 'g'), '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+', '', 'g') AS c FROM lake_batches),
sent_texts AS (SELECT DISTINCT c FROM rows_ WHERE c IS NOT NULL),
sent_tok AS (
    SELECT c, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS pos
    FROM (SELECT c, regexp_extract_all(lower(c), '[a-z]+(?:''[a-z]+)?') AS toks FROM sent_texts)
),
sent_lx AS (
    SELECT t.c, t.pos, l.kind, l.weight FROM sent_tok t JOIN polarity_lexicon l ON l.word = t.tok
),
sent_raw AS (
    SELECT p.c,
        CAST(p.weight AS BIGINT)
        * CASE WHEN a.kind = 'intensifier' THEN CAST(a.weight AS BIGINT) ELSE 100 END
        * CASE WHEN (CASE WHEN a.kind = 'intensifier' THEN b.kind ELSE a.kind END) = 'negator'
               THEN -50 ELSE 100 END AS raw
    FROM sent_lx p
    LEFT JOIN sent_lx a ON a.c = p.c AND a.pos = p.pos - 1
    LEFT JOIN sent_lx b ON b.c = p.c AND b.pos = p.pos - 2
    WHERE p.kind = 'polar'
),
sent_score AS (
    SELECT c,
        CAST(sum(CASE WHEN raw > 1000000 THEN 1000000 WHEN raw < -1000000 THEN -1000000 ELSE raw END) AS BIGINT) AS s,
        count(raw) AS h
    FROM sent_raw GROUP BY c
)
SELECT r.twitter_text, CASE WHEN coalesce(sc.h, 0) = 0 THEN CAST(0.0 AS DOUBLE) ELSE CAST(sc.s AS DOUBLE) / (CAST(1000000 AS DOUBLE) * CAST(sc.h AS DOUBLE)) END AS polarity FROM rows_ r LEFT JOIN sent_score sc ON sc.c = r.c
