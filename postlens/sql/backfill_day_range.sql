-- DuckDB SQL over the post tables registered as views under their names.
-- Backfill a range of archive days into cleaned rows, restartably.
WITH landed AS (SELECT CAST(timezone('UTC', date) AS DATE) AS batch_date, 'backfill' AS feed, date AS datetime, rawContent AS twitter_text, "user".username AS username, "user".verified AS user_is_verified, "user".followersCount AS number_of_followers, "user".friendsCount AS number_of_following, replyCount AS number_of_replies, retweetCount AS number_of_retweet_count, likeCount AS number_of_tweet_like FROM archive_feed WHERE date IS NOT NULL AND regexp_matches(rawContent, '(?i)(?:^|[^\p{L}\p{N}_])inec(?:$|[^\p{L}\p{N}_])') AND NOT coalesce(is_retweet, false) AND NOT coalesce(is_reply, false) AND NOT regexp_matches(regexp_replace(rawContent, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g'), '#[A-Za-z0-9_]') AND CAST(timezone('UTC', date) AS DATE) BETWEEN DATE '2023-02-20' AND DATE '2023-02-26'),
src AS (SELECT batch_date, feed, datetime, regexp_replace(regexp_replace(regexp_replace(regexp_replace(twitter_text, 'https?://[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'), '#[A-Za-z0-9_]+', '', 'g'), '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+', '', 'g') AS twitter_text, username, user_is_verified, number_of_followers, number_of_following, number_of_replies, number_of_retweet_count, number_of_tweet_like FROM landed),
kept AS (SELECT * FROM src WHERE (CASE WHEN regexp_matches(twitter_text, '^(?:contact[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+(?:us|me)|contact:[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*\p{Nd})') THEN 0 ELSE 1 END) = 1),
cleaned AS (SELECT twitter_text AS c FROM kept),
sent_texts AS (SELECT DISTINCT c FROM cleaned WHERE c IS NOT NULL),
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
SELECT k.batch_date, k.feed, k.datetime, k.twitter_text, k.username, k.user_is_verified, k.number_of_followers, k.number_of_following, k.number_of_replies, k.number_of_retweet_count, k.number_of_tweet_like, CAST(CASE WHEN coalesce(sc.s, 0) > 0 THEN 1 WHEN coalesce(sc.s, 0) < 0 THEN -1 ELSE 0 END AS INTEGER) AS tweet_sentiment
FROM kept k LEFT JOIN sent_score sc ON sc.c = k.twitter_text
