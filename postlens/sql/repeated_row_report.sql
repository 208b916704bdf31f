-- DuckDB SQL over the post tables registered as views under their names.
-- Per landed batch and feed, rows, distinct rows and exact repeats.
WITH d AS (SELECT batch_date, feed, count(*) AS n FROM (SELECT DISTINCT * FROM lake_batches) GROUP BY ALL), r AS (SELECT batch_date, feed, count(*) AS n FROM lake_batches GROUP BY ALL) SELECT r.batch_date, r.feed, r.n AS rows, d.n AS distinct_rows, r.n - d.n AS repeated_rows FROM r JOIN d ON r.batch_date = d.batch_date AND r.feed = d.feed
