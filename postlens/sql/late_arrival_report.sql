-- DuckDB SQL over the post tables registered as views under their names.
-- Per landed batch and feed, rows posted more than one day before the batch date.
WITH lagged AS (
    SELECT batch_date, feed, datetime,
        CAST(date_diff('day', CAST(timezone('UTC', datetime) AS DATE), batch_date) AS INTEGER) AS lag
    FROM lake_batches
)
SELECT batch_date, feed, count(*) AS rows, count(datetime) AS dated_rows,
    count(*) FILTER (WHERE lag > 1) AS late_rows,
    CASE WHEN count(datetime) > 0 THEN CAST(count(*) FILTER (WHERE lag > 1) AS DOUBLE) / CAST(count(datetime) AS DOUBLE) END AS late_share,
    max(lag) AS max_lag_days
FROM lagged GROUP BY batch_date, feed
