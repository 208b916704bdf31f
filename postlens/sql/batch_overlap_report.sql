-- DuckDB SQL over the post tables registered as views under their names.
-- Daily-feed posts collected in more than one batch.
SELECT id, count(DISTINCT batch_date) AS batches, min(batch_date) AS first_batch, max(batch_date) AS last_batch, count(*) AS observations, max(favorite_count) - min(favorite_count) AS like_gain FROM api_feed GROUP BY id HAVING count(DISTINCT batch_date) >= 2
