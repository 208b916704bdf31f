-- DuckDB SQL over the post tables registered as views under their names.
-- Landed rows with status and reason; quarantined rows also written aside.
SELECT *, CASE WHEN datetime IS NULL OR twitter_text IS NULL THEN 'quarantined' ELSE 'valid' END AS status, CASE WHEN datetime IS NULL THEN 'null_datetime' WHEN twitter_text IS NULL THEN 'null_text' END AS reason FROM lake_batches
