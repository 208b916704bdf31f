-- DuckDB SQL over the post tables registered as views under their names.
-- Stored post times flagged Yes at or before the election cutoff.
SELECT datetime, CASE WHEN datetime <= TIMESTAMPTZ '2023-02-25 07:00:00+00' THEN 'Yes' ELSE 'No' END AS before_presidential_election FROM post_store
