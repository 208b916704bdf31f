-- DuckDB SQL over the post tables registered as views under their names.
-- Archive posts made on one UTC calendar day.
SELECT * FROM archive_feed WHERE date >= TIMESTAMPTZ '2023-02-25 00:00:00+00' AND date < TIMESTAMPTZ '2023-02-26 00:00:00+00'
