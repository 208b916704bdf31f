-- DuckDB SQL over the post tables registered as views under their names.
-- The landed batch dated ``lag`` days before ``run_date``, both feeds.
SELECT * FROM lake_batches WHERE batch_date = DATE '2023-02-25'
