-- DuckDB SQL over the post tables registered as views under their names.
-- Land every landed row as gzip Parquet folders per date and feed; read them back.
SELECT * FROM lake_batches
