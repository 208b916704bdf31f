-- DuckDB SQL over the post tables registered as views under their names.
-- Load the post table into a new catalog table in a new namespace; read it.
SELECT * FROM post_store
