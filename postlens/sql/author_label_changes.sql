-- DuckDB SQL over the post tables registered as views under their names.
-- Authors whose Influencer label changes when the batches of ``day`` arrive.
WITH x AS (SELECT username, batch_date, CASE WHEN number_of_followers > 5000 THEN CAST(number_of_following AS DOUBLE) / CAST(number_of_followers AS DOUBLE) ELSE 1.0 END AS idx FROM lake_batches WHERE username IS NOT NULL AND batch_date <= DATE '2023-02-25'), a AS (SELECT username, avg(idx) FILTER (WHERE batch_date < DATE '2023-02-25') AS mean_before, avg(idx) AS mean_after, count(*) FILTER (WHERE batch_date < DATE '2023-02-25') AS nb FROM x GROUP BY username), l AS (SELECT username, CASE WHEN nb = 0 THEN NULL WHEN mean_before < 1 THEN 'Influencer' ELSE 'Non-influencer' END AS label_before, CASE WHEN mean_after < 1 THEN 'Influencer' ELSE 'Non-influencer' END AS label_after, mean_before, mean_after FROM a) SELECT * FROM l WHERE label_before IS DISTINCT FROM label_after
