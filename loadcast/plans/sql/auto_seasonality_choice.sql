-- Per host: span, smallest gap between distinct times, and the seasonalities an automatic model uses.
WITH p AS (SELECT ip, ds FROM {{history_import}} WHERE ds IS NOT NULL AND y IS NOT NULL),
stats AS (SELECT ip, count(*) AS n_points, (epoch_us(max(ds)) - epoch_us(min(ds))) / 86400e6 AS span_days FROM p GROUP BY ip),
t AS (SELECT DISTINCT ip, ds FROM p),
gaps AS (SELECT ip, epoch_us(ds) - epoch_us(lag(ds) OVER (PARTITION BY ip ORDER BY ds)) AS g FROM t),
g AS (SELECT ip, min(g) AS g FROM gaps WHERE g > 0 GROUP BY ip)
SELECT ip, n_points, span_days, CAST(floor(g.g / 1e6) AS BIGINT) AS min_gap_s,
       span_days >= 730 AS yearly,
       span_days >= 14 AND COALESCE(g.g / 86400e6 < 7, false) AS weekly,
       span_days >= 2 AND COALESCE(g.g / 86400e6 < 1, false) AS daily
FROM stats LEFT JOIN g USING (ip)
