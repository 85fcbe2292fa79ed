-- 25 changepoints per host, evenly over the first 80% of its sorted history rows.
WITH p AS (SELECT ip, ds FROM {{history_import}} WHERE ds IS NOT NULL AND y IS NOT NULL),
ranked AS (SELECT ip, ds, row_number() OVER (PARTITION BY ip ORDER BY ds) - 1 AS r FROM p),
s AS (SELECT ip, count(*) AS n, min(ds) AS first_ds, max(ds) AS last_ds,
             greatest(0, least(25, CAST(floor(0.8 * count(*)) AS BIGINT) - 1)) AS big_s,
             CAST(floor(0.8 * count(*)) AS BIGINT) AS h
      FROM p GROUP BY ip),
cp AS (SELECT ip, CAST(j AS INTEGER) AS j, CAST(round_even(j * (h - 1)::DOUBLE / big_s, 0) AS BIGINT) AS r, first_ds, last_ds
       FROM s, range(1, big_s + 1) t(j) WHERE big_s > 0)
SELECT cp.ip, cp.j, ranked.ds AS changepoint,
       (epoch_us(ranked.ds) - epoch_us(cp.first_ds))::DOUBLE / (epoch_us(cp.last_ds) - epoch_us(cp.first_ds)) AS t
FROM cp JOIN ranked ON cp.ip = ranked.ip AND cp.r = ranked.r
