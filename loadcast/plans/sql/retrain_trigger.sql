-- Each host's retrain cycles with the windowed points and distinct times they hold.
WITH cyc AS (SELECT * FROM {{_host_cycles}}),
wd AS (SELECT * FROM {{windowed_distinct}})
SELECT c.ip, c.cycle, c.anchor, c.fired_at, count(*) AS n_rows, count(DISTINCT w.time_stamp) AS n_times,
       c.fired_at IS NOT NULL AS closed
FROM cyc c JOIN wd w ON w.ip = c.ip AND w.window_start >= c.anchor
                     AND (c.fired_at IS NULL OR w.window_start < c.fired_at)
GROUP BY c.ip, c.cycle, c.anchor, c.fired_at
