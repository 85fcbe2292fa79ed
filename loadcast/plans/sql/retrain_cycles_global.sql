-- Retrain cycles with one anchor over all hosts' windows.
WITH RECURSIVE wins AS (
    SELECT DISTINCT window_start FROM {{_on_time_points}}
), nxt AS (
    SELECT a.window_start, b.window_start AS next_anchor
    FROM wins a ASOF LEFT JOIN (SELECT window_start - INTERVAL 15 SECOND AS reach, window_start FROM wins) b
      ON a.window_start <= b.reach
), chain(cycle, anchor, fired_at) AS (
    SELECT 1, n.window_start, n.next_anchor FROM nxt n WHERE n.window_start = (SELECT min(window_start) FROM wins)
    UNION ALL
    SELECT c.cycle + 1, n.window_start, n.next_anchor FROM chain c JOIN nxt n ON n.window_start = c.fired_at
)
SELECT CAST(c.cycle AS INTEGER) AS cycle, c.anchor, c.fired_at, count(*) AS n_rows, count(DISTINCT w.ip) AS n_hosts,
       c.fired_at IS NOT NULL AS closed
FROM chain c JOIN {{windowed_distinct}} w ON w.window_start >= c.anchor AND (c.fired_at IS NULL OR w.window_start < c.fired_at)
GROUP BY c.cycle, c.anchor, c.fired_at
