-- Per host: each cycle's anchor and firing window, walking "next window at least 15 s later".
WITH RECURSIVE wins AS (
    SELECT DISTINCT ip, window_start FROM {{_on_time_points}}
), nxt AS (
    SELECT a.ip, a.window_start, b.window_start AS next_anchor
    FROM wins a ASOF LEFT JOIN (SELECT ip, window_start - INTERVAL 15 SECOND AS reach, window_start FROM wins) b
      ON a.ip = b.ip AND a.window_start <= b.reach
), chain(ip, cycle, anchor, fired_at) AS (
    SELECT n.ip, 1, n.window_start, n.next_anchor
    FROM nxt n JOIN (SELECT ip, min(window_start) AS w FROM wins GROUP BY ip) f ON n.ip = f.ip AND n.window_start = f.w
    UNION ALL
    SELECT c.ip, c.cycle + 1, n.window_start, n.next_anchor
    FROM chain c JOIN nxt n ON n.ip = c.ip AND n.window_start = c.fired_at
)
SELECT ip, CAST(cycle AS INTEGER) AS cycle, anchor, fired_at FROM chain
