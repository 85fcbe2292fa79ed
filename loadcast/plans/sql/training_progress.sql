-- Windowed points tagged with their host once one of its cycles has fired at or before their window.
WITH first_fire AS (SELECT ip, min(fired_at) AS f FROM {{_host_cycles}} GROUP BY ip)
SELECT w.window_start, w.ip, w.time_stamp, w.metric, w.record_time,
       CASE WHEN f.f <= w.window_start THEN w.ip END AS current_ip
FROM {{windowed_distinct}} w LEFT JOIN first_fire f ON w.ip = f.ip
