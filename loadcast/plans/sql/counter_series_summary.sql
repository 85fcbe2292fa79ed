-- Series keyed by host and counter, with the number of counters each host has.
WITH p AS (SELECT * FROM {{flatten_points}} WHERE ip IS NOT NULL AND time_stamp IS NOT NULL),
per AS (
    SELECT ip, counter, count(*) AS n_points, count(DISTINCT time_stamp) AS n_times,
           min(time_stamp) AS first_time, max(time_stamp) AS last_time
    FROM p GROUP BY ip, counter
), hosts AS (SELECT ip, count(DISTINCT counter) AS n_counters FROM p GROUP BY ip)
SELECT per.*, hosts.n_counters FROM per JOIN hosts USING (ip)
