-- Distinct on-time points per window and broker time, with the number of points merged.
SELECT window_start, ip, time_stamp, metric, record_time, count(*) AS n_copies
FROM {{_on_time_points}}
GROUP BY window_start, ip, time_stamp, metric, record_time
