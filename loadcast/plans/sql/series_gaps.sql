-- Holes of more than two 30 s steps between consecutive distinct times of a host.
WITH t AS (
    SELECT DISTINCT ip, time_stamp FROM {{flatten_points}} WHERE ip IS NOT NULL AND time_stamp IS NOT NULL
), pairs AS (
    SELECT ip, time_stamp AS gap_start, lead(time_stamp) OVER (PARTITION BY ip ORDER BY time_stamp) AS gap_end FROM t
)
SELECT ip, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 30000000) - 1 AS BIGINT) AS missing_steps
FROM pairs WHERE epoch_us(gap_end) - epoch_us(gap_start) > 60000000
