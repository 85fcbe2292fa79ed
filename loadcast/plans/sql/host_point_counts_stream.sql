-- Points per host with the first and last broker time of messages holding them.
SELECT ip, count(*) AS n_points, min(record_time) AS first_seen, max(record_time) AS last_seen
FROM {{flatten_points}} WHERE ip IS NOT NULL GROUP BY ip
