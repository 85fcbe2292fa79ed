-- Known hosts with no point in the last ten minutes of broker time, or none at all.
WITH known AS (
    SELECT ip FROM history_lines UNION SELECT ip FROM {{_current_offline_models}}
), seen AS (
    SELECT ip, max(record_time) AS last_seen FROM {{flatten_points}} WHERE ip IS NOT NULL GROUP BY ip
), ref AS (SELECT max(record_time) - INTERVAL 10 MINUTE AS cutoff FROM envelopes)
SELECT k.ip, s.last_seen, k.ip IN (SELECT ip FROM {{_current_offline_models}}) AS has_model
FROM known k LEFT JOIN seen s USING (ip), ref
WHERE s.last_seen IS NULL OR s.last_seen < ref.cutoff
