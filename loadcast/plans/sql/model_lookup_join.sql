-- Every reporting host with its current offline model's presence, save time and shape.
WITH p AS (SELECT ip, count(*) AS n_points FROM {{flatten_points}} WHERE ip IS NOT NULL GROUP BY ip),
o AS (SELECT * FROM {{current_models}} WHERE stage = 'offline')
SELECT p.ip, p.n_points, o.ip IS NOT NULL AS has_model, o.saved_at AS model_saved_at,
       COALESCE(o.beta_ok AND o.delta_ok, false) AS model_ok
FROM p LEFT JOIN o ON p.ip = o.ip
