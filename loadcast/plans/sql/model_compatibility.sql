-- Whether each host's offline and online models share seasonalities, changepoint count and vector lengths.
WITH cm AS (SELECT * FROM {{current_models}}),
o AS (SELECT * FROM cm WHERE stage = 'offline'), n AS (SELECT * FROM cm WHERE stage = 'online')
SELECT COALESCE(o.ip, n.ip) AS ip,
       CASE WHEN n.ip IS NULL THEN 'offline_only' WHEN o.ip IS NULL THEN 'online_only'
            WHEN o.yearly_seasonality = n.yearly_seasonality AND o.weekly_seasonality = n.weekly_seasonality
             AND o.daily_seasonality = n.daily_seasonality AND o.n_changepoints = n.n_changepoints
             AND len(o.beta) = len(n.beta) AND len(o.delta) = len(n.delta) THEN 'match'
            ELSE 'mismatch' END AS status,
       CAST(len(o.beta) AS INTEGER) AS offline_beta_len, CAST(len(n.beta) AS INTEGER) AS online_beta_len,
       CAST(len(o.delta) AS INTEGER) AS offline_delta_len, CAST(len(n.delta) AS INTEGER) AS online_delta_len,
       o.n_changepoints AS offline_changepoints, n.n_changepoints AS online_changepoints
FROM o FULL OUTER JOIN n ON o.ip = n.ip
