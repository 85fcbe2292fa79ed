-- How far each host's current online model has moved from its current offline model.
WITH cm AS (SELECT * FROM {{current_models}}),
o AS (SELECT * FROM cm WHERE stage = 'offline'), n AS (SELECT * FROM cm WHERE stage = 'online')
SELECT o.ip, n.k - o.k AS dk, n.m - o.m AS dm, n.sigma_obs - o.sigma_obs AS dsigma,
       CASE WHEN len(n.beta) = len(o.beta)
            THEN sqrt(COALESCE(list_sum(list_transform(range(1, CAST(len(o.beta) AS BIGINT) + 1),
                 lambda i: (n.beta[i] - o.beta[i]) * (n.beta[i] - o.beta[i]))), 0)) END AS beta_l2,
       (epoch_us(n.saved_at) - epoch_us(o.saved_at)) / 1e6 AS saved_gap_s
FROM o JOIN n ON o.ip = n.ip
