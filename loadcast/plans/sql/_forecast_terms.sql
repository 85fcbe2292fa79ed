-- Per model and horizon step: scaled trend, seasonal blocks and the 80% interval half-width.
SELECT ip, ds, step, usable, mult,
       k * t + m + COALESCE(list_sum(list_transform(range(1, least(len(delta), len(changepoints_t)) + 1),
           lambda j: COALESCE(delta[j] * greatest(t - changepoints_t[j], 0), 0))), 0) AS trend_s,
       CASE WHEN yearly_seasonality THEN list_sum(list_transform(range(1, 11), lambda i:
           beta[2 * i - 1] * sin(d * (2 * pi() * i / 365.25)) + beta[2 * i] * cos(d * (2 * pi() * i / 365.25)))) ELSE 0 END AS yearly_s,
       CASE WHEN weekly_seasonality THEN list_sum(list_transform(range(1, 4), lambda i:
           beta[w_off + 2 * i - 1] * sin(d * (2 * pi() * i / 7)) + beta[w_off + 2 * i] * cos(d * (2 * pi() * i / 7)))) ELSE 0 END AS weekly_s,
       CASE WHEN daily_seasonality THEN list_sum(list_transform(range(1, 5), lambda i:
           beta[d_off + 2 * i - 1] * sin(d * (2 * pi() * i / 1)) + beta[d_off + 2 * i] * cos(d * (2 * pi() * i / 1)))) ELSE 0 END AS daily_s,
       1.2816 * mult * sqrt(sigma_obs * sigma_obs + 2 * len(delta)
           * pow(CASE WHEN len(delta) > 0 THEN list_sum(list_transform(delta, lambda x: abs(x))) / len(delta) ELSE 0 END, 2)
           * pow(greatest(t - 1, 0), 3) / 3) AS width
FROM {{_offline_horizon}}
