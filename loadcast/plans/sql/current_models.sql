-- The latest offline and online model of every host, with shape checks.
SELECT ip, stage, store_key, saved_at, yearly_seasonality, weekly_seasonality, daily_seasonality, n_changepoints,
       history_start, history_end, y_scale, k, m, sigma_obs, delta, beta, changepoints_t,
       len(beta) = 20 * CAST(yearly_seasonality AS INTEGER) + 6 * CAST(weekly_seasonality AS INTEGER)
                   + 8 * CAST(daily_seasonality AS INTEGER)
           AND len(list_filter(beta, lambda x: isnan(x))) = 0 AS beta_ok,
       len(delta) = n_changepoints AND len(changepoints_t) = n_changepoints AS delta_ok
FROM model_snapshots WHERE stage IN ('offline', 'online') AND ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ip, stage ORDER BY saved_at DESC, store_key DESC) = 1
