-- Every offline and online model row of the legacy store, versioned by save time and validated.
SELECT ip, stage, saved_at AS version,
       CASE WHEN len(beta) = 20 * CAST(yearly_seasonality AS INTEGER) + 6 * CAST(weekly_seasonality AS INTEGER)
                             + 8 * CAST(daily_seasonality AS INTEGER)
             AND len(list_filter(beta, lambda x: isnan(x))) = 0
             AND len(delta) = n_changepoints AND len(changepoints_t) = n_changepoints
             AND sigma_obs IS NOT NULL AND y_scale >= 0 THEN 'ok' ELSE 'invalid' END AS status,
       n_changepoints, history_start, history_end, n_train, y_scale, k, m, sigma_obs, delta, beta, changepoints_t
FROM model_snapshots WHERE stage IN ('offline', 'online') AND ip IS NOT NULL
