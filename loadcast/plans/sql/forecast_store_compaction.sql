-- The row of the greatest batch per host and forecast time; a replayed batch repeats its rows.
SELECT DISTINCT ip, ds, batch_id, yhat, yhat_lower, yhat_upper, written_at
FROM forecast_batches
QUALIFY rank() OVER (PARTITION BY ip, ds ORDER BY batch_id DESC) = 1
