-- The ten hosts with the greatest next-hour forecast peak.
WITH f AS (SELECT * FROM {{forecast_from_models}} WHERE status = 'ok'),
peaks AS (SELECT ip, max(yhat) AS peak_yhat FROM f GROUP BY ip),
first_peak AS (SELECT f.ip, min(f.ds) AS peak_ds FROM f JOIN peaks p ON f.ip = p.ip AND f.yhat = p.peak_yhat GROUP BY f.ip)
SELECT CAST(row_number() OVER (ORDER BY peak_yhat DESC, ip) AS INTEGER) AS rank, ip, peak_yhat, peak_ds
FROM peaks JOIN first_peak USING (ip)
ORDER BY peak_yhat DESC, ip LIMIT 10
