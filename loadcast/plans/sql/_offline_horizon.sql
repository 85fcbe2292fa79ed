-- Every current offline model at its next 28,800 times of 30 s (steps 1 on) and at its host's distinct history
-- times not among the first 120 (step 0), with the scaled time and usability.
WITH cm AS (SELECT * FROM {{current_models}} WHERE stage = 'offline'),
future AS (SELECT ip, CAST(i AS INTEGER) AS step, history_end + to_seconds(30 * i) AS ds FROM cm, range(1, 28801) r(i)),
past AS (
    SELECT DISTINCT h.ip, h.ds FROM {{history_import}} h JOIN cm ON h.ip = cm.ip WHERE h.ds IS NOT NULL
), times AS (
    SELECT * FROM future
    UNION ALL
    SELECT p.ip, 0 AS step, p.ds FROM past p
    WHERE NOT EXISTS (SELECT 1 FROM future f WHERE f.ip = p.ip AND f.ds = p.ds AND f.step <= 120)
)
SELECT cm.*, times.step, times.ds,
       (epoch_us(times.ds) - epoch_us(history_start))::DOUBLE / (epoch_us(history_end) - epoch_us(history_start)) AS t,
       epoch_us(times.ds) / 86400e6 AS d,
       CASE WHEN y_scale = 0 THEN 1.0 ELSE y_scale END AS mult,
       COALESCE(beta_ok AND history_end > history_start, false) AS usable,
       CASE WHEN yearly_seasonality THEN 20 ELSE 0 END AS w_off,
       CASE WHEN yearly_seasonality THEN 20 ELSE 0 END + CASE WHEN weekly_seasonality THEN 6 ELSE 0 END AS d_off
FROM times JOIN cm ON times.ip = cm.ip
