"""Default settings of the forecasting service.

These are the service's operating parameters: the broker-time watermark and
window used to de-duplicate points, the retrain interval, the forecast step and
horizons, the wall-clock zone of point times, and the model's priors.
"""

# Broker-time watermark delay and tumbling window width, in seconds.
WATERMARK_SECONDS = 3
WINDOW_SECONDS = 3
# A retrain cycle closes once broker time has moved this far past its anchor window.
RETRAIN_SECONDS = 15
# Forecast step and horizons: one hour online, ten days offline.
STEP_SECONDS = 30
ONLINE_PERIODS = 120
OFFLINE_PERIODS = 28_800
# Point times are wall-clock times at UTC+8 (Asia/Shanghai, no daylight saving).
LOCAL_OFFSET_SECONDS = 8 * 3600
LOCAL_ZONE = "Asia/Shanghai"

# Seasonalities of the model: (name, period in days, Fourier order).
SEASONALITIES = (("yearly", 365.25, 10), ("weekly", 7.0, 3), ("daily", 1.0, 4))

# Priors of the model (standard deviations, Laplace scale) and numeric guards.
TREND_PRIOR_SD = 5.0        # k and m ~ Normal(0, 5^2)
SEASONAL_PRIOR_SD = 10.0    # beta ~ Normal(0, 10^2)
CHANGEPOINT_PRIOR_SCALE = 0.05  # delta ~ Laplace(0, 0.05)
SIGMA_PRIOR_SD = 0.5        # sigma ~ half-Normal(0, 0.5^2)
SIGMA_FLOOR = 0.001
FIXED_SIGMA = 0.2
DEFAULT_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
INTERVAL_Z = 1.2816         # two-sided 80% normal interval

# Automatic seasonality thresholds.
AUTO_YEARLY_MIN_SPAN_DAYS = 730
AUTO_WEEKLY_MIN_SPAN_DAYS = 14
AUTO_WEEKLY_MAX_GAP_DAYS = 7
AUTO_DAILY_MIN_SPAN_DAYS = 2
AUTO_DAILY_MAX_GAP_DAYS = 1
