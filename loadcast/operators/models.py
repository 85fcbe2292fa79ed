"""The model store: resolving, validating and comparing stored models.

A stored model has scalars ``k, m, sigma_obs, y_scale``, the training span
``history_start .. history_end``, seasonality flags, and the vectors ``delta``
(one rate change per changepoint), ``changepoints_t`` and ``beta`` (Fourier
coefficients: yearly 20, weekly 6, daily 8, present blocks only).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast import config

STAGES = ("offline", "online")
PARAM_COLUMNS = [
    "yearly_seasonality", "weekly_seasonality", "daily_seasonality", "n_changepoints",
    "history_start", "history_end", "y_scale", "k", "m", "sigma_obs", "delta", "beta", "changepoints_t",
]


def expected_beta_length() -> Column:
    widths = {name: 2 * order for name, _, order in config.SEASONALITIES}
    return (F.when(F.col("yearly_seasonality"), widths["yearly"]).otherwise(0)
            + F.when(F.col("weekly_seasonality"), widths["weekly"]).otherwise(0)
            + F.when(F.col("daily_seasonality"), widths["daily"]).otherwise(0))


def beta_ok() -> Column:
    """``beta`` has one coefficient per Fourier term of the enabled blocks, and no NaN."""
    no_nan = ~F.exists("beta", lambda x: F.isnan(x))
    return F.coalesce((F.size("beta") == expected_beta_length()) & no_nan, F.lit(False))


def delta_ok() -> Column:
    """``delta`` and ``changepoints_t`` both hold ``n_changepoints`` entries."""
    n = F.col("n_changepoints")
    return F.coalesce((F.size("delta") == n) & (F.size("changepoints_t") == n), F.lit(False))


def host_models(snapshots: DataFrame) -> DataFrame:
    """Offline and online rows that name their host (archive copies do not)."""
    return snapshots.where(F.col("stage").isin(*STAGES) & F.col("ip").isNotNull())


def latest_per_key(models: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the row with the latest ``saved_at``, ties broken by the greatest ``store_key``."""
    row = F.struct(*[F.col(c) for c in columns])
    order = F.struct("saved_at", "store_key")
    return models.groupBy(*keys).agg(F.max_by(row, order).alias("r")).select(*keys, "r.*")


def current_models(snapshots: DataFrame) -> DataFrame:
    """The current offline and online model of every host, with shape checks."""
    cols = ["store_key", "saved_at"] + PARAM_COLUMNS
    latest = latest_per_key(host_models(snapshots), ["ip", "stage"], cols)
    return latest.select("ip", "stage", *cols, beta_ok().alias("beta_ok"), delta_ok().alias("delta_ok"))


def current_offline_models(snapshots: DataFrame) -> DataFrame:
    return current_models(snapshots.where(F.col("stage") == "offline")).drop("stage")


def models_as_of(snapshots: DataFrame, stage: str, instant) -> DataFrame:
    """Per host, the model of ``stage`` in force at ``instant`` (saved at or before it)."""
    rows = host_models(snapshots).where((F.col("stage") == stage) & (F.col("saved_at") <= F.lit(instant)))
    cols = ["store_key", "saved_at", "k", "m", "sigma_obs", "y_scale", "delta", "beta"]
    return latest_per_key(rows, ["ip"], cols)


def import_models(snapshots: DataFrame) -> DataFrame:
    """Versioned model rows keyed by (ip, stage, version = saved_at), validated.

    ``status`` is ``ok`` when the vectors are well shaped, ``sigma_obs`` is
    present and ``y_scale`` is not negative; else ``invalid``.
    """
    valid = beta_ok() & delta_ok() & F.col("sigma_obs").isNotNull() & F.coalesce(F.col("y_scale") >= 0, F.lit(False))
    return host_models(snapshots).select(
        "ip", "stage", F.col("saved_at").alias("version"),
        F.when(valid, "ok").otherwise("invalid").alias("status"),
        "n_changepoints", "history_start", "history_end", "n_train", "y_scale", "k", "m", "sigma_obs",
        "delta", "beta", "changepoints_t",
    )


def archive_rows(snapshots: DataFrame) -> DataFrame:
    """Archive copies: their names hold the save second but not the host."""
    return snapshots.where(~F.col("stage").isin(*STAGES) | F.col("ip").isNull())


def parameters_long(current: DataFrame) -> DataFrame:
    """One row per scalar (idx 0) and per vector element of each current model."""
    scalars = F.array(*[F.struct(F.lit(p).alias("param"), F.lit(0).alias("idx"), F.col(p).alias("value"))
                        for p in ("k", "m", "sigma_obs")])

    def vector(name: str) -> Column:
        return F.transform(name, lambda x, i: F.struct(F.lit(name).alias("param"), i.alias("idx"), x.alias("value")))

    entries = F.concat(scalars, vector("delta"), vector("beta"))
    return current.select("ip", "stage", F.explode(entries).alias("e")).select(
        "ip", "stage", "e.param", F.col("e.idx").cast("int").alias("idx"), "e.value")


def _side(current: DataFrame, stage: str) -> DataFrame:
    prefix = stage + "_"
    side = current.where(F.col("stage") == stage)
    return side.select("ip", *[F.col(c).alias(prefix + c) for c in side.columns if c not in ("ip", "stage")])


def offline_online_pairs(current: DataFrame, how: str) -> DataFrame:
    """Current offline and online models side by side, one row per host."""
    return _side(current, "offline").join(_side(current, "online"), "ip", how)


def compatibility(current: DataFrame) -> DataFrame:
    """Whether a host's offline and online models line up parameter for parameter."""
    p = offline_online_pairs(current, "full_outer")
    both = F.col("offline_store_key").isNotNull() & F.col("online_store_key").isNotNull()
    same = ((F.col("offline_yearly_seasonality") == F.col("online_yearly_seasonality"))
            & (F.col("offline_weekly_seasonality") == F.col("online_weekly_seasonality"))
            & (F.col("offline_daily_seasonality") == F.col("online_daily_seasonality"))
            & (F.col("offline_n_changepoints") == F.col("online_n_changepoints"))
            & (F.size("offline_beta") == F.size("online_beta"))
            & (F.size("offline_delta") == F.size("online_delta")))
    status = (F.when(F.col("online_store_key").isNull(), "offline_only")
              .when(F.col("offline_store_key").isNull(), "online_only")
              .when(both & F.coalesce(same, F.lit(False)), "match").otherwise("mismatch"))
    return p.select(
        "ip", status.alias("status"),
        F.size("offline_beta").cast("int").alias("offline_beta_len"),
        F.size("online_beta").cast("int").alias("online_beta_len"),
        F.size("offline_delta").cast("int").alias("offline_delta_len"),
        F.size("online_delta").cast("int").alias("online_delta_len"),
        F.col("offline_n_changepoints").alias("offline_changepoints"),
        F.col("online_n_changepoints").alias("online_changepoints"),
    )


def drift(current: DataFrame) -> DataFrame:
    """How far each host's online model moved from its offline model."""
    p = offline_online_pairs(current, "inner")
    same_len = F.size("online_beta") == F.size("offline_beta")
    sq = F.aggregate(F.zip_with("online_beta", "offline_beta", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                     lambda acc, x: acc + x)
    return p.select(
        "ip",
        (F.col("online_k") - F.col("offline_k")).alias("dk"),
        (F.col("online_m") - F.col("offline_m")).alias("dm"),
        (F.col("online_sigma_obs") - F.col("offline_sigma_obs")).alias("dsigma"),
        F.when(same_len, F.sqrt(sq)).alias("beta_l2"),
        ((F.unix_micros("online_saved_at") - F.unix_micros("offline_saved_at")) / F.lit(1e6)).alias("saved_gap_s"),
    )
