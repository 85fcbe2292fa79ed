"""The legacy forecast hash: per host, a time field and a JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions import parsing, time
from loadcast.sources import schemas


def parse_forecast_store(store: DataFrame) -> DataFrame:
    """Typed rows of the forecast hash: one per input row.

    ``ds`` is the field read as wall-clock time; the numbers come from the JSON;
    ``ds_ms_ok`` compares the JSON's epoch-millisecond ``ds`` (wall clock read as
    UTC) with the field.
    """
    j = F.from_json("value_json", schemas.FORECAST_JSON)
    ds = time.parse_ntz(F.col("field"))
    parsed = store.select("ip", "written_at", ds.alias("ds"), j.alias("j"))
    ds_ms = parsing.integer_or_null(F.col("j.ds"))
    return parsed.select(
        "ip", "ds",
        F.col("j.yhat").alias("yhat"), F.col("j.yhat_lower").alias("yhat_lower"),
        F.col("j.yhat_upper").alias("yhat_upper"), F.col("j.trend").alias("trend"),
        "written_at",
        F.when(ds_ms.isNotNull(), ds_ms == time.ntz_epoch_millis_as_utc(F.col("ds"))).alias("ds_ms_ok"),
    )
