"""Explicit schemas: nothing is inferred.

Payload leaves are declared as strings so that JSON numbers, quoted numbers and
junk values all survive decoding; ``loadcast.functions.parsing`` decides what
is a number afterwards.  The corrupt-record column captures text that is not
valid JSON.
"""

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

ENVELOPES = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("collector_key", T.StringType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

POINT = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One fragment of a message; the last field is accepted in both spellings.
FRAGMENT = T.StructType([
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("nid", T.StringType()),
    T.StructField("counter", T.StringType()),
    T.StructField("dstype", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("values", T.ArrayType(POINT)),
    T.StructField("comparison", T.StringType()),
    T.StructField("comparsion", T.StringType()),
])

PAYLOAD = T.StructType([
    T.StructField("dat", T.ArrayType(FRAGMENT)),
    T.StructField("err", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

FLAT_TOPICS = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

FLAT_PAYLOAD = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("time_stamp", T.StringType()),
    T.StructField("data_info", T.StringType()),
    T.StructField("a", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

HISTORY_LINES = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("list_index", T.LongType()),
    T.StructField("line", T.StringType()),
])

MODEL_SNAPSHOTS = T.StructType([
    T.StructField("store_key", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("yearly_seasonality", T.BooleanType()),
    T.StructField("weekly_seasonality", T.BooleanType()),
    T.StructField("daily_seasonality", T.BooleanType()),
    T.StructField("n_changepoints", T.IntegerType()),
    T.StructField("history_start", T.TimestampNTZType()),
    T.StructField("history_end", T.TimestampNTZType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("sigma_obs", T.DoubleType()),
    T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("changepoints_t", T.ArrayType(T.DoubleType())),
])

FORECAST_STORE = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value_json", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

FORECAST_JSON = T.StructType([
    T.StructField("ds", T.StringType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
])

FORECAST_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("ds", T.TimestampNTZType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
])

TABLES = {
    "envelopes": ENVELOPES,
    "flat_topics": FLAT_TOPICS,
    "history_lines": HISTORY_LINES,
    "model_snapshots": MODEL_SNAPSHOTS,
    "forecast_store": FORECAST_STORE,
    "forecast_batches": FORECAST_BATCHES,
}
