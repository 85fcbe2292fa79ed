"""Which retrained models replace the stored ones, and where a replay of the log starts."""

from __future__ import annotations

import datetime as dt

import pytest

from loadcast.plans import training
from loadcast.sources.tables import read_kafka_stream
from loadcast.streaming import replay

from test_fleet import POINTS, _frame, _model
from test_model import planted


def test_only_better_models_are_stored(spark, work_dir):
    ds, y = planted()
    rows = [(ip, d, float(v)) for ip in ("poor", "none", "broken") for d, v in zip(ds, y)]
    rows += [("level", d, 10.0 if d > ds[-13] else float(v)) for d, v in zip(ds, y)]  # only the stored model knows the last hour
    rows += [("short", ds[0], 1.0), ("unused", None, None)]
    level = dict(k=0.0, m=1.0, delta=[], changepoints_t=[], beta=[0.0] * 8)
    models = [_model(ip="poor", **level | {"m": 50.0}), _model(ip="level", **level), _model(ip="broken", beta_ok=False), _model(ip="unused")]
    found = training.promote_better_models(spark, spark.createDataFrame(rows, POINTS), _frame(spark, models), f"{work_dir}/models")
    found = {r.ip: r for r in found.collect()}
    assert {ip: r.promoted for ip, r in found.items()} == {
        "poor": True, "none": True, "broken": True, "level": False, "short": False, "unused": False}
    assert found["poor"].n_test == 12 and found["poor"].rmse_old > 400 and found["poor"].rmse_new < 1
    assert found["level"].rmse_old == pytest.approx(0.0, abs=1e-9) and found["broken"].rmse_old is None
    assert found["none"].model_end == ds[-1] and found["level"].model_end == models[1]["history_end"]
    assert (found["short"].n_test, found["short"].rmse_new, found["short"].model_end) == (1, None, None)
    assert found["unused"].n_test == 0 and found["unused"].model_end == models[3]["history_end"]
    stored = spark.read.parquet(f"{work_dir}/models")
    assert {(r.ip, r.n, r.last_ds) for r in stored.collect()} == {(ip, len(ds), ds[-1]) for ip in ("poor", "none", "broken")}


def test_history_is_read_once(spark, work_dir):
    passed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passed.add(len(batch))
            yield batch

    ds, y = planted()
    history = spark.createDataFrame([("host", d, float(v)) for d, v in zip(ds, y)], POINTS).mapInPandas(counted, POINTS)
    training.promote_better_models(spark, history, _frame(spark, [_model(ip="other")]), f"{work_dir}/models").collect()
    assert passed.value == len(ds)


@pytest.fixture(scope="module")
def log(spark):
    at = lambda minute: dt.datetime(2024, 3, 4, 12, minute, tzinfo=dt.timezone.utc)
    # The third message of partition 0 has an earlier broker time than the second.
    rows = [(0, 10, at(0)), (0, 12, at(5)), (0, 14, at(3)), (0, 16, at(9)), (1, 11, at(1)), (1, 13, at(2))]
    return spark.createDataFrame([(*r, "[]") for r in rows], "kafka_partition INT, kafka_offset BIGINT, record_time TIMESTAMP, payload STRING")


@pytest.mark.parametrize("start, want", [
    (replay.EARLIEST, {0: 10, 1: 11}), (replay.LATEST, {0: 17, 1: 14}), (replay.SAVED, {0: 10, 1: 11}),
    (dt.datetime(2024, 3, 4, 12, 4, tzinfo=dt.timezone.utc), {0: 12, 1: 14}), ({0: 14}, {0: 14, 1: 14})])
def test_starts_of_a_replay(log, work_dir, start, want):
    assert dict(map(tuple, replay.start_positions(log, start, work_dir).collect())) == want


def test_unknown_start_is_refused(log, work_dir):
    with pytest.raises(ValueError, match="yesterday"):
        replay.start_positions(log, "yesterday", work_dir)


class KafkaReader:
    """Stands in for a session whose Kafka source has one message; keeps the options it was given."""

    def __init__(self, spark):
        self.options, self.readStream, self._spark = {}, self, spark

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self._spark.sql("SELECT CAST('c1' AS BINARY) key, CAST('[1]' AS BINARY) value, 'loads' topic, 3 partition, 7L offset, "
                               "TIMESTAMP '2024-03-04 12:00:00' timestamp, 0 timestampType")


def test_kafka_options_and_columns(spark):
    reader = KafkaReader(spark)
    row = read_kafka_stream(reader, "broker:9092", "loads", "earliest").first()
    assert row.asDict() == {"kafka_offset": 7, "kafka_partition": 3, "collector_key": "c1", "payload": "[1]",
                            "record_time": dt.datetime(2024, 3, 4, 12)}
    assert reader.options == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "loads", "startingOffsets": "earliest"}
    reader = KafkaReader(spark)
    read_kafka_stream(reader, "broker:9092", "loads", starting_timestamp=5)
    assert reader.options["startingTimestamp"] == "5" and "startingOffsets" not in reader.options
