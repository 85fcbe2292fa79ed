"""Aggregates and table functions written by users."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loadcast.functions.tables import register_table_function
from loadcast.operators import aggregates
from loadcast.operators.aggregates import Aggregate, aggregate, weighted_avg
from loadcast.plans import forecasts, topics


@pytest.mark.parametrize("partitions", [1, 7])
def test_a_weighted_average_does_not_depend_on_how_rows_are_divided(spark, partitions):
    rows = [("a", float(k), float(k % 5)) for k in range(200)] + [("b", 3.0, 0.0), ("c", None, 1.0), (None, 4.0, 2.0), ("d", 1.0, 1.0), ("d", 2.0, 1.0), ("d", 9.0, None)]
    table = spark.createDataFrame(rows, "key0 STRING, metric DOUBLE, weight DOUBLE").repartition(partitions, "metric")
    got = {r.key0: r.avg for r in aggregate(table, ["key0"], ["metric", "weight"], weighted_avg, "avg").collect()}
    weights = [k % 5 for k in range(200)]
    want = {"a": sum(k * w for k, w in enumerate(weights)) / sum(weights), "b": None, "c": None, None: 4.0, "d": 1.5}
    assert got == pytest.approx(want)


def test_an_aggregate_of_a_user_s_own(spark):
    longest = Aggregate(start=str, add=lambda best, text: max(best, text or "", key=len), merge=lambda a, b: max(a, b, key=len),
                        finish=len, returns="BIGINT")
    words = spark.createDataFrame([(k % 3, k % 2, "x" * k) for k in range(60)], "a INT, b INT, word STRING").repartition(5)
    got = {(r.a, r.b): r.n for r in aggregate(words, ["a", "b"], ["word"], longest, "n").collect()}
    assert got == {(k % 3, k % 2): k for k in range(54, 60)}
    assert aggregate(words.limit(0), ["a"], ["word"], longest, "n").collect() == []


def test_the_constant_aggregate_of_every_topic(spark, data_root):
    got = topics.grouped_constant_aggregate(spark, os.path.join(data_root, "odd"))
    names = spark.read.parquet(os.path.join(data_root, "odd", "flat_topics.parquet")).select("topic").distinct().collect()
    assert got.dtypes == [("topic", "string"), ("value", "float")]
    assert sorted(map(tuple, got.collect())) == sorted((r.topic, 1.0) for r in names)


def test_a_table_function_of_a_user_s_own_is_joined_laterally(spark):
    register_table_function(spark, "countdown", lambda n, word: ((k, f"{word}{k}") for k in range(n, 0, -1)), "k INT, label STRING")
    got = spark.sql("SELECT t.n, c.k, c.label FROM VALUES (2), (0), (1) AS t(n), LATERAL countdown(t.n, 'go') c").collect()
    assert sorted(map(tuple, got)) == [(1, 1, "go1"), (2, 1, "go1"), (2, 2, "go2")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_forecasts_from_sql_equal_those_of_the_models(spark, data_root, zone):
    data_dir = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = forecasts.sql_forecast_function(spark, data_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert set(got.groupby("ip").size()) == {120} and got.yhat.notna().all()
    offline = forecasts._offline(spark, data_dir)
    times = spark.createDataFrame(got[["ip", "ds"]], "ip STRING, ds TIMESTAMP_NTZ")
    want = forecasts.fc.with_intervals(forecasts.fc.predict(times.join(offline, "ip"), F.col("beta_ok"))).toPandas()
    both = got.merge(want, on=["ip", "ds"], suffixes=("", "_want"))
    assert len(both) == len(got)
    for column in ("yhat", "yhat_lower", "yhat_upper"):
        assert both[column].isna().equals(both[f"{column}_want"].isna())
        assert both[column].fillna(0).to_numpy() == pytest.approx(both[f"{column}_want"].fillna(0).to_numpy(), rel=1e-9, abs=1e-9)
    assert (got.ds.dt.second % 30 == 0).all()
