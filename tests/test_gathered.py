"""Gathered series are fitted where they are."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadcast.operators import fit


def test_neither_series_nor_models_move_for_a_fit(spark):
    series = spark.range(20).select(
        F.col("id").cast("string").alias("ip"), F.lit(1).alias("cycle"),
        F.transform(F.sequence(F.lit(0), F.lit(4)), lambda i: i.cast("long") * 30_000_000).alias("ds_us"),
        F.transform(F.sequence(F.lit(0), F.lit(4)), lambda i: i.cast("double")).alias("y"))
    spec = spark.range(20).selectExpr("CAST(id AS STRING) AS ip", "true AS yearly", "true AS weekly", "true AS daily", "0 AS n_changepoints")
    fitted = fit.fit_gathered(series, ["ip", "cycle"], spec)
    assert "hashpartitioning" not in fitted._jdf.queryExecution().executedPlan().toString()
    assert {(r.status, r.n) for r in fitted.collect()} == {(fit.OK, 5)}
