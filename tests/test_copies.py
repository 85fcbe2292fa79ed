"""Rows stay where they are when those with known keys are dropped."""

from __future__ import annotations

from loadcast.operators import copies


def test_rows_stay_when_many_keys_are_known_and_few_are_new(spark, monkeypatch):
    monkeypatch.setattr(copies, "BROADCAST_KEYS", 5)
    rows = spark.createDataFrame([(i, f"text {i}") for i in [*range(10), 9, None]], "id BIGINT, text STRING")
    found = copies.without_known(rows, spark.range(8), ["id"])
    assert "rightHint=(strategy=broadcast)" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.text for r in found.collect()) == ["text 8", "text 9", "text 9", "text None"]
