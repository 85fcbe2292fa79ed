"""The forecast store: compaction keeps the latest entries, whenever it runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadcast.operators import stores
from loadcast.sources import schemas

from comparison import as_rows


def made_up_batches(spark):
    """Overlapping batches made up for the test: batch b forecasts steps b to b + 3; the fourth is replayed in part."""
    start, written = dt.datetime(2024, 3, 6), dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    rows = [(b, ip, start + dt.timedelta(seconds=30 * s), b + s / 10, None if b % 2 else 0.0, 9.0, written - dt.timedelta(hours=b))
            for b in range(1, 6) for ip in ("10.0.0.1", "10.0.0.2") for s in range(b, b + 4)]
    return spark.createDataFrame(rows + [r for r in rows if r[0] == 4][:3], schemas.TABLES["forecast_batches"])


def test_compaction_after_every_batch_equals_one_at_the_end(spark, work_dir):
    batches = made_up_batches(spark)
    want = {}
    for r in batches.collect():
        if (r.ip, r.ds) not in want or want[r.ip, r.ds].batch_id <= r.batch_id:
            want[r.ip, r.ds] = r
    stores.compact_forecasts(spark, batches.where("batch_id < 0"), f"{work_dir}/steps")
    for last in range(1, 6):
        stores.compact_forecasts(spark, batches.where(F.col("batch_id") <= last), f"{work_dir}/steps")
    stores.compact_forecasts(spark, batches, f"{work_dir}/once")
    for root in ("steps", "once"):
        got = stores.read_compacted(spark, batches, f"{work_dir}/{root}").select(batches.columns).toPandas()
        assert as_rows(got) == as_rows(spark.createDataFrame(list(want.values()), batches.schema).toPandas())


def test_batches_after_a_compaction_are_merged_when_reading(spark, work_dir):
    batches = made_up_batches(spark)
    stores.compact_forecasts(spark, batches.where("batch_id <= 3"), work_dir)
    got = stores.read_compacted(spark, batches, work_dir)
    assert as_rows(got.toPandas()) == as_rows(stores.latest_batch_rows(batches).toPandas())
    # What the compaction holds is no longer read from the batches.
    assert stores.read_compacted(spark, batches.where("batch_id >= 3"), work_dir).count() == got.count()
