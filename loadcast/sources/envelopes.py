"""Decoding of metric messages (envelopes).

A message is ``{"dat": [fragment, ...], "err": text}``; a fragment carries a host
(``endpoint``), a counter and an array of ``{timestamp, value}`` points.
Redelivered rows repeat a whole row with the same ``kafka_offset`` and are
counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions import parsing
from loadcast.operators import copies
from loadcast.sources import schemas

OK, MALFORMED, NULL_DAT, EMPTY_DAT = "ok", "malformed", "null_dat", "empty_dat"


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per ``kafka_offset``; only messages whose offset repeats are shuffled with their payload."""
    return copies.distinct_rows(envelopes, ["kafka_offset"])


def parse_payload(payload: Column) -> Column:
    """Decode the payload JSON with the explicit schema; bad JSON fills the corrupt column."""
    return F.from_json(payload, schemas.PAYLOAD, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT})


def with_decoded(messages: DataFrame) -> DataFrame:
    """Parse the payload once and add ``dat``, ``err``, ``valid`` and ``status``.

    The parsed struct is referenced several times, so Catalyst keeps it in one
    projection instead of re-parsing it for every use.
    """
    parsed = messages.withColumn("msg", parse_payload(F.col("payload")))
    valid = F.col("msg")[schemas.CORRUPT].isNull()
    dat = F.col("msg")["dat"]
    status = (F.when(~valid, F.lit(MALFORMED))
              .when(dat.isNull(), F.lit(NULL_DAT))
              .when(F.size(dat) == 0, F.lit(EMPTY_DAT))
              .otherwise(F.lit(OK)))
    return parsed.select(
        *[c for c in messages.columns], dat.alias("dat"),
        F.when(valid, F.col("msg")["err"]).alias("err"), valid.alias("valid"), status.alias("status"),
    )


def points_in_message(dat: Column) -> Column:
    """Total number of points over all fragments; null or empty arrays count 0."""
    return F.aggregate(dat, F.lit(0), lambda acc, f: acc + F.coalesce(F.size(f["values"]), F.lit(0)))


def decode(envelopes: DataFrame) -> DataFrame:
    """Classify every distinct message.

    Columns: kafka_offset, kafka_partition, collector_key, record_time, status,
    n_fragments, n_points, err, has_err, payload.  ``status`` is ``malformed``
    (not valid JSON), ``null_dat``, ``empty_dat`` or ``ok``; a non-empty ``err``
    does not change it.
    """
    return classify(with_decoded(distinct_messages(envelopes)))


def classify(d: DataFrame) -> DataFrame:
    """The columns of ``decode`` for messages that are decoded already."""
    ok = F.col("status") == OK
    err = F.col("err")
    return d.select(
        "kafka_offset", "kafka_partition", "collector_key", "record_time", "status",
        F.when(ok, F.size("dat")).otherwise(F.lit(0)).cast("int").alias("n_fragments"),
        F.when(ok, points_in_message(F.col("dat"))).otherwise(F.lit(0)).cast("int").alias("n_points"),
        err.alias("err"),
        F.coalesce(F.length(err) > 0, F.lit(False)).alias("has_err"),
        "payload",
    )


def unusable(d: DataFrame) -> DataFrame:
    """The messages that are not ``ok``, of messages that are decoded already, in the columns of ``decode``."""
    # As in ``decoded_fragments``: a filter on the status itself would parse every payload once more, before copies are dropped.
    marked = d.select("*", F.explode_outer(F.when(F.col("status") != OK, F.array(F.lit(True)))).alias("_unusable"))
    return classify(marked.where(F.col("_unusable").isNotNull()))


def fragments(envelopes: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per fragment of each valid message, with ``fragment_pos`` (zero-based).

    ``dedup`` drops redelivered copies first; streams pass false and handle
    copies themselves (a streaming ``distinct`` would keep every offset in state).
    """
    msgs = envelopes.select("kafka_offset", "record_time", "collector_key", "payload")
    return decoded_fragments(with_decoded(distinct_messages(msgs) if dedup else msgs))


def decoded_fragments(d: DataFrame) -> DataFrame:
    """The fragments of messages that are decoded already."""
    # An outer explode followed by a filter on its output keeps the optimizer
    # from inferring a filter on (and so re-parsing) the payload.
    exploded = d.select(
        "kafka_offset", "record_time", "collector_key",
        F.posexplode_outer(F.when(F.col("valid"), F.col("dat"))).alias("fragment_pos", "f"),
    )
    return exploded.where(F.col("fragment_pos").isNotNull())


def typed_fragments(envelopes: DataFrame) -> DataFrame:
    """Fragments with numeric fields typed and their metadata kept.

    Numbers are taken when they are JSON integers or digit strings; ``comparison``
    falls back to the ``comparsion`` spelling when absent.  ``n_bad_values``
    counts points whose value is not a number.
    """
    f = F.col("f")
    comparison = F.coalesce(f["comparison"], f["comparsion"])
    values = f["values"]
    bad = F.size(F.filter(values, lambda v: parsing.finite_double_or_null(v["value"]).isNull()))
    return fragments(envelopes).select(
        "kafka_offset",
        F.col("fragment_pos").cast("int").alias("fragment_pos"),
        f["endpoint"].alias("endpoint"), f["nid"].alias("nid"),
        f["counter"].alias("counter"), f["dstype"].alias("dstype"),
        parsing.integer_or_null(f["step"]).try_cast("int").alias("step"),
        parsing.integer_or_null(f["start"]).alias("start_epoch"),
        parsing.integer_or_null(f["end"]).alias("end_epoch"),
        parsing.integer_or_null(comparison).alias("comparison"),
        F.coalesce(F.size(values), F.lit(0)).cast("int").alias("n_values"),
        F.coalesce(bad, F.lit(0)).cast("int").alias("n_bad_values"),
    )
