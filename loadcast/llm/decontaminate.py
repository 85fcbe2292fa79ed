"""Benchmark passages in documents, found by winnowed fingerprints and confirmed word by word.

Texts become words; the smallest hash of short word runs in every sliding
window is a fingerprint.  A passage of a whole window's length leaves the same
fingerprint wherever it stands, so joining fingerprints finds every document
that can hold a passage.  In those documents each hit is extended to the exact
spans of words shared with a benchmark item.  Everything is built from column
expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.session import new_work_dir

WINDOW = 10              # words of a passage that count as contamination
BROADCAST_ROWS = 500_000  # most document keys (two numbers each) that are sent to every task
# Words are runs of digits, ASCII letters and all characters beyond ASCII.
WORD = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _runs(items: Column, length: int, of) -> Column:
    """``of`` each run of ``length`` consecutive elements; an empty array where there are fewer."""
    starts = F.sequence(F.lit(1), F.size(items) - length + 1)
    return F.when(F.size(items) >= length, F.transform(starts, lambda i: of(F.slice(items, i, F.lit(length)))))


def winnow(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace ``words`` by ``marks``: fingerprints of which any run of words of these lengths leaves at least one.

    For each length, short runs of words are hashed and the smallest hash of every sliding window is kept.
    """
    kept = [c for c in rows.columns if c != "words"]
    gram = {length: max(1, length * 2 // 5) for length in lengths}
    hashed = rows.select(*kept, *(_runs(F.col("words"), g, F.xxhash64).alias(f"hashes{g}") for g in sorted(set(gram.values()))))
    marks = [F.coalesce(_runs(F.col(f"hashes{gram[n]}"), n - gram[n] + 1, F.array_min), F.array().cast("array<bigint>"))
             for n in lengths]
    return hashed.select(*kept, F.array_distinct(F.concat(*marks) if len(marks) > 1 else marks[0]).alias("marks"))


def _exact_words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of every document that stand in a passage of ``window`` words of a benchmark item.

    Case of A-Z does not matter.  An item with fewer words is one passage; one
    without words, or null, has none.  Returns for each row the id, ``n_words``,
    ``n_hit`` (words inside passages), ``items`` (ids of the items as sorted
    texts) and ``spans`` (first word and number of words of each passage).
    Null and empty texts have no words; repeated rows come back each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _exact_words(F.col(item_text_col)).alias("words"))
    passages = (items.where(F.size("words") > 0)
                .withColumn("length", F.least(F.size("words"), F.lit(window)))
                .select("item", "length", F.explode(F.transform(
                    F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
                    lambda i: F.slice("words", i, F.col("length")))).alias("passage"))
                .groupBy("length", "passage").agg(F.collect_set("item").alias("items")))
    lengths = sorted(r.length for r in passages.select("length").distinct().collect())  # at most ``window`` numbers

    text, none = F.col(text_col), F.array().cast("array<string>")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
                       F.coalesce(_exact_words(text), none).alias("words"))
    marked = winnow(rows.select("row", "id", "version", F.size("words").cast("long").alias("n_words"), "words"), lengths or [window])
    wanted = (winnow(passages.select(F.col("passage").alias("words")), lengths or [window])
              .select(F.explode("marks").alias("mark")).distinct().withColumn("met", F.lit(True)))
    path = new_work_dir(spark, "passage_candidates")
    (marked.select("row", "id", "version", "n_words", F.explode_outer("marks").alias("mark")).join(wanted, "mark", "left")
     .groupBy("row", "id", "version", "n_words").agg(F.coalesce(F.max("met"), F.lit(False)).alias("met")).write.parquet(path))
    counted = spark.read.parquet(path)

    # A text is known by its id, which can be null, and its hash.
    same = F.col("id").eqNullSafe(F.col("met_id")) & F.col("version").eqNullSafe(F.col("met_version"))
    suspects = counted.where("met").select(F.col("id").alias("met_id"), F.col("version").alias("met_version")).distinct()
    if suspects.count() <= BROADCAST_ROWS:
        suspects = F.broadcast(suspects)
    full = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
            .join(suspects, same, "left_semi")
            .select("id", "version", _exact_words(F.col("text")).alias("words")))
    runs = F.concat(*(F.coalesce(_runs(F.col("words"), n, lambda x: x), F.array().cast("array<array<string>>"))
                      for n in lengths or [window]))
    starts = F.concat(*(F.when(F.size("words") >= n, F.sequence(F.lit(0), F.size("words") - n))
                        .otherwise(F.array().cast("array<int>")) for n in lengths or [window]))
    hits = (full.select("id", "version", F.explode(F.arrays_zip(starts.alias("start"), runs.alias("passage"))).alias("at"))
            .select("id", "version", "at.start", "at.passage").join(passages, "passage")
            .groupBy(F.col("id").alias("met_id"), F.col("version").alias("met_version")).agg(
                F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda seen, span: F.struct(
            F.greatest(seen.end, span.start + span.length).alias("end"),
            (seen.words + F.greatest(F.lit(0), span.start + span.length - F.greatest(seen.end, span.start))).alias("words")),
        lambda seen: seen.words)
    return counted.join(hits, same, "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"))
