"""Text quality from logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Words are runs of letters, of digits or of other marks, in their own case.
Features are single words and pairs of neighbours, hashed; a text's features
have the square root of their counts as values, scaled to unit length.  The
trainer takes a bounded sample of the labelled texts, deals it over several
tasks that each learn one text after another, and averages their weights by how
often each task has seen a feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm import tokens
from loadcast.session import ship_package

FEATURES = 1 << 18
TRAIN_ROWS = 24_000   # most labelled texts that the classifier learns from
SHARDS = 6            # tasks that learn side by side
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1  # step size, its offset, and the two penalties

# Letters (and all bytes of non-ASCII characters), digits, and other marks; white space is 0.
KINDS = np.full(256, 3, np.uint8)
KINDS[tokens.SPACES] = 0
KINDS[0x30:0x3A] = 2
KINDS[0x41:0x5B] = KINDS[0x61:0x7B] = KINDS[0x80:] = 1


def features(chunk: tokens.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of each text: their numbers, values, and where each text begins among them."""
    starts, ends, cuts = tokens.split_runs(KINDS[chunk.data], chunk.bounds)
    single = tokens.hash_ranges(chunk.data, starts, ends)
    text = np.repeat(np.arange(len(chunk)), np.diff(cuts))
    pair = tokens.mix(single[:-1] * np.uint64(3) + single[1:])[text[:-1] == text[1:]]
    pair_text = text[:-1][text[:-1] == text[1:]]
    # A word that comes again at once, or after one mark, is the same pair whatever the word.
    repeated = np.zeros(len(single), bool)
    for back in (1, 2):
        repeated[back:] |= (single[back:] == single[:-back]) & (text[back:] == text[:-back])
    again = np.flatnonzero(repeated & (KINDS[chunk.data[starts]] == 1))
    slots = np.concatenate([single, pair, np.zeros(len(again), np.uint64)]) % np.uint64(FEATURES)
    keys, n = np.unique((np.concatenate([text, pair_text, text[again]]).astype(np.uint64) << np.uint64(18)) | slots, return_counts=True)
    cuts = np.searchsorted(keys >> np.uint64(18), np.arange(len(chunk) + 1, dtype=np.uint64))
    norms = np.sqrt(np.maximum(tokens.text_sums(n.astype(np.float64), cuts), 1))
    return (keys % np.uint64(FEATURES)).astype(np.int64), np.sqrt(n) / np.repeat(norms, np.diff(cuts)), cuts


class Leader:
    """Follow-the-regularised-leader state of a logistic regression; the last place is the intercept."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
        self.visits = np.zeros(FEATURES + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        at, values = np.append(slots, FEATURES), np.append(values, 1.0)
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        grown = self.n[at] + slope * slope
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / ALPHA * w
        self.n[at] = grown
        self.visits[at] += 1


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    leader, held = Leader(), []
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for chunk in tokens.chunks(batch.column("text")):
            slots, values, cuts = features(chunk)
            held += [(slots[a:b], values[a:b], y) for a, b, y in zip(cuts, cuts[1:], labels[chunk.first : chunk.last])]
    for _ in range(EPOCHS):
        for text in held:
            leader.learn(*text)
    seen = np.flatnonzero(leader.visits)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(leader.weights(seen) * leader.visits[seen]),
                                      pa.array(leader.visits[seen])], ["feature", "weighted", "visits"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_rows: int = TRAIN_ROWS) -> np.ndarray:
    """Weights learnt from at most ``max_rows`` labelled texts, chosen by a hash of their ids.

    ``labels`` holds the rows to learn from; those with a null id or label are passed over.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
              .withColumn("order", F.xxhash64("id")).orderBy("order", "id", "label").limit(max_rows))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    learned = (sample.repartition(SHARDS, F.pmod("order", F.lit(SHARDS))).sortWithinPartitions("order", "text")
               .select("text", "label").mapInArrow(_train, "feature long, weighted double, visits double")
               .groupBy("feature").agg((F.sum("weighted") / F.sum("visits")).alias("weight")).toArrow())
    weights = np.zeros(FEATURES + 1)
    weights[learned["feature"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def quality_scores(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row and ``score``, the chance from 0 to 1 that its text has label 1.

    Null and empty texts have no features and get the intercept's score, as do
    all texts when nothing was learnt (0.5).  Repeated rows are scored each.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt = shared.value
        for batch in batches:
            for chunk in tokens.chunks(batch.column("text")):
                slots, values, cuts = features(chunk)
                total = tokens.text_sums(learnt[slots] * values, cuts) + learnt[-1]
                yield pa.RecordBatch.from_arrays([batch.column("id")[chunk.first : chunk.last],
                                                  pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
            .withColumnRenamed("id", id_col))
