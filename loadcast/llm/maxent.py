"""Language-model scores from a hashed maximum-entropy model with class-factored softmax.

The probability of a word is
``P(class | context) * P(slot | class, context) * P(word | slot)``.  Words fall
into classes by their endings, and endings are grouped by the company they keep
in the corpus, so every word has a class, seen or not.  Within a class, the most
frequent words have a slot each, and the others share slots by ending; words of
one slot differ by a bias each, whose optimum is the word's relative frequency.
One unseen word per shared slot has the half count that smooths the others.

Both softmaxes have hashed features of the context: the previous word, the two
previous words together, and the words two and three back.  The table of their
weights grows with the number of different contexts in the corpus, up to
``MOST_FEATURES`` rows (128 MB), as every scorer holds it; beyond, contexts share
rows more often.

Three jobs run over the training texts and all texts respectively: one counts
words and contexts, one trains the weights (each task takes gradient steps over
its own texts, then the weights are averaged by how often each feature was
seen), and one scores.  The most frequent words travel to the scorers in a table
of bounded size; the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm import tokens
from loadcast.session import new_work_dir, ship_package

CLASSES = 16          # of words; the last one is the end of a text
SLOTS = CLASSES       # in each class; the weights of both softmaxes stand in one table
NAMED = 12            # slots of a class that hold one frequent word each
ENDINGS = 512         # groups of word endings; the last one is the end of a text
ENDING_SHIFT = 55     # a word's key: its ending's group above 55 bits of its hash
ROW_CONTEXTS = 128    # different contexts for each row of the weight table
ROW_WORDS = 16        # words that a training task reads for each row, so that the weights it returns stay about as small as its texts
LEAST_FEATURES, MOST_FEATURES = 1 << 12, 1 << 21  # rows of the weight table
CONTEXT_SHARE = 1024  # one context in so many is counted, by its hash
HEAD_WORDS = 1 << 20  # most words whose counts are sent to every scorer
STEP_WORDS = 4096     # words of one gradient step
RATE = 0.4
COUNT_WORDS = 1 << 22  # words that a task counts at a time
OUT_ROWS = 1 << 16    # rows of trained weights that a task returns at a time

END_KEY = np.uint64((ENDINGS - 1) << ENDING_SHIFT)
_SKIPS = tokens.mix(np.arange(101, 105, dtype=np.uint64))
_WITHIN = tokens.mix(np.arange(201, 201 + CLASSES, dtype=np.uint64)) | np.uint64(1)
WORD, ENDING_PAIR, CONTEXT = range(3)  # what is counted


@dataclass
class Model:
    """What scoring needs: where words stand, how often they occur, and the softmax weights."""

    classes: np.ndarray      # ending -> class
    slots: np.ndarray        # ending -> slot of its words that have none of their own
    named: np.ndarray        # keys of the words with a slot of their own, ascending
    named_slots: np.ndarray
    prior: np.ndarray        # natural logs of the shares of the classes, then of the slots in each class
    slot_log10: np.ndarray   # class x slot -> log10 of its words plus smoothing
    head: np.ndarray         # keys of frequent words, ascending
    head_log10: np.ndarray   # log10(count + 0.5) of these
    complete: bool           # whether the head holds every known word
    features: int            # rows of the weight table
    weights: np.ndarray      # features x classes or slots


@dataclass
class Trained:
    """A model, the counts of the words that it leaves out, and the size of its training corpus."""

    model: Model
    rare: DataFrame
    n_tokens: int
    n_words: int


def _find(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in an ascending array, and where."""
    if not len(among):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    place = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return among[place] == keys, place


def word_keys(chunk: tokens.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a chunk's lower-cased words with an end after each text, and where each text begins among them."""
    chunk.data = tokens.LOWER[chunk.data]
    found = tokens.words(chunk)
    data, last = chunk.data, found.ends - 1
    code = np.zeros(len(last), np.uint64)
    for back in range(3):
        at = last - back
        code |= np.where(at >= found.starts, data[at], 0).astype(np.uint64) << np.uint64(8 * back)
    ending = np.minimum(tokens.mix(code) % np.uint64(ENDINGS), np.uint64(ENDINGS - 2))
    keys = (ending << np.uint64(ENDING_SHIFT)) | (found.hashes >> np.uint64(64 - ENDING_SHIFT))
    return np.insert(keys, found.cuts[1:], END_KEY), found.cuts + np.arange(len(found.cuts))


def context_hashes(keys: np.ndarray, cuts: np.ndarray) -> list[np.ndarray]:
    """Hashes of the features that are active for each word, from the words before it in its text."""
    at = np.arange(len(keys)) - np.repeat(cuts[:-1], np.diff(cuts))
    before = []
    for back in (1, 2, 3):
        moved = np.zeros_like(keys)
        moved[back:] = keys[:-back]
        before.append(np.where(at >= back, moved, np.uint64(0)))
    one, two, three = before
    mixed = (one * _SKIPS[0], one * _SKIPS[1] + two * _SKIPS[3], two * _SKIPS[2], three * _SKIPS[3])
    return [tokens.mix(x) for x in mixed]


@dataclass
class Choice:
    """One softmax for each word: its row of the prior, its rows of the weight table, and the outcome."""

    prior: np.ndarray
    active: list[np.ndarray]
    outcome: np.ndarray

    def part(self, at: slice) -> Choice:
        return Choice(self.prior[at], [rows[at] for rows in self.active], self.outcome[at])


def choices(model: Model, keys: np.ndarray, cuts: np.ndarray) -> tuple[Choice, Choice]:
    """The choice of each word's class, and that of its slot within the class."""
    ending = (keys >> np.uint64(ENDING_SHIFT)).astype(np.int64)
    kind = model.classes[ending]
    own, place = _find(keys, model.named)
    slot = np.where(own, model.named_slots[place], model.slots[ending]) if len(model.named) else model.slots[ending]
    half, size = np.uint64(32), np.uint64(model.features)
    hashes = context_hashes(keys, cuts)
    rows = lambda x: (((x >> half) * size) >> half).astype(np.int64)
    return (Choice(np.zeros(len(keys), np.int64), [rows(x) for x in hashes], kind),
            Choice(kind + 1, [rows(x * _WITHIN[kind]) for x in hashes], slot))


def probabilities(weights: np.ndarray, prior: np.ndarray, choice: Choice) -> np.ndarray:
    """The softmax of a choice, one row for each word."""
    scores = np.take(weights, choice.active[0], 0)
    for rows in choice.active[1:]:
        scores += np.take(weights, rows, 0)
    scores += prior[choice.prior]
    np.clip(scores, -60, 60, out=scores)
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(scores.shape[1], np.float32))[:, None]
    return scores


def slot_scores(model: Model, keys: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """log10 of each word's probability, but for the word's own count."""
    kinds, slots = choices(model, keys, cuts)
    found = -model.slot_log10[kinds.outcome, slots.outcome]
    for at in range(0, len(keys), STEP_WORDS):
        here = slice(at, at + STEP_WORDS)
        for choice in (kinds.part(here), slots.part(here)):
            chance = probabilities(model.weights, model.prior, choice)
            found[here] += np.log10(chance[np.arange(len(chance)), choice.outcome])
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of words and of pairs of neighbouring endings, and a fixed share of the contexts."""
    held, contexts, size = [], [], 0
    pairs = np.zeros(ENDINGS * ENDINGS, np.int64)

    def counted():
        for kind, found in ((WORD, held), (CONTEXT, contexts)):
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield _rows(kind, keys.view(np.int64), n)

    for batch in batches:
        for chunk in tokens.chunks(batch.column(0)):
            keys, cuts = word_keys(chunk)
            ending = (keys >> np.uint64(ENDING_SHIFT)).astype(np.int64)
            pairs += np.bincount(ending[:-1] * ENDINGS + ending[1:], minlength=len(pairs))
            held.append(keys)
            contexts += [x[x % np.uint64(CONTEXT_SHARE) == 0] for x in context_hashes(keys, cuts)]
            size += len(keys)
            if size >= COUNT_WORDS:
                yield from counted()
                held, contexts, size = [], [], 0
    if held:
        yield from counted()
    seen = np.flatnonzero(pairs)
    yield _rows(ENDING_PAIR, seen, pairs[seen])


def _rows(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(n)],
                                      ["kind", "key", "n"])


def ending_classes(pairs: np.ndarray, n_classes: int = CLASSES) -> np.ndarray:
    """Group endings by the endings that stand next to them (k-means on the leading directions)."""
    totals = pairs.sum(0) + pairs.sum(1)
    company = np.hstack([np.sqrt(side / np.maximum(side.sum(1, keepdims=True), 1)) for side in (pairs, pairs.T)])
    weight = np.sqrt(totals)[:, None]
    company = company - (company * totals[:, None]).sum(0) / max(totals.sum(), 1)
    _, _, directions = np.linalg.svd(weight * company, full_matrices=False)
    points = company @ directions[:n_classes].T
    groups = n_classes - 1
    # The first centre is the most frequent ending; each next one is frequent and far from the others.
    chosen = [int(totals[:-1].argmax())]
    for _ in range(groups - 1):
        away = ((points[:, None] - points[chosen][None]) ** 2).sum(2).min(1) * totals
        away[-1] = -1
        chosen.append(int(away.argmax()))
    centres = points[chosen]
    for _ in range(30):
        nearest = ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1)
        for k in range(groups):
            if (mass := totals[nearest == k]).sum():
                centres[k] = np.average(points[nearest == k], axis=0, weights=mass)
    nearest[-1] = n_classes - 1
    return nearest


def gradient_step(model: Model, weights: np.ndarray, visits: np.ndarray, choice: Choice) -> None:
    """Move the weights towards the outcomes of a choice; features seen often move less."""
    slope = -probabilities(weights, model.prior, choice)
    slope[np.arange(len(slope)), choice.outcome] += 1
    # Two weights at a time, as the parts of one complex number: half as many additions.
    twos, places = weights.reshape(-1).view(np.complex64), np.arange(weights.shape[1] // 2)
    for rows in choice.active:
        before = visits[rows]
        np.add.at(visits, rows, 1.0)
        now = visits[rows]
        rate = np.minimum(RATE / np.sqrt(1 + now), 0.5 / (now - before)).astype(np.float32)
        np.add.at(twos, (rows[:, None] * len(places) + places).reshape(-1), (slope * rate[:, None]).view(np.complex64).reshape(-1))


def _trainer(model: Model):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gradient steps over this task's texts; then its weights, times the visits of each feature."""
        weights, visits = np.zeros((model.features, CLASSES), np.float32), np.zeros(model.features)
        for batch in batches:
            for chunk in tokens.chunks(batch.column(0)):
                keys, cuts = word_keys(chunk)
                both = choices(model, keys, cuts)
                for at in range(0, len(keys), STEP_WORDS):
                    for choice in both:
                        gradient_step(model, weights, visits, choice.part(slice(at, at + STEP_WORDS)))
        seen = np.flatnonzero(visits)
        for at in range(0, len(seen), OUT_ROWS):
            rows = seen[at : at + OUT_ROWS]
            scaled = (weights[rows] * visits[rows, None]).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(visits[rows]), *(pa.array(scaled[:, k]) for k in range(CLASSES))],
                ["feature", "visits", *(f"w{k}" for k in range(CLASSES))])

    return train


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums for each text over the words whose counts are at hand, and the keys of the other words."""
        model = shared.value
        for batch in batches:
            for chunk in tokens.chunks(batch.column("text")):
                keys, cuts = word_keys(chunk)
                log_class = slot_scores(model, keys, cuts)
                known, place = _find(keys, model.head)
                log_count = np.where(known, model.head_log10[place] if len(model.head) else 0, 0.0)
                if model.complete:
                    log_count[~known] = np.log10(0.5)
                    rest = np.zeros(0, np.int64)
                    rest_cuts = np.zeros(len(cuts), np.int32)
                else:
                    rest = np.flatnonzero(~known)
                    rest_cuts = np.searchsorted(rest, cuts).astype(np.int32)
                    rest = keys[rest].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[chunk.first : chunk.last], batch.column("held_out")[chunk.first : chunk.last],
                     pa.array(np.diff(cuts)), pa.array(tokens.text_sums(known, cuts).astype(np.int64)),
                     pa.array(tokens.text_sums(log_count, cuts)), pa.array(tokens.text_sums(log_class, cuts)),
                     pa.ListArray.from_arrays(pa.array(rest_cuts), pa.array(rest))],
                    ["id", "held_out", "n_tokens", "n_known", "log_count", "log_class", "rest"])

    return score


def shares(by_ending: np.ndarray, kinds: np.ndarray, classes: np.ndarray, keys: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
    """Slots of the words, and the sizes of classes and slots, from the words (and different words) of each ending.

    ``keys`` and ``n`` are the frequent words and their counts, of which the first of each class get a slot of their own.
    """
    slots, named, named_slots = np.zeros(ENDINGS, np.int64), [], []
    for kind in range(CLASSES):
        members = np.flatnonzero(classes == kind)
        slots[members] = NAMED + np.arange(len(members)) % (SLOTS - NAMED)
    ending = (keys >> np.uint64(ENDING_SHIFT)).astype(np.int64)
    sizes = np.zeros((CLASSES, SLOTS))
    left, left_kinds = by_ending.copy(), kinds.copy()
    for kind in range(CLASSES):
        words = np.flatnonzero(classes[ending] == kind)
        first = words[np.lexsort((keys[words], -n[words]))[:NAMED]]
        sizes[kind, : len(first)] = n[first] + 0.5
        np.subtract.at(left, ending[first], n[first])
        np.subtract.at(left_kinds, ending[first], 1)
        named.append(keys[first])
        named_slots.append(np.arange(len(first)))
    np.add.at(sizes, (classes, slots), left + 0.5 * left_kinds)
    for kind, slot in set(zip(classes.tolist(), slots.tolist())):
        sizes[kind, slot] += 0.5  # the unseen word
    named, named_slots = np.concatenate(named), np.concatenate(named_slots)
    order = np.argsort(named)
    with np.errstate(divide="ignore", invalid="ignore"):
        prior = np.log(np.vstack([sizes.sum(1) / sizes.sum(), sizes / sizes.sum(1, keepdims=True)]))
        return {"slots": slots, "named": named[order], "named_slots": named_slots[order], "slot_log10": np.log10(sizes),
                "prior": np.nan_to_num(prior, nan=-50, neginf=-50).astype(np.float32)}


def train(training: DataFrame, head_words: int = HEAD_WORDS) -> Trained:
    """Train a model on a table whose one column holds texts."""
    spark = training.sparkSession
    ship_package(spark)
    path = new_work_dir(spark, "word_counts")
    (training.mapInArrow(_count, "kind int, key long, n long")
     .groupBy("kind", "key").agg(F.sum("n").alias("n")).write.parquet(path))
    counts = spark.read.parquet(path)
    known = counts.where(F.col("kind") == WORD)
    contexts = counts.where(F.col("kind") == CONTEXT).count() * CONTEXT_SHARE

    by_ending = (known.groupBy(F.shiftrightunsigned("key", ENDING_SHIFT).alias("ending"))
                 .agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow())
    ending = by_ending["ending"].to_numpy().astype(np.int64)
    n_words, n_kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
    n_words[ending], n_kinds[ending] = by_ending["n"].to_numpy(), by_ending["kinds"].to_numpy()
    pair_rows = counts.where(F.col("kind") == ENDING_PAIR).select("key", "n").toArrow()
    pairs = np.zeros(ENDINGS * ENDINGS)
    pairs[pair_rows["key"].to_numpy()] = pair_rows["n"].to_numpy()
    classes = ending_classes(pairs.reshape(ENDINGS, ENDINGS))

    # The frequent words: those above the lowest count that leaves at most head_words of them.
    steps = (known.groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(F.min("n").alias("n"), F.count("*").alias("kinds"))
             .orderBy(F.desc("step")).collect())
    least, total = None, 0
    for step in steps:
        if (total := total + step.kinds) > head_words:
            break
        least = step.n
    head = known.where(F.col("n") >= least if least else F.lit(False)).select("key", "n").toArrow()
    keys = head["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, n = keys[order], head["n"].to_numpy()[order]
    features = int(np.clip(contexts // ROW_CONTEXTS, LEAST_FEATURES, MOST_FEATURES))
    model = Model(classes=classes, head=keys, head_log10=np.log10(n + 0.5), complete=total <= head_words, features=features,
                  weights=np.zeros((features, CLASSES), np.float32), **shares(n_words, n_kinds, classes, keys, n))

    small = replace(model, head=keys[:0], head_log10=model.head_log10[:0], weights=model.weights[:0])
    columns = [f"w{k}" for k in range(CLASSES)]
    tasks = max(1, int(n_words.sum()) // (ROW_WORDS * features))
    learned = (training.coalesce(tasks).mapInArrow(_trainer(small), ", ".join(["feature long, visits double", *(f"{c} float" for c in columns)]))
               .groupBy("feature").agg(*((F.sum(c) / F.sum("visits")).cast("float").alias(c) for c in columns)).toArrow())
    feature = learned["feature"].to_numpy()
    for k, column in enumerate(columns):  # one at a time: the driver holds the weights twice, not four times
        model.weights[feature, k] = learned[column].to_numpy()
    rare = known.where(F.col("n") < least if least else F.lit(True)).select("key", F.col("n").alias("found"))
    return Trained(model, rare, int(n_words.sum()), int(n_kinds.sum()))


def language_model_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                          head_words: int = HEAD_WORDS) -> DataFrame:
    """Score every text by a model trained on the rows where ``held_out`` is false.

    Returns one row per input row: the id, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word frequencies) and
    ``score`` (log10 probability under the model).  A null text counts as empty
    and has its end only; a null ``held_out`` counts as held out.  Repeated rows
    are scored each.  With nothing to train on, every word is equally unknown.
    Words are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(held_out, F.lit(True)).alias("held_out"))
    trained = train(rows.where(~F.col("held_out")).select("text"), head_words)
    model, n_train, n_known = trained.model, trained.n_tokens, trained.n_words
    scored = rows.mapInArrow(_scorer(spark.sparkContext.broadcast(model)), (
        f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "log_count double, log_class double, rest array<long>"))
    if not model.complete:
        # One row for each text and rare word (or none), the count of the word, and the sums of each text again.
        text = ["row", "id", "held_out", "n_tokens", "n_known", "log_count", "log_class"]
        scored = (scored.withColumn("row", F.monotonically_increasing_id())
                  .select(*text, F.explode_outer("rest").alias("key")).join(trained.rare, "key", "left")
                  .groupBy(*text).agg(
                      F.count("found").alias("more"),
                      F.sum(F.when(F.col("key").isNotNull(), F.log10(F.coalesce("found", F.lit(0)) + 0.5))
                            .otherwise(0.0)).alias("log_more"))
                  .withColumns({"n_known": F.col("n_known") + F.col("more"), "log_count": F.col("log_count") + F.col("log_more")}))
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("log_count") - F.col("n_tokens") * float(np.log10(n_train + 0.5 * (n_known + 1)))).alias("base_score"),
        (F.col("log_count") + F.col("log_class")).alias("score"))
