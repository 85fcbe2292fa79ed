"""Removing passages that repeat across or within documents, by hashing runs of consecutive sentences.

Sentences end at a full stop, exclamation or question mark of any script or at
a line's end.  Long ones are cut before the words with the smallest hash of
their surroundings, so the same words are cut alike wherever they stand.  In
scripts without spaces every character is a word, of less length.  From every
sentence, the shortest run forwards and the shortest run backwards with enough
sentences and words is hashed.  The first place of each run (by id, then
position) stays; in every other place its sentences go.  A repeated passage of
twice ``RUN_WORDS`` words is thus found wherever it stands; where it begins or
ends within a sentence, up to ``SENTENCE_WORDS`` words may stay at that end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm import tokens
from loadcast.session import ship_package

RUN_SENTENCES = 3
RUN_WORDS = 25
SENTENCE_WORDS = 12  # a longer sentence counts as several
HELD_RUNS = 1 << 20  # runs that a task compares before it sends them on

_STOPS = np.zeros(256, bool)
_STOPS[[0x21, 0x2E, 0x3F]] = True
# The marks of other scripts that end sentences or lines, as the numbers that their bytes make.
_FAR_STOPS = np.array([int.from_bytes(c.encode(), "big") for c in "\u0589\u061F\u06D4\u0964\u0965\u104B\u1362\u1367\u17D4\u2026\u2028\u2029"
                       "\u203C\u203D\u2047\u2048\u2049\u3002\uFF01\uFF0E\uFF1F\uFF61"])

WORD = 4  # length of a word; a Chinese or Japanese character has half of it, a Thai, Lao, Burmese or Khmer one a quarter


def split_words(chunk: tokens.Chunk) -> tuple[tokens.Words, np.ndarray]:
    """Words of a chunk, where scripts without spaces have one for each character, and the length of each."""
    data = chunk.data
    if not (data >= 0xE0).any():
        found = tokens.words(chunk)
        return found, np.full(len(found.starts), WORD)
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    a, b = data[leads].astype(np.int32), data[np.minimum(leads + 1, len(data) - 1)]
    sizes = np.full(len(leads), WORD)
    sizes[((a >= 0xE3) & (a <= 0xE9)) | ((a == 0xEF) & (b >= 0xBC) & (b <= 0xBE)) | ((a == 0xF0) & (b >= 0xA0) & (b <= 0xB3))] = WORD // 2
    sizes[((a == 0xE0) & (b >= 0xB8) & (b <= 0xBB)) | ((a == 0xE1) & np.isin(b, [0x80, 0x81, 0x82, 0x9E, 0x9F]))] = WORD // 4
    # Neighbouring characters get different kinds, so that each is a word.
    kinds = np.where(sizes < WORD, 2 + np.arange(len(leads)) % 2, ~tokens.SPACES[data[leads]]).astype(np.uint8)
    starts, ends, cuts = tokens.split_runs(np.repeat(kinds, np.diff(np.append(leads, len(data)))), chunk.bounds)
    return tokens.Words(starts, ends, tokens.hash_ranges(data, starts, ends), cuts), sizes[np.searchsorted(leads, starts)]


def _ends_sentence(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the words that end at these places end with a mark that ends a sentence."""
    stop = _STOPS[data[ends - 1]]
    far = np.flatnonzero(data[ends - 1] >= 0x80)
    if len(far):
        last = [data[np.maximum(ends[far] - k, 0)].astype(np.int64) for k in (1, 2, 3)]
        two = last[1] << 8 | last[0]
        stop[far] = np.isin(np.where(last[1] >= 0xC0, two, last[2] << 16 | two), _FAR_STOPS)
    return stop


def _cut_long(begins: np.ndarray, hashes: np.ndarray) -> None:
    """Let a sentence begin at the smallest hash of every ``SENTENCE_WORDS`` words in a row of a longer sentence."""
    firsts = np.flatnonzero(begins)
    sizes = np.diff(np.append(firsts, len(begins)))
    left = np.repeat(firsts + sizes, sizes) - np.arange(len(begins))  # words from here to the sentence's end
    at = np.flatnonzero((left >= SENTENCE_WORDS) & np.repeat(sizes > SENTENCE_WORDS, sizes))
    least = at.copy()
    for k in range(1, SENTENCE_WORDS):
        least = np.where(hashes[at + k] <= hashes[least], at + k, least)
    begins[least] = True


def sentence_runs(chunk: tokens.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of sentences in a chunk: text number, first byte, end byte (both within the text) and hash."""
    data = tokens.LOWER[chunk.data]
    lower = tokens.Chunk(chunk.first, chunk.last, data, chunk.bounds)
    found, sizes = split_words(lower)
    n = len(found.starts)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64)
    text = np.repeat(np.arange(len(chunk)), np.diff(found.cuts))
    lines = np.concatenate([[0], np.cumsum(data == 0x0A)])
    begins = np.ones(n, bool)  # whether a sentence begins at the word
    begins[1:] = _ends_sentence(data, found.ends[:-1]) | (lines[found.starts[1:]] > lines[found.ends[:-1]]) | (text[1:] != text[:-1])
    _cut_long(begins, found.hashes)
    edges = np.append(np.flatnonzero(begins), n)  # first word of every sentence, and the end
    place = np.arange(len(edges) - 1)
    of = text[edges[:-1]]
    low, high = np.searchsorted(of, of), np.searchsorted(of, of, "right")  # sentences of the same text

    length = np.concatenate([[0], np.cumsum(sizes)])[edges]  # of all words before
    onward = np.maximum(np.searchsorted(length, length[:-1] + RUN_WORDS * WORD), place + RUN_SENTENCES)
    back = np.minimum(np.searchsorted(length, length[1:] - RUN_WORDS * WORD, "right") - 1, place + 1 - RUN_SENTENCES)
    runs = np.concatenate([np.column_stack([place, onward])[onward <= high], np.column_stack([back, place + 1])[back >= low]])
    runs = np.unique(runs[:, 0] * (len(edges) + 1) + runs[:, 1])
    a, b = edges[runs // (len(edges) + 1)], edges[runs % (len(edges) + 1)]
    # Hash of the words of a run, from sums over all words as for the bytes of a word.
    up, down = tokens.powers(n + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes * up[:n])])
    base = chunk.bounds[text[a]]
    stops = np.where(b < found.cuts[text[a] + 1], found.starts[np.minimum(b, n - 1)], chunk.bounds[text[a] + 1])
    return text[a], found.starts[a] - base, stops - base, tokens.mix((sums[b] - sums[a]) * down[a])


def _send(ids: pa.Array, versions: np.ndarray, rows: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Runs in order of hash, id, text and place; those that are not the first here are already known to repeat."""
    number = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)
    order = np.lexsort((rows[:, 0], versions, number, hashes))
    ids, hashes, number, versions, rows = ids.take(pa.array(order)), hashes[order], number[order], versions[order], rows[order]
    repeats = np.zeros(len(order), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & ((number[1:] != number[:-1]) | (versions[1:] != versions[:-1]) | (rows[1:, 0] != rows[:-1, 0]))
    same = np.zeros(len(order), bool)  # the same place again: a repeated row
    same[1:] = (hashes[1:] == hashes[:-1]) & ~repeats[1:]
    # Known repeats need no comparison, so they are spread evenly.
    keys = np.where(repeats, tokens.mix(versions.view(np.uint64) + rows[:, 0].astype(np.uint64)), hashes)
    keep = pa.array(~same)
    return pa.RecordBatch.from_arrays(
        [c.filter(keep) for c in (pa.array(keys.view(np.int64)), pa.array(repeats), ids, pa.array(versions),
                                  pa.array(rows[:, 0].astype(np.int32)), pa.array(rows[:, 1].astype(np.int32)))],
        ["run", "repeats", "id", "version", "start", "stop"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0

    def sent():
        ids, *rest = zip(*held)
        return _send(pa.concat_arrays(ids), *map(np.concatenate, rest))

    for batch in batches:
        for chunk in tokens.chunks(batch.column("text")):
            text, start, stop, hashes = sentence_runs(chunk)
            place = pa.array(text + chunk.first)
            held.append((batch.column("id").take(place), batch.column("version").take(place).to_numpy(), np.column_stack([start, stop]), hashes))
            size += len(text)
            if size >= HELD_RUNS:
                yield sent()
                held, size = [], 0
    if held:
        yield sent()


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs in order of hash, id and place, those that repeat an earlier one."""
    first = np.zeros((0, 3), np.int64)  # run, text and start of the first place of the run before
    for batch in batches:
        known = batch.column("repeats").to_numpy(zero_copy_only=False)
        # A known repeat stands under a key of its own and never counts as a first place.
        compared = np.flatnonzero(~known)
        places = np.column_stack([batch.column(c).to_numpy()[compared] for c in ("run", "version", "start")]).astype(np.int64)
        places = np.concatenate([first, places])
        later = known.copy()
        if len(places):
            begins = np.ones(len(places), bool)
            begins[1:] = places[1:, 0] != places[:-1, 0]
            firsts = places[np.maximum.accumulate(np.where(begins, np.arange(len(places)), 0))]
            later[compared] = (places != firsts).any(1)[len(first) :]  # a repeated row stands at the first place again
            first = firsts[-1:]
        yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(later)) for c in ("version", "start", "stop")],
                                         ["version", "start", "stop"])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with ``version``, a hash of id and text that tells apart the texts of one id; null where the id is null."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.withColumn("version", F.when(F.col("id").isNotNull(), F.xxhash64("id", "text")))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges (``version``, ``start``, ``stop``) of runs of sentences that stand at an earlier place too."""
    ship_package(docs.sparkSession)
    rows = _texts(docs, id_col, text_col).dropna()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.mapInArrow(_runs, f"run long, repeats boolean, id {rows.schema['id'].dataType.simpleString()}, version long, start int, stop int")
            .repartition(partitions, "run").sortWithinPartitions("run", "id", "version", "start")
            .mapInArrow(_later, "version long, start int, stop int"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            if not spans.is_valid:
                texts.append(text.as_py())
                removed.append(0)
                continue
            data, kept, at = text.as_py().encode(), [], 0
            for span in spans.as_py():
                if span["start"] > at:
                    kept.append(data[at : span["start"]])
                at = max(at, span["stop"])
            kept.append(data[at:])
            texts.append(b"".join(kept).decode())
            removed.append(len(data) - sum(map(len, kept)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                         ["id", "text", "removed_bytes"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the sentences of passages that stand at an earlier place too.

    Earlier means a smaller id, or the same document further up; of different
    texts with one id, either can be the earlier one.  Returns the id, the
    remaining text and ``removed_bytes`` for each row.  Texts without repeated
    passages come back as they are, null and empty ones too; rows that repeat
    both id and text count as one place, and rows with a null id are never changed.
    """
    spans = (repeated_spans(docs, id_col, text_col).groupBy("version")
             .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans")))
    rows = _texts(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(spans, "version", "left").select("id", "text", "spans").mapInArrow(_cut, f"id {kind}, text string, removed_bytes long")
            .select(F.col("id").alias(id_col), F.col("text").alias(text_col), "removed_bytes"))
