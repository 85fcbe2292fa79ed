"""Ranked search for words: the best documents for each query, exactly, in whole-number scores.

A first job keeps, for every document, how often it has each word that some
query asks for.  The second turns slabs of documents into one list for each
word, with the word's part of each document's score.  For a query, the short
lists are added up to one list of sums, word after word; from then on this is
one list like the others, with its greatest sum as bound.  The lists are then
read together in order of documents.  Lists whose bounds together stay below the
query's k-th score cannot lift a document into the result on their own, so they
are only looked up for documents that others have brought up, and skipped in
between.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loadcast.llm import tokens
from loadcast.session import new_work_dir, ship_package

QUERY_BYTES = 1 << 25     # most text of queries that are answered in one go
SLAB_POSTINGS = 1 << 21   # entries of all lists that a task holds at a time
SHORT = 1 / 64            # lists with at most this share of a slab's documents are added up first
RANGE = 4096              # documents between two looks at which lists can be skipped

# Words are runs of digits, letters and all characters beyond ASCII.
_WORD = np.zeros(256, np.uint8)
_WORD[0x30:0x3A] = _WORD[0x61:0x7B] = _WORD[0x80:] = 1


def word_hashes(chunk: tokens.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of a chunk's words, A-Z lower-cased, and where each text begins among them."""
    data = tokens.LOWER[chunk.data]
    starts, ends, cuts = tokens.split_runs(_WORD[data], chunk.bounds)
    return tokens.hash_ranges(data, starts, ends), cuts


@dataclass
class Queries:
    """The distinct words of all queries, ascending, and for each query the places of its words among them."""

    ids: pa.Array
    words: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> Queries:
        table, found = table.combine_chunks(), []
        for column in table["text"].chunks:
            for chunk in tokens.chunks(column):
                hashes, cuts = word_hashes(chunk)
                found += [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
        words = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        ids = table["id"].chunk(0) if table["id"].num_chunks else pa.array([], table.schema.field("id").type)
        return cls(ids, words, [np.searchsorted(words, f) for f in found])


def _posting_lists(words: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many words each document has, and how often each of the queries' words."""
        for batch in batches:
            for chunk in tokens.chunks(batch.column("text")):
                hashes, cuts = word_hashes(chunk)
                text = np.repeat(np.arange(len(chunk)), np.diff(cuts))
                place = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
                known = words[place] == hashes if len(words) else np.zeros(len(hashes), bool)
                keys, n = np.unique(text[known] << 32 | place[known], return_counts=True)
                bounds = pa.array(np.searchsorted(keys >> 32, np.arange(len(chunk) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[chunk.first : chunk.last], pa.array(np.diff(cuts)),
                     pa.ListArray.from_arrays(bounds, pa.array((keys & 0xFFFFFFFF).astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(n.astype(np.int32)))], ["id", "n", "words", "times"])

    return count


@dataclass
class Weights:
    """What scores depend on beside a document: the weight of each word, the documents with words, and their words in all."""

    words: np.ndarray
    documents: int
    total: int

    def parts(self, word: np.ndarray, times: np.ndarray, n: np.ndarray) -> np.ndarray:
        """A word's part of the score of a document with ``n`` words that has it so many times."""
        long = 50 + 50 * n * self.documents // max(self.total, 1)
        return self.words[word] * (1_000_000_000 * times // (1000 * times + 20 * long))


def word_weight(documents: int, having: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


@dataclass
class Postings:
    """Documents in ascending order, their parts of the score, and the greatest part."""

    docs: np.ndarray
    parts: np.ndarray
    bound: int


def add_up(docs: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document once, in ascending order, with the sum of its parts."""
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    return docs[first], np.add.reduceat(parts[order], first) if len(first) else parts


def best_documents(lists: list[Postings], n_docs: int, k: int, least: int, short: float = SHORT, span: int = RANGE) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the greatest sums of parts of at least ``least`` (1 or more), ties to the smaller document."""
    few = [x for x in lists if len(x.docs) <= n_docs * short]
    lists = [x for x in lists if len(x.docs) > n_docs * short]
    if few:
        docs, parts = add_up(np.concatenate([x.docs for x in few]), np.concatenate([x.parts for x in few]))
        lists.append(Postings(docs, parts, int(parts.max(initial=0))))
    lists.sort(key=lambda x: x.bound)
    reach = np.cumsum([x.bound for x in lists])  # the most that a list and those of smaller bounds can add up to
    at = [0] * len(lists)
    best, best_docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for stop in range(span, n_docs + span, span):
        leading = int(np.searchsorted(reach, least))  # the lists before this one cannot reach the result together
        if leading == len(lists):
            break
        taken = []
        for i in range(leading, len(lists)):
            end = at[i] + int(np.searchsorted(lists[i].docs[at[i] :], stop))
            taken.append((lists[i].docs[at[i] : end], lists[i].parts[at[i] : end]))
            at[i] = end
        docs, sums = add_up(np.concatenate([t[0] for t in taken]), np.concatenate([t[1] for t in taken]))
        for i in reversed(range(leading)):
            able = sums + reach[i] >= least
            docs, sums = docs[able], sums[able]
            place = np.minimum(np.searchsorted(lists[i].docs, docs), len(lists[i].docs) - 1)
            sums = sums + np.where(lists[i].docs[place] == docs, lists[i].parts[place], 0)
        able = sums >= least
        best, best_docs = np.concatenate([best, sums[able]]), np.concatenate([best_docs, docs[able]])
        if len(best) > k:
            top = np.lexsort((best_docs, -best))[:k]
            best, best_docs = best[top], best_docs[top]
            least = int(best[-1])
    return best_docs, best


def _searcher(queries: Queries, weights: Weights, k: int, slab_postings: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of each slab for every query, without those that cannot be among the best of this task."""
        top = np.zeros((len(queries.terms), k), np.int64)  # the greatest scores so far
        for slab in _slabs(batches, slab_postings):
            slab = slab.take(pc.sort_indices(slab, [("id", "ascending")]))
            lists, of = slab["words"].combine_chunks(), slab["times"].combine_chunks()
            size = pc.list_value_length(lists).to_numpy()
            doc, word = np.repeat(np.arange(len(slab)), size), lists.flatten().to_numpy()
            parts = weights.parts(word, of.flatten().to_numpy().astype(np.int64), slab["n"].to_numpy()[doc])
            order = np.argsort(word, kind="stable")
            doc, parts, edges = doc[order], parts[order], np.searchsorted(word[order], np.arange(len(queries.words) + 1))
            filled = np.flatnonzero(np.diff(edges))
            bounds = np.zeros(len(queries.words), np.int64)
            if len(filled):
                bounds[filled] = np.maximum.reduceat(parts, edges[filled])
            asked, docs, scores = [], [], []
            for q, terms in enumerate(queries.terms):
                wanted = [Postings(doc[edges[t] : edges[t + 1]], parts[edges[t] : edges[t + 1]], int(bounds[t])) for t in terms if bounds[t]]
                found, score = best_documents(wanted, len(slab), k, max(int(top[q, 0]), 1))
                top[q] = np.sort(np.concatenate([top[q], score]))[-k:]
                asked.append(np.full(len(found), q))
                docs.append(found)
                scores.append(score)
            if asked:
                asked = pa.array(np.concatenate(asked))
                yield pa.RecordBatch.from_arrays([asked, queries.ids.take(asked), slab["id"].combine_chunks().take(pa.array(np.concatenate(docs))),
                                                  pa.array(np.concatenate(scores))], ["query", "item", "id", "score"])

    return search


def _slabs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows in tables of about ``most`` list entries."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("words")).to_numpy())
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(ends, before + most - size, "right")))
            held.append(batch.slice(first, stop - first))
            size += ends[stop - 1] - before
            first = stop
            if size >= most or first < len(batch):
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search(docs: DataFrame, items: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text",
           slab_postings: int = SLAB_POSTINGS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item's text, all if there are fewer.

    A word counts more the fewer documents have it, and less the longer the
    document is.  Returns ``item_col``, ``rank`` from 1, ``id_col`` and
    ``score``; equal scores go to the smaller id, null last.  Null and empty
    texts have no words: such documents are never found and do not count, such
    items find nothing.  Repeated documents are found each; an item that repeats
    with the same text is answered once.  Words are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = items.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text")).dropna(subset=["text"]).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES) or 1
    found = None
    for block in range(blocks):
        queries = Queries.of(asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow())
        answers = _search_block(rows, queries, asked.schema["id"].dataType.simpleString(), k, slab_postings).withColumn("block", F.lit(block))
        found = answers if found is None else found.unionByName(answers)
    best = W.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search_block(rows: DataFrame, queries: Queries, item_type: str, k: int, slab_postings: int) -> DataFrame:
    spark = rows.sparkSession
    path, kind = new_work_dir(spark, "word_lists"), rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(_posting_lists(queries.words), f"id {kind}, n long, words array<int>, times array<int>").write.parquet(path)
    lists = spark.read.parquet(path).where("n > 0")
    totals = lists.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    having = lists.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).toArrow()
    weights = np.zeros(len(queries.words), np.int64)
    weights[having["word"].to_numpy()] = [word_weight(totals.documents, n) for n in having["n"].to_pylist()]
    return lists.mapInArrow(_searcher(queries, Weights(weights, totals.documents, totals.words), k, slab_postings),
                            f"query long, item {item_type}, id {kind}, score long")
