"""Token ids of documents in Arrow stream files, as sequences of equal length that can be read without copying.

Every file is one Arrow stream with one batch.  A row is a sequence:

* ``ids``, a fixed-size list of unsigned ids, of 16 bits if the vocabulary allows and else of 32;
* ``mask``, a fixed-size list of bits, 1 for ids and 0 for the padding after the file's last document;
* ``documents``, the ids of the documents that begin in the sequence, and where.

Documents follow one another across sequences but not across files.  The schema
names the file's place in the order of all files.  Files are written by Spark's
own writer, so they go wherever Spark can write, and a lost task's are replaced.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loadcast.llm import tokens
from loadcast.session import ship_package

SEQUENCE = 2048        # ids of a sequence
FILE_IDS = 1 << 22     # ids after which a file ends with the document
HELD_WORDS = 500_000   # most words whose ids a worker remembers
END_OF_STREAM = "ÿÿÿÿ\0\0\0\0"  # the bytes that close an Arrow stream, as characters

# A word with the white space before it.  Byte-level vocabularies never join a character with an ASCII space after it,
# so words can be encoded one by one.  Other spaces stay inside a word, as vocabularies may take them for ordinary marks.
WORD = re.compile(r"\s*\S+(?:[^\S \t-\r]\s*\S*)*|\s+")


class Encoder:
    """A byte-level tokenizer that remembers the ids of words."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition)
        self.model.encode_special_tokens = True  # their names in a text are ordinary text
        self.model.model._resize_cache(0)  # it would hold words that are kept here
        self.kind = np.uint16 if self.model.get_vocab_size() <= 1 << 16 else np.uint32
        self.sizes = np.zeros(self.model.get_vocab_size(), np.int64)  # bytes of each id: its name has a character for each
        for name, k in self.model.get_vocab().items():
            self.sizes[k] = len(name)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as numbers of the vocabulary's ``kind``."""
        split = list(map(WORD.findall, texts))
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > HELD_WORDS:  # the words of these texts stay, common ones among them
            self.known = {word: self.known[word] for word in set().union(*split).intersection(self.known)}
        if new:
            found, = self.model.encode_batch_fast([new], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, self.kind)
            # The bytes of the ids add up to those of the words, which tells where each word's ids end.
            words = np.cumsum([0, *(len(w.encode()) for w in new)])
            cuts = np.searchsorted(np.cumsum(self.sizes[ids]), words, "right") * ids.itemsize
            self.known.update(zip(new, map(ids.tobytes().__getitem__, map(slice, cuts.tolist(), cuts[1:].tolist()))))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer, kept by a worker for its next tasks."""
    return Encoder(definition)


def stream(ids: np.ndarray, names: pa.Array, begins: np.ndarray, metadata: dict[str, str], sequence: int) -> bytes:
    """An Arrow stream, but for its last eight bytes, of documents that begin at these places among the ids."""
    rows = -(-len(ids) // sequence)
    full = np.zeros(rows * sequence, ids.dtype)
    full[: len(ids)] = ids
    mask = pa.array(np.arange(rows * sequence) < len(ids))
    documents = pa.StructArray.from_arrays([names, pa.array((begins % sequence).astype(np.int32))], ["id", "at"])
    cuts = np.searchsorted(begins, np.arange(rows + 1) * sequence).astype(np.int32)
    batch = pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(full), sequence), pa.FixedSizeListArray.from_arrays(mask, sequence),
         pa.ListArray.from_arrays(pa.array(cuts), documents)], ["ids", "mask", "documents"]).replace_schema_metadata(metadata)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    data = sink.getvalue().to_pybytes()
    assert data.endswith(END_OF_STREAM.encode("latin-1"))
    return data[:-8]


def write_sequences(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                    sequence: int = SEQUENCE, file_ids: int = FILE_IDS) -> None:
    """Encode every document, put ``end_id`` after it, and write all ids below ``path`` in ascending order of the documents' ids.

    ``tokenizer`` is the definition of a byte-level tokenizer (the text of its
    file).  A null text counts as empty and has its end only.  Null ids come
    first; documents that share an id follow one another.  ``sequence`` is the
    number of ids in a row, a multiple of 8.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, number = encoder(shared.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], model.kind).tobytes()
        held: list[bytes] = []
        names: list[pa.Array] = []
        size = 0

        def file() -> pa.RecordBatch:
            lengths = np.array(list(map(len, held))) // len(end)
            data = stream(np.frombuffer(b"".join(held), model.kind), pa.concat_arrays(names), np.cumsum(lengths) - lengths,
                          {"part": str(part), "file": str(number)}, sequence)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["stream"])

        for batch in batches:
            for chunk in tokens.chunks(batch.column("text")):
                texts = batch.column("text")[chunk.first : chunk.last].to_pylist()
                found = [ids + end for ids in model.encode([t or "" for t in texts])]
                held += found
                names.append(batch.column("id")[chunk.first : chunk.last])
                size += sum(map(len, found)) // len(end)
                if size >= file_ids:
                    yield file()
                    held, names, size, number = [], [], 0, number + 1
        if held:
            yield file()

    # A hash and a number tell documents with the same id apart, so one range never has to hold all of them.
    order = ["id", "hash", "tie"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumns(
        {"hash": F.xxhash64("text"), "tie": F.monotonically_increasing_id()})
    (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
     .select("id", "text").mapInArrow(pack, "stream binary").select(F.col("stream").cast("string"))
     .write.option("lineSep", END_OF_STREAM).option("encoding", "ISO-8859-1").option("maxRecordsPerFile", 1).text(path))


def sequences(source) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Ids of a file as a table with a sequence in each row, their mask, and the documents that begin in each.

    The mask has eight bits in a number, lowest first: ``numpy.unpackbits(mask[k], bitorder="little")`` is that of row k.

    ``source`` is anything that Arrow reads: from ``pyarrow.memory_map(file)``,
    nothing is copied, and only the rows that are used are read.
    """
    batch = pa.ipc.open_stream(source).read_next_batch()
    ids = batch.column("ids").flatten().to_numpy().reshape(len(batch), -1)
    mask = np.frombuffer(batch.column("mask").flatten().buffers()[1], np.uint8)[: ids.size // 8].reshape(len(batch), -1)
    return ids, mask, batch.column("documents")


def read_documents(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """Every document of the files below ``path``, in no certain order.

    Returns its ``id``, the place of its file (``part`` and ``file``), ``at``
    (ids before it in the file), ``n_tokens``, and ``ids_crc32``, a checksum of
    its ids as little-endian 32-bit numbers.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = content.as_buffer()
                if not data.size:
                    continue
                place = pa.ipc.open_stream(data).schema.metadata
                ids, mask, documents = sequences(data)
                inner = documents.flatten()
                begins = inner.field("at").to_numpy() + np.repeat(np.arange(len(ids)), documents.value_lengths().to_numpy()) * ids.shape[1]
                ends = np.append(begins[1:], int(np.bitwise_count(mask).sum()))
                flat = ids.reshape(-1)
                sums = [zlib.crc32(flat[a:b].astype("<u4")) for a, b in zip(begins, ends)]
                number = lambda name: pa.array(np.full(len(begins), int(place[name])))
                yield pa.RecordBatch.from_arrays([inner.field("id"), number(b"part"), number(b"file"), pa.array(begins), pa.array(ends - begins),
                                                  pa.array(sums, pa.int64())], ["id", "part", "file", "at", "n_tokens", "ids_crc32"])

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(read, f"id {id_type}, part long, file long, at long, n_tokens long, ids_crc32 long"))


def with_starts(documents: DataFrame) -> DataFrame:
    """The documents with ``start``, the number of ids before them in all files."""
    files = documents.groupBy("part", "file").agg(F.sum("n_tokens").alias("size"))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    # There are as many parts as tasks that wrote.
    parts = files.groupBy("part").agg(F.sum("size").alias("size")).select("part", before(W.orderBy("part")).alias("first"))
    places = files.withColumn("within", before(W.partitionBy("part").orderBy("file"))).join(parts, "part")
    return documents.join(places.select("part", "file", (F.col("first") + F.col("within")).alias("first")), ["part", "file"]).withColumn(
        "start", F.col("first") + F.col("at"))
