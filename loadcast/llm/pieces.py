"""SentencePiece encoding and decoding with a byte-pair vocabulary.

Texts fall into marked words: a word with the spaces before it.  The distinct
marked words of a batch are sorted, so that they form a trie when read one after
another, and the trie is walked depth first.  Each prefix keeps the state of its
best segmentation (the last piece and where it begins), and words that share a
prefix share that state.  A segmentation is the vocabulary's own if no two
neighbouring pieces would have been merged otherwise, so a step to a piece
scores nothing if it fits the piece before it and is barred if it does not; the
one path that is left gives the same pieces as merging pairs by rank.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.session import ship_package

MARK = "▁"  # stands for a space in the vocabulary's pieces
WORD = re.compile(r" *[^ \n]+| +|\n")
HELD_WORDS = 1_000_000  # most words whose pieces a worker remembers
BATCH_BYTES = 1 << 21


@dataclass
class Vocabulary:
    """Pieces with spaces for marks, their ids and ranks, and the ids of single bytes."""

    ids: dict[str, int]
    ranks: dict[str, float]
    content: list[bytes]  # by id; control pieces are empty
    first_byte: int
    reach: dict[str, int] = field(default_factory=dict)  # last two characters -> length of the longest piece with them
    fits: dict[tuple[int, int], bool] = field(default_factory=dict)
    known: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, ranks, content, first_byte = {}, {}, [], None
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                first_byte = k if first_byte is None else first_byte
                content.append(bytes([k - first_byte]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                content.append(b"")
            else:
                piece = piece.replace(MARK, " ")
                ids[piece], ranks[piece] = k, model.get_score(k)
                content.append(piece.encode())
        if first_byte is None:
            raise ValueError("the vocabulary has no pieces for single bytes, so not every text can be encoded")
        return cls(ids, ranks, content, first_byte)

    def __post_init__(self) -> None:
        self.edges = {k: (self._edge(piece, -1), self._edge(piece, 0)) for piece, k in self.ids.items()}
        for piece in self.ids:
            self.reach[piece[-2:]] = max(len(piece), self.reach.get(piece[-2:], 2))

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at a piece's right (-1) or left (0) edge while it is merged: each part and the rank at which it grows."""
        parts, edge = list(piece), []
        while len(parts) > 1:
            rank, at = max((self.ranks.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == -np.inf:
                break
            grown = parts[side]
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            if parts[side] != grown:
                edge.append((grown, rank))
        return [*edge, (parts[side], -np.inf)]

    def fit(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are side by side: no merge across their border ever comes first."""
        a, b = self.edges[left][0], self.edges[right][1]
        i = j = 0
        good = True
        while good:
            (x, x_rank), (y, y_rank) = a[i], b[j]
            across = self.ranks.get(x + y, -np.inf)
            good = across == -np.inf or across <= x_rank or across < y_rank  # of equal ranks the leftmost is merged
            if x_rank == y_rank == -np.inf:
                break
            if x_rank >= y_rank:
                i += 1
            else:
                j += 1
        self.fits[left, right] = good
        return good


def encode_words(words: Iterable[str], vocabulary: Vocabulary) -> Iterator[tuple[str, bytes]]:
    """Ids of each distinct word's pieces, as 32-bit numbers; the words come back in sorted order."""
    ids, fits, fit = vocabulary.ids, vocabulary.fits, vocabulary.fit
    low, high, reach = vocabulary.first_byte, vocabulary.first_byte + 256, vocabulary.reach
    last, begin, before = [0], [0], ""  # for each prefix length: the last piece of its segmentation, and where that begins
    for word in sorted(words):
        shared, most = 0, min(len(before), len(word))
        while shared < most and before[shared] == word[shared]:
            shared += 1
        del last[shared + 1 :], begin[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            longest = reach.get(word[end - 2 : end], 1) if end > 1 else 1
            for start in range(max(0, end - longest), end):
                piece = ids.get(word[start:end])
                if piece is None:
                    continue
                left = last[start]
                if not start or low <= left < high:
                    break
                good = fits.get((left, piece))
                if good if good is not None else fit(left, piece):
                    break
            else:  # a character without a piece: its bytes, the last of which stands for all
                start, piece = end - 1, low + word[end - 1].encode()[-1]
            last.append(piece)
            begin.append(start)
        found, end = array("i"), len(word)
        while end:
            if low <= last[end] < high:
                found.extend(low + b for b in reversed(word[end - 1].encode()))
            else:
                found.append(last[end])
            end = begin[end]
        found.reverse()
        yield word, found.tobytes()
        before = word


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> list[bytes | None]:
    """Ids of each text's pieces, as 32-bit numbers; a text begins with a space of its own, an empty one has no pieces."""
    known = vocabulary.known
    split = [WORD.findall(" " + text) if text else [] for text in texts]
    new = set().union(*split).difference(known)
    if len(known) + len(new) > HELD_WORDS:
        known.clear()
        new = set().union(*split)
    known.update(encode_words(new, vocabulary))
    return [None if text is None else b"".join(map(known.__getitem__, words)) for text, words in zip(texts, split)]


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``tokens`` of every row: piece ids of its text.

    Any text can be encoded and decoded exactly: characters without a piece
    become bytes.  A null text has null tokens, an empty one none.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            first = 0
            while first < len(batch):
                done = size[first - 1] if first else 0
                stop = max(first + 1, int(np.searchsorted(size, done + BATCH_BYTES, "right")))
                part = batch.slice(first, stop - first)
                ids = encode_texts(part.column("text").to_pylist(), words)
                cuts = np.cumsum([0, *(len(x or b"") // 4 for x in ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.frombuffer(b"".join(x or b"" for x in ids), np.int32)),
                                                  mask=pa.array([x is None for x in ids]))
                yield pa.RecordBatch.from_arrays([part.column("id"), tokens], ["id", "tokens"])
                first = stop

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>")
            .withColumnRenamed("id", id_col))


def decode_tokens(tokens: np.ndarray, cuts: np.ndarray, content: np.ndarray, places: np.ndarray) -> pa.Array:
    """Texts of lists of piece ids, from the bytes of all pieces and where each begins among them."""
    size = (places[1:] - places[:-1])[tokens]
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(places[tokens] - (ends - size), size)
    text_ends = np.concatenate([[0], ends])[cuts]
    data, filled = content[at], np.diff(text_ends) > 0
    keep = np.ones(len(data), bool)
    keep[text_ends[:-1][filled]] = False  # the space that encoding puts before a text
    bounds = text_ends - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[keep]))


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """The id, tokens and ``text`` of every row, from its piece ids; null tokens have a null text."""
    ship_package(encoded.sparkSession)
    content = np.frombuffer(b"".join(vocabulary.content), np.uint8)
    places = np.cumsum([0, *map(len, vocabulary.content)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                lists = part.column("tokens")
                ids = lists.flatten().to_numpy()
                cuts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
                texts = decode_tokens(ids, cuts, content, places).cast(pa.string())
                texts = pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, texts], ["id", "tokens", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>, text string")
            .withColumnsRenamed({"id": id_col, "tokens": tokens_col}))
