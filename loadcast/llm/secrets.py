"""Secrets in texts: fixed patterns, and strings that pass for random.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Any other string of letters and digits goes through a
battery of randomness tests in the encoding that its characters suggest: a
chi-squared test of an even use of the alphabet, a runs test about the
alphabet's middle, and a test of the correlation between neighbours.  Strings
that pass are weighed by how much likelier they are at random than as an
ordinary identifier, whose spelling is learnt from the corpus.  Which weight
suffices is decided over all strings of about the same length in the corpus, so
that of those reported at most a set share can be ordinary ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm import tokens
from loadcast.session import ship_package

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{8,}")  # with a letter and a digit
KINDS = ("assign", "access", "hex", "random")

ENCODINGS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz234567",
             "0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")
RANDOM_LEVEL = 0.001    # a string is not random if a test gives it a lower probability
FALSE_SHARE = 0.01      # most of the reported random strings that may be ordinary ones
CHANGE_RATE = 0.12      # how often identifiers change between small letters, capitals, digits and marks


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def encoding(text: str) -> str | None:
    """The smallest alphabet that has all characters of the string."""
    return next((a for a in ENCODINGS if not set(text) - set(a)), None)


def randomness(text: str, alphabet: str) -> float:
    """Chance of a string at least as irregular in the battery's tests, if it is random in this alphabet."""
    n, size = len(text), len(alphabet)
    at = np.array([alphabet.index(c) for c in text])
    # Even use, over as many equal ranges of the alphabet as leave five characters each.
    bins = max(2, min(size, n // 5))
    edges = np.floor(np.arange(bins + 1) * size / bins)
    expected = np.diff(edges) * n / size
    chi = float(((np.histogram(at, edges)[0] - expected) ** 2 / expected).sum())
    spread = 2 / (9 * (bins - 1))
    z = ((chi / (bins - 1)) ** (1 / 3) - (1 - spread)) / math.sqrt(spread)
    even = math.erfc(z / math.sqrt(2)) / 2
    # Runs above and below the middle.
    high = at >= size / 2
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b:
        return 0.0
    mean = 2 * a * b / n + 1
    variance = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
    runs = _normal_tail((1 + int((high[1:] != high[:-1]).sum()) - mean) / math.sqrt(variance))
    centred = at - at.mean()
    serial = _normal_tail(float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9)) * math.sqrt(n))
    return min(1.0, min(even, runs, serial) * 3)


_LETTER = np.full(256, 26)
_LETTER[0x61:0x7B] = np.arange(26)


def learn_spelling(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each letter follows another in the texts: a row for each letter before and one for none, a column for each letter."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 * 26, np.int64)
        for batch in batches:
            for chunk in tokens.chunks(batch.column(0)):
                letters = _LETTER[tokens.LOWER[chunk.data]]
                before = np.append(26, letters[:-1])
                before[chunk.bounds[:-1][np.diff(chunk.bounds) > 0]] = 26
                total += np.bincount((before * 26 + letters)[letters < 26], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    rows = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(27 * 26)
    counts[rows["pair"].to_numpy()] += rows["n"].to_numpy()
    counts = counts.reshape(27, 26)
    return counts / counts.sum(1, keepdims=True)


def _kind(c: str) -> str:
    return "digit" if c.isdigit() else "capital" if c.isupper() else "small" if c.islower() else "mark"


def evidence(text: str, spelling: np.ndarray) -> float:
    """Logarithm of how much likelier a string is at random than as an ordinary identifier, lowered by what the battery finds odd.

    Minus infinity if the battery rejects that it is random.
    """
    alphabet = encoding(text)
    chance = 0.0 if alphabet is None else randomness(text, alphabet)
    if chance < RANDOM_LEVEL:
        return -math.inf
    # The encoding was chosen among these to suit the string.
    total = math.log(chance) - math.log(len(ENCODINGS)) - len(text) * math.log(len(alphabet))
    before, letter_before = None, 26
    for c in text:
        kind = _kind(c)
        total -= math.log(1 / 4 if before is None else 1 - CHANGE_RATE if kind == before else CHANGE_RATE / 3)
        if kind in ("small", "capital"):
            letter = ord(c.lower()) - ord("a")
            total -= math.log(spelling[letter_before, letter])
            letter_before = letter
        else:
            total += math.log(10 if kind == "digit" else 4)
            letter_before = 26
        before = kind
    return total


def length_class(text: str) -> int:
    """Strings whose lengths differ by less than a fifth are judged together."""
    return int(4 * math.log2(len(text)))


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every match of the fixed patterns."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def candidates(text: str, patterns: list[tuple[str, int, int]]) -> Iterator[re.Match]:
    """Strings of letters and digits that no pattern's match touches."""
    return (m for m in CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for _, a, b in patterns))


def find_secrets(text: str, spelling: np.ndarray, least: dict[int, float]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; strings inside a pattern's match are not reported again.

    ``least`` has the evidence that a random string of each length class needs.
    """
    found = find_patterns(text)
    found += [("random", *m.span()) for m in candidates(text, found)
              if (needed := least.get(length_class(m[0]))) is not None and evidence(m[0], spelling) >= needed]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def needed_evidence(counts: dict[int, dict[int, int]], strings: dict[int, int], share: float = FALSE_SHARE) -> dict[int, float]:
    """For each length class, the least evidence with which at most ``share`` of the reported strings are expected to be ordinary.

    An ordinary string has evidence ``e`` or more with a chance of at most exp(-e), so reporting ``k`` of ``m`` strings is
    safe if all of them have at least log(m / (share k)).  ``counts`` has the strings of each class by whole evidence.
    """
    least = {}
    for length, by_evidence in counts.items():
        reported = 0
        for whole in sorted(by_evidence, reverse=True):
            reported += by_evidence[whole]
            if whole >= math.log(strings[length] / (share * reported)):
                least[length] = whole
    return least


def judge_lengths(docs: DataFrame, spelling: np.ndarray, text_col: str = "text") -> dict[int, float]:
    """The evidence that random strings of each length class need, from all strings of the corpus."""
    ship_package(docs.sparkSession)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int | None], int] = {}
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                for m in candidates(text, find_patterns(text)):
                    found = evidence(m[0], spelling)
                    key = length_class(m[0]), math.floor(found) if found > 0 else None
                    total[key] = total.get(key, 0) + 1
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in total], pa.int32()), pa.array([k[1] for k in total], pa.int32()),
                                              pa.array(list(total.values()), pa.int64())], ["length", "evidence", "n"])

    rows = (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(weigh, "length int, evidence int, n long")
            .groupBy("length", "evidence").agg(F.sum("n").alias("n")).collect())
    counts: dict[int, dict[int, int]] = {}
    strings: dict[int, int] = {}
    for r in rows:
        strings[r.length] = strings.get(r.length, 0) + r.n
        if r.evidence is not None:
            counts.setdefault(r.length, {})[r.evidence] = r.n
    return needed_evidence(counts, strings)


def redact(text: str, found: list[tuple[str, int, int]], mark: str) -> str:
    """The text with ``mark`` in place of every secret; overlapping ones become one mark."""
    parts, at = [], 0
    for _, start, end in found:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


SPANS = "array<struct<kind: string, start: long, stop: long>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
         mark: str | None = None, ordinary: DataFrame | None = None) -> DataFrame:
    """The secrets of every row's text as ``secrets``: kind, start and end in characters, end exclusive.

    The columns named in ``keep`` come back too; with ``mark`` also the text,
    secrets replaced by it.  Null and empty texts have no secrets; repeated
    rows come back each.  The spelling of ordinary words is learnt from the
    texts themselves or, if these are few, from those of ``ordinary``.
    """
    ship_package(docs.sparkSession)
    spelling = learn_spelling(docs if ordinary is None else ordinary, text_col)
    least = judge_lengths(docs, spelling, text_col)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [find_secrets(t, spelling, least) if t else [] for t in texts]
            spans = pa.array([[{"kind": k, "start": a, "stop": b} for k, a, b in row] for row in found], _ARROW_SPANS)
            clean = [pa.array([redact(t, f, mark) if f else t for t, f in zip(texts, found)], pa.string())] if mark is not None else []
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), spans, *clean], [*kept, "secrets", *["text"] * len(clean)])

    names = [id_col, *(keep or [])]
    kept = [f"kept{k}" for k in range(len(names))]
    rows = docs.select(*(F.col(c).alias(k) for c, k in zip(names, kept)), F.col(text_col).alias("text"))
    kinds = [f"{k} {rows.schema[k].dataType.simpleString()}" for k in kept]
    found = rows.mapInArrow(search, ", ".join([*kinds, f"secrets {SPANS}", *["text string"] * (mark is not None)]))
    return found.withColumnsRenamed({**dict(zip(kept, names)), "text": text_col})
