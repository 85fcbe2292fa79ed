"""Languages of a text as a mixture, estimated from character n-grams.

Training counts hashed byte n-grams for each language over all labelled texts.
For a text, every word is drawn from one of the text's languages: expectation
maximisation finds their proportions from the words' n-gram likelihoods.  The
text's set of languages is the one whose likelihood, less a penalty for each
language that grows with the logarithm of the number of words, is greatest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm import tokens
from loadcast.session import ship_package

GRAMS = 1 << 16       # places of the hashed n-gram table
STEPS = 6             # of expectation maximisation for each set of languages
PENALTY = 2.0         # log-likelihood that a further language must add, times log(1 + words)
UNDETERMINED = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[0x61:0x7B] = True


@dataclass
class Profiles:
    """Log probability of every hashed n-gram (rows) in every language (columns)."""

    names: list[str]
    log_likelihood: np.ndarray


def ngrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed n-gram of the four bytes that begin at each byte of lower-cased texts; a text is followed by spaces."""
    wide = np.zeros(len(data) + 3, np.uint32)
    wide[: len(data)] = data
    code = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    for left in (1, 2, 3):  # bytes from here to the end of the text
        at = bounds[1:][np.diff(bounds) >= left] - left
        own = np.uint32((1 << 8 * left) - 1)
        code[at] = code[at] & own | np.uint32(0x20202020) & ~own
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _plain(chunk: tokens.Chunk) -> np.ndarray:
    """A chunk's bytes in lower case with every ASCII character but letters as a space."""
    data = tokens.LOWER[chunk.data]
    return np.where(_LETTERS[data] | (data >= 0x80), data, np.uint8(0x20))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        coded = batch.column("lang").dictionary_encode()
        for chunk in tokens.chunks(batch.column("text")):
            grams = ngrams(_plain(chunk), chunk.bounds).astype(np.int64)
            code = np.repeat(coded.indices[chunk.first : chunk.last].to_numpy(), np.diff(chunk.bounds))
            for k in np.unique(code):
                counts = np.bincount(grams[code == k], minlength=GRAMS)
                name = coded.dictionary[int(k)].as_py()
                totals[name] = totals.get(name, 0) + counts
    for name, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                         ["lang", "gram", "n"])


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """N-gram profiles of every language named in ``docs``; rows without a language or text teach nothing."""
    ship_package(docs.sparkSession)
    counts = (docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
              .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    coded = counts["lang"].combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    names = sorted(coded.dictionary.to_pylist())
    table = np.zeros((GRAMS, len(names)))
    column = np.array([names.index(x) for x in coded.dictionary.to_pylist()], np.int64)
    table[counts["gram"].to_numpy(), column[coded.indices.to_numpy()] if len(names) else []] = counts["n"].to_numpy()
    return Profiles(names, np.log((table + 0.5) / (table.sum(0) + 0.5 * GRAMS)).astype(np.float32))


def proportions(likelihood: np.ndarray, text: np.ndarray, cuts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log likelihood of the text under them.

    ``likelihood`` has a row of relative word likelihoods (greatest 1) for each word, ``allowed`` a row for each text.
    """
    shares = allowed / np.maximum(allowed.sum(1, keepdims=True), 1)
    one, n = np.ones(likelihood.shape[1]), np.maximum(np.diff(cuts), 1)[:, None]
    for _ in range(STEPS):
        joint = likelihood * shares[text]
        joint /= np.maximum(joint @ one, 1e-300)[:, None]
        shares = tokens.text_sums(joint, cuts) / n
    total = np.log(np.maximum((likelihood * shares[text]) @ one, 1e-300))
    return shares, tokens.text_sums(total, cuts)


def infer(chunk: tokens.Chunk, profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages chosen for each text, and whether the text has words of letters.

    A text gets one language more as long as its likelihood grows by more than the penalty.
    """
    data = _plain(chunk)
    starts, _, cuts = tokens.split_runs((data != 0x20).view(np.uint8), chunk.bounds)
    kinds, n = len(profiles.names), np.diff(cuts)
    if not len(starts):
        return np.zeros((len(chunk), kinds)), np.zeros(len(chunk), bool)
    text = np.repeat(np.arange(len(chunk)), n)
    # A word reaches to the next one of its text or to the text's end.
    edges = np.column_stack([starts, np.minimum(np.append(starts[1:], len(data)), chunk.bounds[text + 1])]).reshape(-1)
    by_gram = profiles.log_likelihood[np.append(ngrams(data, chunk.bounds), 0)]
    by_word = np.add.reduceat(by_gram, edges, axis=0)[::2].astype(np.float64)
    likelihood = np.exp(by_word - by_word.max(1, keepdims=True))
    every, _ = proportions(likelihood, text, cuts, np.ones((len(chunk), kinds)))
    rank = np.argsort(np.argsort(-every, axis=1, kind="stable"), axis=1)
    best, best_value, going = every, np.full(len(chunk), -np.inf), np.flatnonzero(n)
    for size in range(1, kinds + 1):
        asked = np.isin(text, going)
        own_cuts = np.concatenate([[0], np.cumsum(n[going])])
        shares, value = proportions(likelihood[asked], np.repeat(np.arange(len(going)), n[going]), own_cuts, (rank[going] < size).astype(float))
        value -= PENALTY * size * np.log1p(n[going])
        better = value > best_value[going]
        going = going[better]
        best[going], best_value[going] = shares[better], value[better]
        if not len(going):
            break
    return best, n > 0


def predict_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """The languages of every row's text.

    Returns the id (and the columns named in ``keep``, the text among them if wanted) with ``lang_pred`` (the
    language with the greatest share), ``score`` (that share, 0 to 1) and
    ``languages`` (a map from each language of the text to its share).  Null
    texts, texts without a letter, and all texts when no language was learnt
    are ``und`` with score 0.  Repeated rows are predicted each.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for chunk in tokens.chunks(batch.column("text")):
                part = batch.slice(chunk.first, len(chunk))
                if known.names:
                    shares, lettered = infer(chunk, known)
                    ascii_letters = tokens.text_sums(_LETTERS[tokens.LOWER[chunk.data]], chunk.bounds) > 0
                    for k in np.flatnonzero(lettered & ~ascii_letters):  # only these may be words without letters
                        lettered[k] = any(map(str.isalpha, part.column("text")[int(k)].as_py() or ""))
                else:
                    shares, lettered = np.zeros((len(chunk), 1)), np.zeros(len(chunk), bool)
                top = shares.argmax(1)
                names = [known.names[k] if ok else UNDETERMINED for k, ok in zip(top, lettered)]
                mixed = [{known.names[k]: float(row[k]) for k in np.flatnonzero(row > 0.005)} if ok else {}
                         for row, ok in zip(shares, lettered)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in sources), pa.array(names, pa.string()),
                     pa.array(np.where(lettered, np.clip(shares[np.arange(len(top)), top], 0, 1), 0.0)),
                     pa.array(mixed, pa.map_(pa.string(), pa.float64()))],
                    [*kept, "lang_pred", "score", "languages"])

    wanted = [id_col, *(keep or [])]
    kept = [f"kept{k}" for k in range(len(wanted))]
    # The text is sent to the workers once, whether it is kept or not.
    sources = ["text" if c == text_col else k for c, k in zip(wanted, kept)]
    rows = docs.select(*(F.col(c).alias(k) for c, k in zip(wanted, kept) if c != text_col), F.col(text_col).cast("string").alias("text"))
    kinds = [f"{k} {rows.schema[s].dataType.simpleString()}" for k, s in zip(kept, sources)]
    found = rows.mapInArrow(predict, ", ".join([*kinds, "lang_pred string, score double, languages map<string, double>"]))
    return found.select(*(F.col(k).alias(c) for c, k in zip(wanted, kept)), "lang_pred", "score", "languages")
