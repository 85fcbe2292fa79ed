"""The dataset manifest, ranked search and token files, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from llm_samples import ODD_TEXTS, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadcast.llm import lexical, manifest, token_files

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def plain_proofs(leaves):
    """Top of a tree over the leaves, and for each of them what it is hashed with, from the leaf upwards."""
    nodes, members, ways = leaves, [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
        for run in runs:
            for at in run:
                for leaf in members[at]:
                    ways[leaf].append("".join(nodes[x] for x in run if x != at))
        members = [sum((members[x] for x in run), []) for run in runs]
        nodes = [sha("".join(nodes[x] for x in run)) for run in runs]
    return nodes[0], ways


@pytest.mark.parametrize("levels", [2, 10])  # few levels: a small tree has several tiers of segments
def test_proofs_equal_a_plain_tree(make_docs, levels):
    langs = [None] * 9 + ["é"] * 33 + ["z"] + ["Zz"] * 4 + ["a"] * 2 + [""]
    random.Random(1).shuffle(langs)
    ids = [*range(40), 7, 7, 7, None, None, *range(100, 105)]
    docs = make_docs([f"text {k % 45}" for k in range(50)], ids=ids, lang=langs).withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("text")))
    got = manifest.prove(docs, "leaf", "lang", ["doc_id"], levels).withColumn("folded", manifest.fold(F.col("row.leaf"), F.col("siblings"))).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    rows = [(lang, i, sha(field(i) + field(f"text {k % 45}"))) for k, (i, lang) in enumerate(zip(ids, langs))]
    groups = sorted(set(langs), key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups}
    found = {g: plain_proofs([r[2] for r in trees[g]]) for g in groups}
    root, upper = plain_proofs([found[g][0] for g in groups])
    want = [(str(g), str(r[1]), r[2], found[g][0], root, "".join(way + up)) for g, up in zip(groups, upper) for r, way in zip(trees[g], found[g][1])]
    assert sorted((str(r.row.lang), str(r.row.doc_id), r.row.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.siblings))
                  for r in got) == sorted(want)
    assert all(r.folded == root for r in got)


def test_a_manifest_of_one_row_or_none(make_docs):
    docs = make_docs(["x"]).withColumn("leaf", F.sha2("text", 256))
    row, = manifest.prove(docs, "leaf", "lang", ["doc_id"]).collect()
    assert row.subroot == row.root == sha("x") and row.siblings == []
    assert manifest.prove(docs.limit(0), "leaf", "lang", ["doc_id"]).collect() == []


def plain_ranking(texts, items, k):
    split = lambda t: [w.decode() for w in re.findall(rb"[0-9a-z\x80-\xff]+", (t or "").encode().lower())]
    docs = {i: Counter(split(t)) for i, t in texts}
    docs = {i: c for i, c in docs.items() if c}
    n, total = len(docs), sum(c.total() for c in docs.values())
    having = Counter(w for c in docs.values() for w in c)
    found = set()
    for item, text in items:
        scores = []
        for i, counts in docs.items():
            long = 50 + 50 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 20 * long))
                        for w in set(split(text)) if w in counts)
            scores += [(-score, i)] if score else []
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("slab", [1 << 21, 900])
def test_ranking_equals_a_full_search(make_docs, spark, slab):
    texts = [prose(k % 170, sentences=1 + k % 7) for k in range(200)] + [*ODD_TEXTS[:-2], "KA-lo_mi É é", "É"]
    items = [(k, prose(k, sentences=2)) for k in range(12)] + [(20, "kalo KALO É"), (21, None), (22, ""), (23, "unheardof"), (5, prose(5, sentences=2))]
    got = lexical.search(make_docs(texts), spark.createDataFrame(items, "item_id long, text string"), 7, slab_postings=slab).collect()
    want = plain_ranking(list(enumerate(texts)), items, 7)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("short", [0.0, 0.1, 1.0])
def test_documents_that_are_skipped_are_never_among_the_best(short):
    rng = np.random.default_rng(3)
    for turn in range(200):
        n, lists, sums = 300, [], np.zeros(300, np.int64)
        for _ in range(rng.integers(0, 8)):
            docs = np.flatnonzero(rng.random(n) < rng.choice([0.02, 0.3, 0.9]))
            parts = rng.integers(1, rng.choice([3, 50]), len(docs))
            sums[docs] += parts
            lists += [lexical.Postings(docs, parts, int(parts.max()))] if len(docs) else []
        least = int(rng.choice([1, 20]))
        want = sorted((-s, d) for d, s in enumerate(sums.tolist()) if s >= least)[:5]
        docs, scores = lexical.best_documents(lists, n, 5, least, short, span=16)
        assert sorted(zip((-scores).tolist(), docs.tolist())) == want


def test_ranking_in_blocks_of_queries_and_with_empty_tables(make_docs, spark, monkeypatch):
    texts = [prose(k, sentences=2) for k in range(30)]
    items = spark.createDataFrame([(f"i{k}", prose(k, sentences=2)) for k in range(9)], "item_id string, text string")
    whole = sorted(map(tuple, lexical.search(make_docs(texts), items, 3).collect()))
    monkeypatch.setattr(lexical, "QUERY_BYTES", 400)
    assert sorted(map(tuple, lexical.search(make_docs(texts), items, 3).collect())) == whole and len(whole) == 27
    assert lexical.search(make_docs(texts).limit(0), items, 3).collect() == lexical.search(make_docs(texts), items.limit(0), 3).collect() == []


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_words_give_the_ids_of_whole_texts(definition):
    rng = random.Random(2)
    signs = "ab é\n\t \x1c\x85\xa0 　'st!?.1２😀<|endoftext|>"
    texts = [prose(1), *("".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(3000))]
    model = Tokenizer.from_str(definition)
    model.encode_special_tokens = True
    encoder = token_files.Encoder(definition)
    got = encoder.encode(texts)
    assert [np.frombuffer(g, encoder.kind).tolist() for g in got] == [model.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_are_read_back(make_docs, spark, work_dir, definition):
    texts = [prose(k, sentences=1 + k % 9) for k in range(60)] + ODD_TEXTS
    ids = [*range(60, 0, -1), *range(100, 100 + len(ODD_TEXTS) - 2), 5, None]
    token_files.write_sequences(make_docs(texts, ids=ids), work_dir + "/files", definition, end_id=2, sequence=64, file_ids=700)
    got = token_files.with_starts(token_files.read_documents(spark, work_dir + "/files")).orderBy("start").collect()
    model = Tokenizer.from_str(definition)
    encoded = {(i, t): np.array([*model.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in zip(ids, texts)}
    assert [r.id for r in got] == sorted(ids, key=lambda i: (i is not None, i))
    assert sorted((str(r.id), r.n_tokens, r.ids_crc32) for r in got) == sorted((str(i), len(e), zlib.crc32(e)) for (i, _), e in encoded.items())
    start = 0
    for r in got:
        assert r.start == start
        start += r.n_tokens


def test_sequences_are_read_without_copying(make_docs, work_dir, definition):
    text = prose(3, sentences=40)
    token_files.write_sequences(make_docs([text]), work_dir + "/files", definition, end_id=2, sequence=64)
    file, = (f for f in os.listdir(work_dir + "/files") if f.startswith("part-"))
    before = pa.total_allocated_bytes()
    source = pa.memory_map(os.path.join(work_dir, "files", file))
    ids, mask, documents = token_files.sequences(source)
    assert pa.total_allocated_bytes() - before < 1000 and ids.shape == (len(mask), 64) and mask.shape[1] == 8
    mask = np.unpackbits(mask, axis=1, bitorder="little")
    assert Tokenizer.from_str(definition).decode(ids[mask == 1][:-1].tolist()) == text
    assert ids[mask == 1][-1] == 2 and documents[0].as_py() == [{"id": 0, "at": 0}]


def test_token_files_of_no_documents(make_docs, spark, work_dir, definition):
    token_files.write_sequences(make_docs(["x"]).limit(0), work_dir + "/files", definition, end_id=2)
    assert token_files.with_starts(token_files.read_documents(spark, work_dir + "/files")).collect() == []
