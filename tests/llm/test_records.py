"""Tokens, archives, secrets, vector search and the pipeline."""

from __future__ import annotations

import argparse
import hashlib
import inspect
import os
import random
import re
import string

import numpy as np
import pytest
import sentencepiece
from llm_samples import ODD_TEXTS, prose
from pyspark.sql import functions as F

import corpus_pipeline
from loadcast.llm import pieces, queries, search, secrets, warc


@pytest.fixture(scope="module")
def words():
    return queries.vocabulary()


def test_texts_come_back_and_pieces_are_the_vocabulary_s_own(make_docs, words):
    rng = random.Random(4)
    signs = "abcdeé ñthe  \n ingion0123😀<>\t\x00ßer.,"
    texts = [prose(k) for k in range(20)] + ODD_TEXTS + ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(500)]
    texts += ["▁ marks ▁▁ in a text", "<0x0A> <s>"]
    got = {r.doc_id: r for r in pieces.decode(pieces.encode(make_docs(texts), words), words).collect()}
    assert [got[k].text for k in range(len(texts))] == texts
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for k, text in enumerate(texts):
        if text is None:
            assert got[k].tokens is None
        elif pieces.MARK not in text:
            assert got[k].tokens == model.encode(text)


def test_archives_hold_each_payload_once(spark, work_dir):
    page = lambda k: f"<html><p>{prose(k)}</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response</html>"
    html = [page(1), page(2), page(1), None, "", "short", "short", page(1), "é" * 60, "é" * 60]
    ids = [7, 3, 5, 1, 2, 8, 9, 6, 11, 10]
    pages = spark.createDataFrame([(i, f"http://host.example/{i} a\nb" if i % 2 else None, h, "x") for i, h in zip(ids, html)],
                                  "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{work_dir}/archives")
    got = {int(r.page_id): r for r in warc.read_archives(spark, f"{work_dir}/archives").collect()}
    first = {7: 5, 6: 5, 11: 10}
    assert sorted(got) == sorted(ids)
    for i, h in zip(ids, html):
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[i].record_type == ("revisit" if i in first else "response")
        assert got[i].refers_to == (str(first[i]) if i in first else None)


def test_archives_of_no_pages(spark, work_dir):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{work_dir}/none")
    assert warc.read_archives(spark, f"{work_dir}/none").collect() == []


# Credentials below are made up for the tests.
FAKE_KEY = "AKIA" + "MADEUPKEY0EXAMPLE"
FAKE_HEX = "0123456789abcdef" * 2


def test_patterns_and_marks(make_docs):
    texts = [f"é password = 'notarealpassword' and {FAKE_KEY}.", f"ToKeN:{FAKE_HEX}", "secret: short", "token=apikey: notarealvalue99",
             f"{FAKE_HEX}G", prose(3), *ODD_TEXTS]
    got = {r.doc_id: r for r in secrets.scan(make_docs(texts), mark="#", keep=["lang"]).collect()}
    spans = {k: [(s.kind, texts[k][s.start : s.stop]) for s in r.secrets] for k, r in got.items()}
    assert spans[0] == [("assign", "password = 'notarealpassword"), ("access", FAKE_KEY)]
    assert spans[1] == [("assign", f"ToKeN:{FAKE_HEX}"), ("hex", FAKE_HEX)]
    assert spans[2] == spans[3] == spans[5] == [] and spans[4] == [("hex", FAKE_HEX)]
    assert got[0].text == "é #' and #." and got[1].text == "#" and got[5].text == texts[5]
    assert all(not got[k].secrets and got[k].text == t for k, t in enumerate(ODD_TEXTS, 6))


LETTERS = string.ascii_letters
ALPHABETS = {"mixed": LETTERS + string.digits, "small": string.ascii_lowercase + string.digits, "capital": string.ascii_uppercase + string.digits,
             "base32": string.ascii_uppercase + "234567", "base64": LETTERS + string.digits + "+/"}
PLAIN = ["internationalisation2024update", "user_profile_settings_page_2", "order-2024-01-15-customer-99812", "aaaaaaaaaaaaaaaaaaaa1111111111",
         "1234567890123456789012", "https//www-example-com/articles/2024/how-to-cook", "a1" * 20, "sessionHandler20240304", "covid19vaccine",
         "windows10update", "Chapter12Section3", "utf8_encoded_name", "2nd_quarter_2023_report"]


@pytest.fixture(scope="module")
def english(spark):
    """Ordinary English words and identifiers: the text of a module of the standard library."""
    return spark.createDataFrame([(line,) for line in inspect.getsource(argparse).split("\n")], "text string")


def random_spans(spark, english, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(s.start, s.stop) for s in r.secrets if s.kind == "random"] for r in secrets.scan(rows, ordinary=english).collect()}


def test_random_strings_are_told_from_identifiers(spark, english):
    rng = random.Random(9)
    made_up = ["".join(rng.choices(ALPHABETS["mixed"], k=40)) for _ in range(200)]  # no real credentials
    got = random_spans(spark, english, [f"see {s} here" for s in made_up] + PLAIN)
    assert sum(got[k] == [(4, 44)] for k in range(200)) >= 190
    assert not any(got[k] for k in range(200, 200 + len(PLAIN)))


@pytest.mark.parametrize(("alphabet", "length", "share"), [("mixed", 16, 0.8), ("mixed", 24, 0.9), ("small", 16, 0.6), ("small", 20, 0.9), ("small", 32, 0.9),
                                                           ("capital", 24, 0.9), ("base32", 32, 0.9), ("base64", 44, 0.9)])
def test_random_strings_are_found_whatever_else_a_text_holds(spark, english, alphabet, length, share):
    rng = random.Random(length)
    names = " ".join(f"{a}_settings_{b}_handler{k}" for k, (a, b) in enumerate([("account", "page"), ("network", "storage")] * 50))
    made_up = ["".join(rng.choices(ALPHABETS[alphabet], k=length)) for _ in range(200)]  # no real credentials
    beside = random_spans(spark, english, [f"{names} {s}" for s in made_up])
    alone = random_spans(spark, english, [*made_up, *[names] * 200])
    at = len(names) + 1
    assert set(map(tuple, beside.values())) <= {(), ((at, at + length),)}
    assert {k for k, found in beside.items() if found} == {k for k in range(200) if alone[k]}
    assert sum(map(bool, beside.values())) >= 200 * share


def test_few_ordinary_strings_are_reported_among_many():
    counts, strings = {16: {3: 900, 5: 8, 20: 60, 30: 40}, 17: {4: 5}}, {16: 100_000, 17: 5000}
    # Of 100,000 strings, 100 can be reported from log(100,000 / (0.01 * 100)) on.
    assert secrets.needed_evidence(counts, strings, 0.01) == {16: 20}
    assert secrets.needed_evidence({}, {16: 5}) == {}


@pytest.mark.parametrize("spread", [1, 40, 1 << 28])
def test_nearest_vectors_equal_a_full_search(spark, monkeypatch, spread):
    monkeypatch.setattr(search, "SLAB_ROWS", 150)
    monkeypatch.setattr(search, "GROUP_QUERIES", 20)
    monkeypatch.setattr(search, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(spread % 7)
    rows = [(k, rng.integers(-spread, spread + 1, 6).tolist()) for k in range(400)]
    rows += [(400, None), (401, [1, None, 2, 3, 4, 5]), (None, [1] * 6), (402, []), (403, [1, 2])]
    got = search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0, 7)
    valid = [(k, v) for k, v in rows if k is not None and v is not None and None not in v]
    expected = set()
    for q, asked in valid:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(asked, v)), k) for k, v in valid if k != q)
            expected |= {(q, r, k, -s) for r, (s, k) in enumerate(scores[:7], 1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_search_among_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in search.top_k(rows, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 2)]
    assert search.top_k(rows.limit(0), F.lit(True), 5).collect() == []


def test_pipeline_stages_keep_clean_documents(spark, work_dir):
    passage = prose(500, sentences=4)
    texts = [prose(k, sentences=30) for k in range(6)]
    texts += [texts[0], f"{texts[1]} {passage}", f"{prose(9, sentences=20)} token={FAKE_HEX}", None, "", "123"]
    docs = spark.createDataFrame([(k, t, "north", None, len(t or "")) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, work_dir)
        assert kept.columns == docs.columns, name
    kept = {r.doc_id: r for r in kept.collect()}
    assert sorted(kept) == [0, 1, 2, 3, 4, 5, 8]
    assert kept[8].text == f"{prose(9, sentences=20)} {corpus_pipeline.SECRET_MARK}" and kept[8].n_chars == len(kept[8].text)
    assert all(re.fullmatch(re.escape(texts[k]), kept[k].text) for k in range(6))
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, work_dir).collect()) == sorted(kept)


def test_one_row_of_every_group_of_copies_stays(make_docs, spark, work_dir):
    one, two, three, four = (prose(k, sentences=30) for k in range(4))
    # Row 1 twice; a copy of the second text under the first one's id; a group with null ids only, beside another null id.
    docs = make_docs([one, one, two, two, three, three, four], ids=[1, 1, 0, 1, None, None, None])
    kept = corpus_pipeline.near_deduplicated(spark, docs, work_dir)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(one, 1), (two, 0), (three, None), (four, None)])


def test_contaminated_rows_go_alone(make_docs, spark, work_dir):
    passage = prose(500, sentences=4)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    docs = make_docs([prose(1), prose(2), f"{prose(3)} {passage}", prose(4), f"{prose(5)} {passage}"], ids=[None, None, None, 7, 7])
    kept = corpus_pipeline.decontaminated(spark, docs, work_dir)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(prose(1), None), (prose(2), None), (prose(4), 7)])


def test_pipeline_of_no_documents(spark, work_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, work_dir).collect() == []


def test_strings_of_any_length_are_judged(spark, english):
    rng = random.Random(5)
    made_up = "".join(rng.choice(ALPHABETS["mixed"]) for _ in range(30_000))  # no real credential
    got = random_spans(spark, english, ["key " + made_up, "key " + made_up[:40], "word1" * 20_000, None, ""])
    assert got == {0: [(4, 30_004)], 1: [(4, 44)], 2: [], 3: [], 4: []}
