"""Near-duplicates, repeated passages and benchmark passages, against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from llm_samples import ODD_TEXTS, prose
from pyspark.sql import functions as F

from loadcast.llm import components, decontaminate, simhash, spans, tokens


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_and_groups(make_docs):
    texts = [prose(k, sentences=60) for k in range(15)]
    texts += [t + " Kalo." for t in texts[:8]] + [t + " Kalo. Mi ta." for t in texts[:5]] + [texts[0]] * 4 + ODD_TEXTS
    got = {r.doc_id: r for r in simhash.near_duplicates(make_docs(texts), shingle=3, distance=3).collect()}
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert near and {k: r.component_id for k, r in got.items()} == roots(prints, near)


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_every_near_fingerprint_is_linked(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "BLOCK", 50)  # so that the large group is dealt in blocks
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(300)} | {rng.getrandbits(64) for _ in range(200)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), distance)
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    assert {p: got.get(p, p) for p in signed} == roots(signed, near)


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(10, 60)] + [(7, 7), (60, 7), (7, 60)]
    got = components.connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**{k: 100 for k in range(101, 141)}, **{k: 7 for k in range(10, 61)}}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_repeated_passages_go_and_the_rest_stays(make_docs):
    passage = prose(77, sentences=9)
    assert len(passage.split()) > 50
    own = [prose(k, sentences=5) for k in range(100, 106)]
    texts = [own[0], f"{own[1]}\n{passage}\n{own[2]}", f"{own[3]} {passage}", f"{own[4]}\n{passage} {own[5]} {passage}", own[0], *ODD_TEXTS[:-1]]
    got = {r.doc_id: r for r in spans.remove_repeats(make_docs(texts)).collect()}
    words = {k: (r.text or "").split() for k, r in got.items()}
    assert got[0].text == own[0] and got[1].text == texts[1]
    assert words[2] == own[3].split() and words[3] == own[4].split() + own[5].split()
    assert words[4] == []
    for k, text in enumerate(ODD_TEXTS[:-1], 5):
        assert got[k].text == text and got[k].removed_bytes == 0


def test_repeats_within_one_text_and_repeated_rows(make_docs):
    text = prose(5, sentences=9)
    got = spans.remove_repeats(make_docs([f"{text} {text}", prose(6), prose(6)], ids=[1, 2, 2])).collect()
    assert sorted(r.text.strip() for r in got) == sorted([text, prose(6), prose(6)])


@pytest.mark.parametrize("text_ids", [False, True])
def test_texts_under_one_id_are_told_apart(make_docs, text_ids):
    passage = prose(50, sentences=9)
    texts = ["é" * 40 + " " + prose(51), f"{prose(52)} {passage}", f"{prose(53)} {passage} {prose(54)}", prose(55), f"{prose(56)} {passage}"]
    docs = make_docs(texts, ids=[2, 2, 2, 1, 9])
    if text_ids:
        docs = docs.withColumn("doc_id", F.concat(F.lit("b"), "doc_id"))
    got = sorted(" ".join(r.text.split()) for r in spans.remove_repeats(docs).collect())
    one, other = f"{prose(53)} {prose(54)}", f"{prose(53)} {passage} {prose(54)}"
    assert got in (sorted([*texts[:2], one, prose(55), prose(56)]), sorted([texts[0], prose(52), other, prose(55), prose(56)]))


@pytest.mark.parametrize("shift", range(1, 12))
def test_passages_without_sentence_ends_are_found_at_any_offset(make_docs, shift):
    plain = lambda seed, n: prose(seed, sentences=60).replace(".", "").lower().split()[:n]
    passage = plain(40, 50)
    texts = [" ".join(plain(41, 30) + passage + plain(42, 30)), " ".join(plain(43, 30 + shift) + passage + plain(44, 30))]
    got = {r.doc_id: r.text.split() for r in spans.remove_repeats(make_docs(texts)).collect()}
    assert got[0] == texts[0].split()
    assert got[1][: 30 + shift] == plain(43, 30 + shift) and got[1][-30:] == plain(44, 30)
    assert len(got[1]) - 60 - shift <= 2 * spans.SENTENCE_WORDS


@pytest.mark.parametrize(("first", "stop", "characters"), [(0x4E00, "。", 100), (0x3042, "", 100), (0x0E01, "", 200)])
def test_passages_in_scripts_without_spaces_are_found(make_docs, first, stop, characters):
    def signs(seed, n):  # characters in made-up order
        rng = random.Random(seed)
        return "".join(stop if stop and k % 9 == 8 else chr(first + rng.randrange(40)) for k in range(n))

    passage = signs(1, characters)
    texts = [signs(2, 70) + passage + signs(3, 50), signs(4, 75) + passage + signs(5, 50)]
    got = {r.doc_id: r.text for r in spans.remove_repeats(make_docs(texts)).collect()}
    assert got[0] == texts[0]
    assert got[1].startswith(signs(4, 75)) and got[1].endswith(signs(5, 50))
    assert len(got[1]) - 125 <= 2 * spans.SENTENCE_WORDS


def test_sentences_end_at_the_marks_of_other_scripts():
    data = np.frombuffer("ab؟ cd। ef… gé h. 字。".encode(), np.uint8)
    found, _ = spans.split_words(tokens.Chunk(0, 1, data, np.array([0, len(data)])))
    assert spans._ends_sentence(data, found.ends).tolist() == [True, True, True, False, True, False, True]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_contamination(text, items, window=10):
    split = lambda t: WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        n = min(window, len(own))
        passages = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k : k + n]) in passages:
                hit.update(range(k, k + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_contamination_equals_a_plain_search(make_docs, spark):
    items = [(k, prose(k + 300, sentences=3)) for k in range(12)]
    items += [(20, "Kalo mi tasol"), (21, "É kalo É"), (22, None), (23, ""), (24, items[0][1]), (9, "zuox")]
    body = lambda k, a, b: " ".join(items[k][1].split()[a:b])
    texts = [prose(1), f"{prose(2)} {items[0][1]} {prose(3)}", f"{prose(4)} {body(1, 2, 12)} zuox", f"{body(2, 0, 9)} {prose(5)}",
             "é KALO É kalo é", "KALO, mi-tasol KALO É kalo", body(3, 0, 14).upper() + " " + body(3, 3, 20), *ODD_TEXTS, items[1][1], items[1][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in decontaminate.contamination(make_docs(texts), benchmark).collect()}
    assert got == {k: plain_contamination(t, items) for k, t in enumerate(texts)}


def test_contamination_of_texts_without_id_and_in_greek_capitals(make_docs, spark):
    items = [(1, prose(300, sentences=3)), (2, "ΟΔΟΣ ΝΟΜΟΣ ΛΟΓΟΣ")]
    texts = [f"{prose(1)} {items[0][1]}", prose(2), "ΟΔΟΣ.ΝΟΜΟΣ.ΛΟΓΟΣ.ΑΒΓ"]  # a sigma's lower case depends on what follows
    found = decontaminate.contamination(make_docs(texts, ids=[None, None, 3]), spark.createDataFrame(items, "item_id long, text string"))
    want = [(i, *plain_contamination(t, items)) for i, t in zip([None, None, 3], texts)]
    assert sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in found.collect()), key=str) == sorted(want, key=str)
    assert [w[2] > 0 for w in want] == [True, False, True]


def test_contamination_with_empty_tables(make_docs, spark):
    docs, none = make_docs(["Kalo mi", None]), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in decontaminate.contamination(docs, none).orderBy("doc_id").collect()] == [(2, 0), (0, 0)]
    assert decontaminate.contamination(docs.limit(0), spark.createDataFrame([(1, "Kalo mi")], "item_id long, text string")).collect() == []
    assert simhash.near_duplicates(docs.limit(0), 3, 3).collect() == spans.remove_repeats(docs.limit(0)).collect() == []


def test_a_null_id_does_not_stop_the_operators(make_docs):
    docs = make_docs([prose(1), prose(1)], ids=[None, 4])
    assert simhash.near_duplicates(docs, 3, 3).where(F.col("component_id") == 4).count() == 2
    assert spans.remove_repeats(docs).where(F.col("text") == prose(1)).count() == 2
