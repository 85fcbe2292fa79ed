"""Language-model scores, quality and language of texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.llm import language, maxent, quality, tokens

from llm_samples import ODD_TEXTS, prose


def split(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("head_words", [1 << 20, 40])
def test_base_scores_equal_plain_counts(make_docs, head_words):
    texts = [prose(k, "north" if k % 2 else "south") for k in range(30)] + ODD_TEXTS + [prose(1)] * 3
    docs = make_docs(texts)
    got = {r.doc_id: r for r in maxent.language_model_scores(docs, F.col("doc_id") % 3 == 0, head_words=head_words).collect()}
    counts = Counter()
    for k, text in enumerate(texts):
        if k % 3:
            counts.update([*split(text), "end"])
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = [*split(text), "end"]
        row = got[k]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (k % 3 == 0, len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words), rel_tol=1e-9)
        assert row.score < 0


def test_model_predicts_unseen_texts_better_than_word_frequencies(make_docs):
    docs = make_docs([prose(k, "north" if k % 2 else "south", 40) for k in range(300)])
    got = maxent.language_model_scores(docs, F.col("doc_id") % 5 == 1).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]


def test_probabilities_of_all_words_sum_to_one(make_docs):
    docs = make_docs([prose(k, "north" if k % 2 else "south", 20) for k in range(60)])
    model = maxent.train(docs.select("text")).model
    # Every known word, and an unseen one for every slot that unseen words share.
    slots = {(model.classes[e], model.slots[e]): e for e in range(maxent.ENDINGS)}
    unseen = np.array([(e << maxent.ENDING_SHIFT) + 1 for e in slots.values()], np.uint64)
    words = np.concatenate([model.head, unseen])
    count = np.concatenate([10**model.head_log10, np.full(len(unseen), 0.5)])
    for before in (model.head[:0], model.head[[3]], model.head[[5, 1, 7]]):
        keys = np.concatenate([np.append(before, w) for w in words])
        cuts = np.arange(len(words) + 1) * (len(before) + 1)
        chance = 10 ** maxent.slot_scores(model, keys, cuts)[cuts[1:] - 1] * count
        assert math.isclose(chance.sum(), 1, abs_tol=1e-4)


def test_a_word_is_likelier_after_the_word_it_follows(make_docs):
    # Both words have the same ending, so only the choice within their class can tell them apart.
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["red atana", "blue otana"]) for _ in range(400)) for _ in range(400)]
    docs = make_docs(texts + ["red atana", "red otana", "blue otana", "blue atana"])
    got = {r.doc_id: r.score for r in maxent.language_model_scores(docs, F.col("doc_id") >= 400).collect()}
    assert got[400] > got[401] + 0.5 and got[402] > got[403] + 0.5  # three times as likely


def test_the_weight_table_grows_with_the_corpus(make_docs):
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**8)) for _ in range(2000)) for _ in range(400)]
    small, large = (maxent.train(make_docs(texts[:n]).select("text")).model.features for n in (100, 400))
    assert 3.2 < large / small < 4.8


def test_language_model_of_an_empty_table(make_docs):
    docs = make_docs([None]).limit(0)
    assert maxent.language_model_scores(docs, F.lit(False)).collect() == []


def test_words_are_hashed_alike_wherever_they_stand():
    import pyarrow as pa

    texts = ["ab cd", None, "", " cd\tab ", "é cd"]
    chunk, = tokens.chunks(pa.array(texts))
    found = tokens.words(chunk)
    ab, cd, cd2, ab2, other, cd3 = found.hashes.tolist()
    assert ab == ab2 and cd == cd2 == cd3 and len({ab, cd, other}) == 3
    assert found.counts.tolist() == [2, 0, 0, 2, 2]


def test_quality_is_learnt_and_odd_texts_are_scored(make_docs, spark):
    shout = lambda k: " ".join(w.upper() + "!!" for w in prose(k).split())
    texts = [shout(k) if k % 4 == 0 else prose(k) for k in range(400)] + ODD_TEXTS
    docs = make_docs(texts)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.quality_scores(docs, quality.train(docs, labels)).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[k] >= 0.7) == (k % 4 > 0) for k in range(300, 400)]) >= 0.95


def test_quality_without_labels(make_docs, spark):
    docs = make_docs(["a b", None])
    weights = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.quality_scores(docs, weights).collect()] == [0.5, 0.5]


def test_languages_and_mixtures(make_docs):
    langs = ["north", "south"]
    train = make_docs([prose(k, langs[k % 2]) for k in range(200)] + [None, "x"], lang=[langs[k % 2] for k in range(200)] + ["north", None])
    profiles = language.train(train)
    mixed = prose(901, "north", 30) + " " + prose(902, "south", 30)
    texts = [prose(k, langs[k % 2], 3) for k in range(500, 540)] + [mixed, *ODD_TEXTS]
    got = {r.doc_id: r for r in language.predict_languages(make_docs(texts), profiles).collect()}
    assert all(got[k].lang_pred == langs[k % 2] and len(got[k].languages) == 1 for k in range(40))
    assert set(got[40].languages) == {"north", "south"} and 0.3 < got[40].score < 0.7
    for k, text in enumerate(ODD_TEXTS, 41):
        lettered = any(map(str.isalpha, text or ""))
        assert (got[k].lang_pred == "und") == (not lettered) and 0 <= got[k].score <= 1


def test_four_languages_in_one_text(make_docs):
    def words(first, seed, n):  # each made-up language has letters of its own
        rng = random.Random(seed)
        return " ".join("".join(chr(ord(first) + rng.randrange(6)) for _ in range(6)) for _ in range(n))

    langs = "agms"
    profiles = language.train(make_docs([words(x, k, 200) for x in langs for k in range(5)], lang=[x for x in langs for _ in range(5)]))
    text = " ".join(words(x, 9, 100) for x in langs)
    row, = language.predict_languages(make_docs([text]), profiles).collect()
    assert sorted(row.languages) == list(langs) and all(abs(share - 0.25) < 0.02 for share in row.languages.values())


def test_scores_do_not_depend_on_neighbouring_rows(make_docs, spark):
    rng = random.Random(8)
    texts = [prose(k, "north" if k % 2 else "south", 1 + k % 3) for k in range(60)] + [" ".join(prose(k).split()[:1]) for k in range(60)]
    texts += ["!!! kalo", "kalo kalo", "lo kalo", " -- ta", *ODD_TEXTS]
    docs = make_docs(texts, lang=["north" if k % 2 else "south" for k in range(60)] + [None] * (len(texts) - 60))
    profiles = language.train(docs)
    weights = quality.train(docs, spark.createDataFrame([(k, k % 2) for k in range(100)], "doc_id long, quality int"))
    alone = docs.repartition(len(texts), "doc_id")  # most texts in a partition of their own
    order = rng.sample(range(len(texts)), len(texts))
    shuffled = make_docs([texts[k] for k in order], ids=order).coalesce(1)
    for score in (lambda d: language.predict_languages(d, profiles), lambda d: quality.quality_scores(d, weights)):
        assert {r[0]: r for r in score(alone).collect()} == {r[0]: r for r in score(shuffled).collect()}


def test_languages_without_training(make_docs):
    docs = make_docs(["Kalo mi", None])
    assert [r.lang_pred for r in language.predict_languages(docs, language.train(docs)).collect()] == ["und", "und"]
