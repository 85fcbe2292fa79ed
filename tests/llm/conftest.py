"""Small tables of documents for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents with columns whose names the operators use themselves."""

    def make(texts, ids=None, lang=None):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, lang[k] if lang else None, "a", 1.5, True, 7) for k, (i, t) in enumerate(zip(ids, texts))]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, score double, held_out boolean, row int")

    return make
