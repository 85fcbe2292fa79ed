"""The operators applied to the tables of a data folder, with production parameters.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm import (decontaminate, language, lexical, manifest, maxent, pieces, quality, search, secrets, simhash, spans,
                          token_files, warc)
from loadcast.session import new_work_dir, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(n: int) -> Column:
    """A document's fold among ``n``, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model trained on four fifths of them."""
    return maxent.language_model_scores(_table(spark, data_dir, "documents"), held_out=fold(5) == 1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a classifier trained on the labels of three quarters of them."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    weights = quality.train(docs, labels.where(fold(4) != 2))
    scored = quality.quality_scores(docs, weights)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by n-gram profiles learnt from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    found = language.predict_languages(docs, language.train(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints over three-word runs, linked within three bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, distance=3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in ten-word passages of the benchmark, and of which items."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier document, or the same one further up, has too."""
    return spans.remove_repeats(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the greatest inner product, in 64ths, for every twentieth one."""
    component = F.col("embedding")
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (_table(spark, data_dir, "embeddings").where(component.isNotNull() & finite)
               .withColumn("vector", F.transform(component, lambda x: F.floor(x.cast("double") * 64))))
    return search.top_k(vectors, is_query=F.col("vec_id") % 20 == 0, k=20)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to deduplicated web archives and read back, with what each record holds."""
    pages = _table(spark, data_dir, "pages")
    path = new_work_dir(spark, "archives")
    warc.write_archives(pages, path)
    number = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).select(
        F.col("page_id").cast(number).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(number).alias("refers_to"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each pattern, and where all of them stand."""
    found = secrets.scan(_table(spark, data_dir, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long")
    patterns = F.filter("secrets", lambda x: x.kind != "random")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(places(patterns), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
                        count("random").alias("n_random"))


def vocabulary() -> pieces.Vocabulary:
    """The SentencePiece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these ids decode to."""
    words = vocabulary()
    decoded = pieces.decode(pieces.encode(_table(spark, data_dir, "documents"), words), words)
    return decoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", "text")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents by language, and whether each document still fits it after a seventh of them was altered."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    digest = lambda n_chars: manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    rows = (_table(spark, data_dir, "documents").withColumn("leaf", digest(F.col("n_chars")))
            .select("doc_id", "lang", "leaf", F.when(changed, digest(F.col("n_chars") + 1)).otherwise(F.col("leaf")).alias("now")))
    proofs = manifest.prove(rows, "leaf", group="lang", order=["doc_id"])
    others = F.array_join(F.transform("siblings", lambda s: F.concat(s.before, s.after)), "")
    return (proofs.withColumn("folded_root", manifest.fold(F.col("row.now"), F.col("siblings")))
            .select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(others, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back, with where each document stands and a checksum of its ids."""
    docs = _table(spark, data_dir, "documents")
    path = new_work_dir(spark, "token_files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        token_files.write_sequences(docs, f"{path}/files", file.read(), end_id=2)
    # Read once: the list of documents gives both the documents and the sizes of the files.
    token_files.read_documents(spark, f"{path}/files", docs.schema["doc_id"].dataType.simpleString()).write.parquet(f"{path}/documents")
    return token_files.with_starts(spark.read.parquet(f"{path}/documents")).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
