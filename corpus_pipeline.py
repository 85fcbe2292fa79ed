"""From raw documents to training tokens, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm import decontaminate, language, pieces, secrets, simhash
from loadcast.llm.queries import vocabulary
from loadcast.session import new_work_dir, table_path

SECRET_MARK = "[secret]"


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in some language; those without a letter, null and empty ones go."""
    found = language.predict_languages(docs, language.train(docs), keep=[c for c in docs.columns if c != "doc_id"])
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents (``doc``) with a number each: ids can repeat or be null.  Stored, so that numbers stay when read again."""
    path = new_work_dir(spark, "numbered_documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(c) for c in docs.columns)).alias("doc")).write.parquet(path)
    return spark.read.parquet(path)


def near_deduplicated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: of those with the smallest id, the first; null ids come last."""
    rows = _numbered(spark, docs)
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "doc.text"), shingle=3, distance=3, id_col="place")
    firsts = groups.where(F.col("place.row") == F.col("component_id.row")).select("place.row")
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without a ten-word passage of the benchmark, whatever other rows have the same id."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    rows = _numbered(spark, docs)
    found = decontaminate.contamination(rows.select("row", "doc.text"), benchmark, id_col="row").where("n_hit > 0").select("row")
    return rows.join(found, "row", "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret."""
    clean = secrets.scan(docs, keep=[c for c in docs.columns if c not in ("doc_id", "text")], mark=SECRET_MARK)
    if "n_chars" in docs.columns:
        changed = F.size("secrets") > 0
        clean = clean.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return pieces.encode(docs, vocabulary())


STAGES = [
    ("language_id", known_language),
    ("near_dedup", near_deduplicated),
    ("decontamination", decontaminated),
    ("secret_scan", without_secrets),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the last stage's rows."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = new_work_dir(spark, f"pipeline_{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
