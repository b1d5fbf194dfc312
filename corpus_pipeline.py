"""Preparing a document corpus for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and the folder with the
tables it may look up (``labels``, ``benchmark``). All but the last return rows
shaped like ``documents``, extra columns of any name included. Rows are told apart by
``doc_id`` and text, so rows with a null or shared id are judged one by one, and only
rows equal in both stay or go together. An empty table passes every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.benchmarks import without_leaks
from ledgerlake.llm.packing import packed_texts
from ledgerlake.llm.privacy import sanitised
from ledgerlake.llm.simhash import simhash_groups
from ledgerlake.llm.text import fold, row_name, without_rows
from ledgerlake.llm.toxicity import toxicity_scores
from ledgerlake.session import scratch_path
from ledgerlake.sources.tables import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scores = toxicity_scores(docs, read_source(spark, sf_dir, "labels"),
                             training=fold(F.col("doc_id"), 5) != 0, name=row_name())
    return without_rows(docs, scores.where("score >= 0.5").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash_groups(docs.select(row_name().alias("doc_id"), "text"), shingle=4, radius=4)
    return without_rows(docs, groups.where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_source(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return sanitised(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its training sequence, place and text."""
    return packed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored in the
    session's shared checkpoint folder and read by the next."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
