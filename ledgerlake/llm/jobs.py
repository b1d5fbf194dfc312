"""Corpus jobs over a folder of tables, one function per job.

Each takes a session and the folder that holds ``documents``, ``labels``,
``pages``, ``benchmark`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_source
from .benchmarks import leaked_questions
from .embeddings import embedding_groups
from .licenses import license_summary
from .packing import pack_documents
from .pages import extract_main_text
from .periods import run_digests
from .privacy import KINDS, PATTERNS, protected_spans
from .quality import quality_scores
from .repeats import without_repeats
from .scoring import score_documents
from .simhash import simhash_groups
from .text import fold
from .toxicity import toxicity_scores
from .variants import spelling_variants


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_source(spark, folder, "documents"), shingle=4, radius=4)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding."""
    return embedding_groups(read_source(spark, folder, "embeddings"), threshold=0.98)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under two language models, learned from
    six of seven folds; the seventh is held out."""
    docs = read_source(spark, folder, "documents")
    scores = score_documents(docs, training=fold(F.col("doc_id"), 7) != 2)
    return scores.select("doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"),
                         *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return leaked_questions(read_source(spark, folder, "documents"),
                            read_source(spark, folder, "benchmark"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page, without menus, adverts, forms and comments."""
    return extract_main_text(read_source(spark, folder, "pages"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return pack_documents(read_source(spark, folder, "documents"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds."""
    scores = quality_scores(read_source(spark, folder, "documents"), read_source(spark, folder, "labels"),
                            training=fold(F.col("doc_id"), 3) != 1)
    return _predictions(scores, fold(F.col("doc_id"), 3) == 1)


def toxicity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four of five folds."""
    scores = toxicity_scores(read_source(spark, folder, "documents"), read_source(spark, folder, "labels"),
                             training=fold(F.col("doc_id"), 5) != 0)
    return _predictions(scores, fold(F.col("doc_id"), 5) == 0)


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the spans
    found by pattern, and all spans as ``kind:start:end``."""
    found = protected_spans(read_source(spark, folder, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every passage of 100 bytes that occurs earlier leaves of
    each document: sizes and a digest of the bytes kept."""
    kept = without_repeats(read_source(spark, folder, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document: named phrases, and near misses of more."""
    return license_summary(read_source(spark, folder, "documents"))


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents with the more frequent word each is a slip of."""
    return spelling_variants(read_source(spark, folder, "documents"))


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of every document that repeat themselves with a fixed period."""
    return run_digests(read_source(spark, folder, "documents"))
