"""The corpus pipeline on small tables with odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import jobs


def test_stages_keep_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_run_places_every_remaining_document(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.count() > 0 and packed.where("text IS NULL").count() == 0


def test_leaks_of_the_small_tables(spark, sf_dir):
    assert jobs.benchmark_leaks(spark, sf_dir).select("doc_id").distinct().count() > 10


def test_odd_rows_and_columns_survive_all_stages(spark, data_root, tmp_path):
    folder = str(tmp_path)
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    # Made-up texts: unlike each other, two under one id and two without one.
    texts = {(-1, "Los puentes de piedra cruzan el valle desde hace siglos"), (None, None),
             (-1, "Twelve grey herons stood along the quiet river at dawn today"),
             (None, "Die alte Mühle am Bach mahlt schon lange kein Korn mehr")}
    odd = spark.createDataFrame([(k, t, "es", None, 9) for k, t in texts],
                                "doc_id long, text string, lang string, source string, n_chars long")
    clashing = ["spans", "_text", "_rejected", "name", "row", "key", "size", "whole"]
    docs = given.unionByName(odd.select(*[F.col(c).cast(given.schema[c].dataType) for c in given.columns]))
    docs.select("*", *[F.lit(c).alias(c) for c in clashing]).write.parquet(f"{folder}/documents.parquet")
    stored = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, stored, folder)
        assert kept.columns == stored.columns
        assert kept.where(" OR ".join(f"{c} <> '{c}'" for c in clashing)).count() == 0
    packed = [(r.doc_id, r.text) for r in corpus_pipeline.run(spark, folder).collect()]
    for key, text in texts:
        assert packed.count((key, text or "")) == 1
