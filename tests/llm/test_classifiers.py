"""Quality and toxicity classifiers on held-out documents of the small tables."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import jobs
from ledgerlake.llm.quality import quality_scores
from ledgerlake.llm.toxicity import toxicity_scores


@pytest.mark.parametrize("job, label, least", [(jobs.quality_classifier, "quality", 0.95),
                                               (jobs.toxicity_classifier, "toxic", 0.9)])
def test_held_out_accuracy(spark, sf_dir, job, label, least):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = job(spark, sf_dir).join(labels, "doc_id").where(f"held_out AND {label} IS NOT NULL").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == r[label] for r in rows) >= least * len(rows)


@pytest.mark.parametrize("job", [jobs.quality_classifier, jobs.toxicity_classifier])
def test_odd_tables(spark, tmp_path, job):
    spark.createDataFrame([(1, None), (2, ""), (2, "a b"), (None, "c")], "doc_id long, text string"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert job(spark, str(tmp_path)).count() == 4


@pytest.mark.parametrize("scores", [quality_scores, toxicity_scores])
def test_a_smaller_sample_keeps_the_share_of_classes(spark, scores):
    # Equal texts: only the labels' shares, one in ten, can tell.
    docs = spark.createDataFrame([(k, "the same words") for k in range(600)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("label"))
    found = scores(docs, labels, F.lit(True), label="label", per_class=60).first().score
    assert 0.03 < found < 0.3
