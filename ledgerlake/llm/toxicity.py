"""Toxicity by how well text compresses with toxic and with ordinary language.

Two zstandard dictionaries are trained: one on fragments that are typical of
texts labelled toxic, one on the words of ordinary texts. Each word of a
document is a window that is compressed with both, inside the same carrier
phrase, which lets even short windows gain from a match. A window that takes
fewer bytes with the toxic dictionary speaks for toxicity, the more so if that
dictionary leaves little of it unexplained. How many windows of a document
reach each saving, against its length, gives the score through thresholds
calibrated on labelled texts the dictionaries were not trained on, each weighted
by how many labelled texts of its class it stands for.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quality import labelled_sample
from .text import ascii_lower, computed

# Labelled documents per class that the model is fitted on.
SAMPLE_PER_CLASS = 8192
# One document in so many calibrates the thresholds instead of training dictionaries.
CALIBRATION = 3
# Letters and digits of any script; ASCII marks and controls separate words.
MARKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Fragments start at a word's start and have at least this many characters, the
# space before the word included. Longer words than this yield none.
FRAGMENT_CHARS, WORD_CHARS = 5, 40
# Evidence (log-likelihood ratio) and contexts that make a fragment typical.
EVIDENCE, CONTEXTS = 15.0, 3
FRAGMENTS, TOXIC_BYTES, ORDINARY_WORDS, ORDINARY_BYTES = 2000, 4096, 4000, 16384
CARRIER = b"and so it was said of them all in the end"
LEVEL = 9
SAVINGS = (2, 3, 4, 5, 6, 7)
EXPLAINED, REFERENCE_BYTES = 8, 4
# Distinct words whose saving a task remembers.
REMEMBERED = 1 << 20


def word_contexts(sample: DataFrame) -> DataFrame:
    """``(word, label, n)``: in how many different contexts, the words
    before and after, each word of ``sample`` occurs. Copies of a text add
    nothing, so a passage many documents share does not look typical."""
    words = F.array_remove(F.split(ascii_lower(F.col("text")), MARKS), "")
    around = F.concat(F.array(F.lit("")), F.col("words"), F.array(F.lit("")))
    each = F.explode(F.arrays_zip(F.col("words").alias("word"), around.alias("before"),
                                  F.slice(around, 3, F.size("words") + 1).alias("after")))
    return (sample.select("label", words.alias("words")).select("label", each.alias("e"))
            .select("label", "e.*").where("word IS NOT NULL").distinct()
            .groupBy("word", "label").agg(F.count(F.lit(1)).alias("n")))


def _evidence(a: Column, b: Column, all_a: int, all_b: int) -> Column:
    """Log-likelihood ratio of a fragment's contexts in toxic and other texts."""
    part = lambda seen, total: F.when(seen > 0, seen * F.log(
        seen * (all_a + all_b) / ((a + b) * total))).otherwise(0.0)
    return 2 * (part(a, all_a) + part(b, all_b))


def _chosen(fragments: dict[str, int]) -> bytes:
    """The most typical fragments that fit, the best ones last, which makes
    references to them short. A start of a word gives way to a longer fragment
    with most of its contexts."""
    chosen: list[str] = []
    size = 0
    for fragment, contexts in fragments.items():
        if any(other.startswith(fragment) and len(other) > len(fragment) and n >= 0.7 * contexts
               for other, n in fragments.items()):
            continue
        if any(fragment in other or fragment.startswith(other) for other in chosen):
            continue
        size += len(fragment.encode())
        if size > TOXIC_BYTES:
            break
        chosen.append(fragment)
    return "".join(reversed(chosen)).encode()


def train_dictionaries(contexts: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the toxic and of the ordinary dictionary."""
    n = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0))
    counts = contexts.groupBy("word").agg(n(1).alias("a"), n(0).alias("b"))
    all_a, all_b = counts.agg(F.coalesce(F.sum("a"), F.lit(0)), F.coalesce(F.sum("b"), F.lit(0))).first()
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    ends = F.sequence(F.least(F.lit(FRAGMENT_CHARS), F.char_length(padded)), F.char_length(padded))
    fragments = (counts.where(F.char_length("word") <= WORD_CHARS)
                 .select("a", "b", F.explode(F.transform(ends, lambda e: F.substring(padded, F.lit(1), e)))
                         .alias("fragment"))
                 .groupBy("fragment").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
                 .where((F.col("a") >= CONTEXTS) & (F.col("a") * all_b > 5 * F.col("b") * all_a))
                 .withColumn("g", _evidence(F.col("a"), F.col("b"), all_a, all_b))
                 .where(F.col("g") >= EVIDENCE)
                 .orderBy(F.desc("g"), F.desc(F.char_length("fragment")), "fragment").limit(FRAGMENTS))
    toxic = {row.fragment: row.a for row in fragments.collect()}
    ordinary = [row.word for row in counts.where(F.col("b") * all_a >= F.col("a") * all_b)
                .orderBy(F.desc("b"), "word").limit(ORDINARY_WORDS).collect()]
    common = b""
    for word in ordinary:
        if len(common) + len(word.encode()) < ORDINARY_BYTES:
            common = b" " + word.encode() + common
    return _chosen(toxic), common


class Savings(dict):
    """Bytes each word saves with the toxic dictionary against the ordinary one,
    plus ``EXPLAINED`` if it costs little more than a reference there."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compressors = [zstandard.ZstdCompressor(
            level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(content + CARRIER,
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for content in (ordinary, toxic)]
        self.carrier = len(self.compressors[1].compress(b" " + CARRIER))

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        window = b" " + word.encode() + b" " + CARRIER
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        explained = toxic - self.carrier <= REFERENCE_BYTES
        self[word] = min(max(ordinary - toxic, 0), SAVINGS[-1]) + EXPLAINED * explained
        return self[word]


def features(text: str, savings: Savings) -> np.ndarray:
    """How many of the text's windows reach each saving, and how many it has."""
    found = WORD.findall(text)
    saved = np.fromiter(map(savings.__getitem__, found), np.int64, len(found))
    counts = np.bincount(saved, minlength=2 * EXPLAINED).reshape(2, EXPLAINED)
    # Windows that save at least so much, for partly and for fully explained ones.
    reach = counts[:, ::-1].cumsum(axis=1)[:, ::-1][:, SAVINGS[0]:]
    return np.log1p([*reach.ravel(), len(found)])


def _feature_rows(rows: DataFrame, dictionaries: tuple[bytes, bytes]) -> DataFrame:
    """The first column of ``rows(.., text)`` with the text's features."""
    def run(batches):
        savings = Savings(*dictionaries)
        for batch in batches:
            found = [features(t, savings).tolist() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))],
                                             names=[batch.schema.names[0], "features"])

    return rows.mapInArrow(run, f"{rows.dtypes[0][0]} {rows.dtypes[0][1]}, features array<double>")


def _calibrated(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method. Row k counts
    ``counts[k]`` times."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([*[0.1] * (x.shape[1] - 1), 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (counts * p * (1 - p))[:, None]) + ridge,
                               x.T @ (counts * (y - p)) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id",
                    text: str = "text", label: str = "toxic",
                    per_class: int = SAMPLE_PER_CLASS, name: Column | None = None) -> DataFrame:
    """``(key, score)`` for every row of ``docs``: the probability of label 1. Rows are
    named by ``name`` instead of their key if given.

    Learns from ``labels(key, label)`` where ``training`` holds, from at most
    ``per_class`` documents of each class. Null and empty texts have no windows
    and get the score of the calibration at none. Without labelled documents of
    both classes to calibrate on every score is 0. Repeated keys keep a row each; an empty table
    gives an empty result.
    """
    sample = computed(labelled_sample(docs, labels, training, key, text, label, per_class)
                      .select(F.col("label").cast("int").alias("label"), "weight",
                              ascii_lower(F.col("text")).alias("text"),
                              (F.pmod(F.xxhash64("key"), F.lit(CALIBRATION)) == 0).alias("calibrate")))
    dictionaries = train_dictionaries(computed(word_contexts(sample.where("NOT calibrate"))))
    seen = _feature_rows(sample.where("calibrate").select(F.struct("label", "weight").alias("known"), "text"),
                         dictionaries).select("known.*", "features").toPandas()
    weights = None
    if seen["label"].nunique() == 2:
        weights = _calibrated(np.stack(seen["features"].tolist()), seen["label"].to_numpy(float),
                              seen["weight"].to_numpy(float))
    scored = _feature_rows(docs.select((F.col(key) if name is None else name).alias("key"), ascii_lower(F.col(text)).alias("text")),
                           dictionaries)
    if weights is None:
        return scored.select(F.col("key").alias(key), F.lit(0.0).alias("score"))
    logit = F.lit(float(weights[-1]))
    for k, w in enumerate(weights[:-1]):
        logit = logit + F.col("features")[k] * float(w)
    return scored.select(F.col("key").alias(key), (1 / (1 + F.exp(-logit))).alias("score"))
