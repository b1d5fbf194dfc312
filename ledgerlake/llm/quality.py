"""Text quality by voting of the nearest labelled documents.

A document is a bag of terms: its three-byte sequences, the same for the kinds
of its characters (letters, capitals, digits, each mark), and how often a word
repeats the one before. Terms are hashed to a fixed number, damped and weighted
by rarity. The leading singular directions of a labelled sample turn the bag
into a short latent-semantic vector. The labelled vectors, a bounded sample,
are sent to every task, which computes the exact cosines of its documents with
all of them in blocks; the nearest ones vote, weighted by similarity and by how
many labelled documents of their class each stands for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import GAP_BYTES

# Labelled documents per class, latent dimensions and voters.
SAMPLE_PER_CLASS, DIMENSIONS, NEIGHBOURS = 4096, 48, 15
# A vote counts by this power of its cosine.
SHARPNESS = 8
BUCKETS = 1024
TERMS = 2 * BUCKETS + 1
# Bytes whose terms are counted at once, and documents compared at once.
CHUNK_BYTES, BLOCK_ROWS = 1 << 20, 256
KINDS = np.arange(256, dtype=np.uint32)
KINDS[97:123] = KINDS[128:] = 97
KINDS[65:91] = 65
KINDS[48:58] = 48
_HASH = tuple(np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))


def terms(text: bytes) -> np.ndarray:
    """Counts of the text's hashed terms."""
    out = np.zeros(TERMS)
    raw = np.frombuffer(text, np.uint8)
    for at in range(0, len(raw), CHUNK_BYTES):
        part = raw[at:at + CHUNK_BYTES + 2]
        for k, codes in enumerate((part.astype(np.uint32), KINDS[part])):
            if len(codes) > 2:
                mixed = codes[:-2] * _HASH[0] + codes[1:-1] * _HASH[1] + codes[2:] * _HASH[2]
                mixed = (mixed ^ mixed >> np.uint32(15)) * _HASH[0] >> np.uint32(22)
                out[k * BUCKETS:(k + 1) * BUCKETS] += np.bincount(mixed, minlength=BUCKETS)
    words = GAP_BYTES.split(text)
    out[-1] = sum(a == b for a, b in zip(words, words[1:]))
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, training: Column, key: str, text: str,
                    label: str, per_class: int) -> DataFrame:
    """``(key, text, label, weight)`` of at most ``per_class`` training documents of
    each class, drawn by the hash of their key. ``weight`` is the number of
    documents of the class that each drawn one stands for."""
    known = labels.where(training & F.col(key).isNotNull()).select(key, F.col(label).alias("_label"))
    sizes = {row["_label"]: row["count"] for row in known.groupBy("_label").count().collect()}
    drawn = None
    for value in (0, 1):
        part = known.where(F.col("_label") == value).orderBy(F.xxhash64(key), key).limit(per_class)
        part = part.withColumn("_weight", F.lit(max(1.0, sizes.get(value, 0) / per_class)))
        drawn = part if drawn is None else drawn.union(part)
    # At most two samples of keys: small enough for every task.
    return docs.select(key, F.col(text).alias("_text")).join(F.broadcast(drawn), key).select(
        F.col(key).alias("key"), F.col("_text").alias("text"), F.col("_label").alias("label"),
        F.col("_weight").alias("weight"))


def _bags(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term counts, labels and weights of the sample."""
    def run(batches):
        for batch in batches:
            bags = [terms((t or "").encode()).astype(np.float32).tobytes()
                    for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), batch.column("label"),
                                              batch.column("weight")], names=["bag", "label", "weight"])

    found = rows.select("text", F.col("label").cast("int").alias("label"), "weight").mapInArrow(
        run, "bag binary, label int, weight double").toArrow()
    bags = np.frombuffer(b"".join(found["bag"].to_pylist()), np.float32).reshape(-1, TERMS)
    return bags, *[found[c].to_numpy().astype(np.float32) for c in ("label", "weight")]


class Neighbours:
    """Labelled latent-semantic vectors and the projection that gives them."""

    def __init__(self, rarity: np.ndarray, axes: np.ndarray, vectors: np.ndarray, labels: np.ndarray,
                 weights: np.ndarray):
        self.rarity, self.axes, self.vectors = rarity, axes, vectors
        self.labels, self.weights = labels, weights

    def latent(self, bags: np.ndarray) -> np.ndarray:
        return _unit(_weighted(bags, self.rarity) @ self.axes)

    def scores(self, bags: np.ndarray) -> np.ndarray:
        """Share of votes for label 1 among the nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(bags), 0.5)
        cosine = self.latent(bags) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(cosine, -k, axis=1)[:, -k:]
        votes = np.clip(np.take_along_axis(cosine, near, axis=1), 1e-3, 1) ** SHARPNESS * self.weights[near]
        return (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _weighted(bags: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(bags).astype(np.float32) * rarity)


def latent_space(bags: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """What ``Neighbours`` needs: rarity of terms, axes, vectors, labels and weights."""
    rarity = np.log((1 + len(bags)) / (1 + (bags > 0).sum(axis=0))).astype(np.float32) + 1
    x = _weighted(bags, rarity)
    axes = np.linalg.eigh(x.T @ x)[1][:, :-DIMENSIONS - 1:-1].astype(np.float32)
    return rarity, axes, _unit(x @ axes), labels, weights


def quality_scores(docs: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id",
                   text: str = "text", label: str = "quality",
                   per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``(key, score)`` for every row of ``docs``: 0 to 1, higher for texts like
    those labelled 1.

    Learns from ``labels(key, label)`` where ``training`` holds, from at most
    ``per_class`` documents of each class. Null and empty texts are scored like
    texts without terms; without labelled documents every score is 0.5. Repeated
    keys keep a row each; an empty table gives an empty result.
    """
    space = docs.sparkSession.sparkContext.broadcast(latent_space(
        *_bags(labelled_sample(docs, labels, training, key, text, label, per_class))))

    def run(batches):
        model = Neighbours(*space.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                bags = np.stack([terms((t or "").encode()) for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(model.scores(bags).astype(float))],
                    names=["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, score double").withColumnRenamed("key", key)
