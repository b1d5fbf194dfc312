"""Near-duplicate vectors by cosine similarity, found exactly.

Unit vectors are rotated onto the principal components of a sample, which
gathers most of each product in the leading dimensions. Two vectors within the
threshold lie close together on the first component, so only neighbouring slots
of it are compared. Inside a pair of tiles, products accumulate over the leading
dimensions first; the norms of the remaining ones bound what can still be added,
and a pair is given up as soon as it cannot reach the threshold. Pairs that
remain are checked with their full double-precision cosine. The sample decides
how fast pairs are given up, never which pairs are found.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import connected_components, local_roots
from .text import computed
from .tiles import map_pairs, tile_pairs

# Vectors from which the principal components are taken.
SAMPLE_ROWS = 4096
# Dimensions after which the bound is tested.
STEPS = (8, 16, 32)
# Pairs whose products are extended at once, which bounds memory.
PAIRS_AT_ONCE = 1 << 16
# Rounding error allowed for before the exact check.
SLACK = 1e-9


def _vectors(batch: pa.RecordBatch) -> list[np.ndarray | None]:
    """Each row's vector in double precision, or None if it can link with nothing."""
    out = []
    for item in batch.column("vector"):
        values = None
        if item.is_valid and len(item.values) and not item.values.null_count:
            values = item.values.to_numpy(zero_copy_only=False).astype(float) + 0.0
            # Scaling by the largest component keeps norms of extreme vectors finite.
            top = np.abs(values).max()
            values = values / top if np.isfinite(top) and top > 0 else None
        out.append(values)
    return out


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    """Valid vectors as bytes, with a digest that is equal for equal directions
    stored alike."""
    def run(batches):
        for batch in batches:
            vectors = _vectors(batch)
            raw = [None if v is None else v.tobytes() for v in vectors]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), pa.array(raw, pa.binary()),
                 pa.array([None if r is None else hashlib.blake2b(r, digest_size=16).digest()
                           for r in raw], pa.binary())], names=["key", "label", "raw", "digest"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, f"key {kinds['key']}, label {kinds['label']}, raw binary, "
                                "digest binary")


def _components(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes by dimension, from at most ``SAMPLE_ROWS`` vectors."""
    sample = vectors.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("raw").collect()
    by_size: dict[int, list[np.ndarray]] = {}
    for (raw,) in sample:
        v = np.frombuffer(raw)
        by_size.setdefault(len(v), []).append(v / np.linalg.norm(v))
    return {d: np.linalg.eigh(np.stack(v).T @ np.stack(v))[1][:, ::-1] for d, v in by_size.items()}


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float
                ) -> tuple[np.ndarray, np.ndarray]:
    """Indices i, j of unit vectors a[i], b[j] with a cosine of at least ``threshold``."""
    x, y = a @ axes, b @ axes
    steps = [s for s in STEPS if s < a.shape[1]]
    rest = lambda v, s: np.sqrt(np.square(v[:, s:]).sum(axis=1))
    first = steps[0] if steps else a.shape[1]
    product = x[:, :first] @ y[:, :first].T
    i, j = np.nonzero(product + np.outer(rest(x, first), rest(y, first)) >= threshold - SLACK)
    product, found = product[i, j], []
    bounds = [(s, rest(x, s), rest(y, s)) for s in steps[1:]]
    for at in range(0, len(i), PAIRS_AT_ONCE):
        p, q, s = (v[at:at + PAIRS_AT_ONCE] for v in (i, j, product))
        done = first
        for upto, rest_x, rest_y in bounds:
            s = s + np.einsum("ij,ij->i", x[p, done:upto], y[q, done:upto])
            keep = s + rest_x[p] * rest_y[q] >= threshold - SLACK
            p, q, s, done = p[keep], q[keep], s[keep], upto
        exact = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
        found.append((p[exact], q[exact]))
    return tuple(np.concatenate(v) if found else i for v in zip(*found)) if found else (i, j)


def _links(table: pa.Table, axes: dict[int, np.ndarray], threshold: float) -> pa.RecordBatch:
    """For each vector of a tile pair: how many others it links with, and a node
    that stands for everything it is connected to here."""
    table = table.sort_by("side")
    size = len(table["raw"][0].as_buffer()) // 8
    unit = np.frombuffer(b"".join(table["raw"].to_pylist())).reshape(-1, size)
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    first = int((table["side"].to_numpy() == 0).sum())
    alone = first == len(node)
    i, j = close_pairs(unit[:first], unit if alone else unit[first:],
                       axes.get(size, np.eye(size)), threshold)
    if alone:
        i, j = i[i != j], j[i != j]
    else:
        j = j + first
    links = np.bincount(i, copies[j], len(node))
    if not alone:
        links += np.bincount(j, copies[i], len(node))
    roots = local_roots(len(node), i, j)
    some = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [pa.array(node[some]), pa.array(links[some].astype(np.int64)), pa.array(node[roots[some]])],
        names=["a", "links", "b"])


def embedding_groups(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id",
                     vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors are compared within equal non-null labels. ``n_links`` counts the
    other rows at a cosine of at least ``threshold``; ``component_id`` is the
    smallest key reachable through links, the row included; ``kept`` marks the
    row that stands for its component. A null or zero vector, one with null or
    non-finite components, and one without a label have no links and stand for
    themselves. Vectors of different length are never compared. Equal vectors
    are compared once, weighted by their number. An empty table gives an empty
    result.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"),
                          F.col(vector).alias("vector"))
    digests = _distinct_vectors(rows).withColumn(
        "node", F.when(F.col("label").isNotNull() & F.col("digest").isNotNull(),
                       F.xxhash64("label", "digest")))
    distinct = computed(digests.where("node IS NOT NULL").groupBy("node").agg(
        F.min("key").alias("least"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("raw").alias("raw")))
    axes = _components(distinct)
    width = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK

    def placed(batches):
        for batch in batches:
            slots = []
            for raw in batch.column("raw"):
                v = np.frombuffer(raw.as_buffer())
                lead = v @ axes[len(v)][:, 0] if len(v) in axes else v[0]
                slots.append(int((lead / np.linalg.norm(v) + 1.001) // width))
            yield batch.append_column("slot", pa.array(slots, pa.int32()))

    cells = distinct.select("node", "copies", "raw", F.xxhash64("label", F.length("raw"))
                            .alias("cell")).mapInArrow(
        placed, "node long, copies long, raw binary, cell long, slot int")
    links = computed(map_pairs(tile_pairs(cells, "node", slots=True),
                               lambda pair: _links(pair, axes, threshold),
                               "a long, links long, b long"))
    groups = connected_components(links.where("a != b").select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    rooted = (distinct.select("node", "least", "copies").join(groups, "node", "left")
              .join(counts, F.col("node") == F.col("a"), "left")
              .select("node", "least", F.coalesce("component", "node").alias("root"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    resolved = rooted.join(least, "root").select("node", "n_links", "component_id")
    component = F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return digests.select("key", "node").join(resolved, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))
