"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of the text's word shingles. Texts whose fingerprints differ in few bits
are linked, and linked texts form a group.

All links are found exactly. Of ``radius`` + 2 blocks of the 64 bits, two equal
fingerprints up to ``radius`` bits agree in at least two, so fingerprints are
compared only where two blocks agree. Inside such a cell, tiles ordered by
population count are compared with exclusive-or and bit counts; tiles whose
population counts lie further apart than the radius are skipped.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import connected_components, local_roots
from .text import GAP_BYTES, ascii_lower, computed
from .tiles import map_pairs, tile_pairs

SEED = 42
# Shingles hashed before their bits are counted, which bounds memory.
HASHED_AT_ONCE = 1 << 16
# Rows of a sub-tile inside a compared pair of tiles.
STRIPE = 256


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of lower-cased UTF-8 ``text``; 0 for a text without words."""
    words = GAP_BYTES.split(text)
    words = [w for w in words if w]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    stops = (ends - 1)[shingle - 1:].tolist() or [len(joined)]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(stops), HASHED_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + HASHED_AT_ONCE], stops[at:at + HASHED_AT_ONCE])],
                          dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str, text: str) -> DataFrame:
    """``(key, fp)`` per row of ``docs``; ``fp`` holds the 64 bits as a long."""
    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t.as_buffer().to_pybytes(), shingle)
                               for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=["key", "fp"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), ascii_lower(F.col(text)).alias("text")).mapInArrow(
        run, f"key {kind}, fp long")


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices i, j with at most ``radius`` bits set in a[i] ^ b[j].

    Both arrays are ordered by population count; pairs of stripes whose counts
    are further apart than ``radius`` are not compared.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    count_a, count_b = np.bitwise_count(a).astype(int), np.bitwise_count(b).astype(int)
    for i in range(0, len(a), STRIPE):
        low, high = count_a[i], count_a[min(i + STRIPE, len(a)) - 1]
        for j in range(0, len(b), STRIPE):
            if count_b[j] > high + radius or count_b[min(j + STRIPE, len(b)) - 1] < low - radius:
                continue
            x, y = np.nonzero(np.bitwise_count(a[i:i + STRIPE, None] ^ b[None, j:j + STRIPE]) <= radius)
            found.append((x + i, y + j))
    return tuple(np.concatenate(x) for x in zip(*found))


def _links(table: pa.Table, radius: int) -> pa.RecordBatch:
    """Links that join what the tile pair connects: each node to its local root."""
    fp = table["fp"].to_numpy().view(np.uint64)
    side = table["side"].to_numpy()
    order = np.lexsort((np.bitwise_count(fp), side))
    fp, first = fp[order], int((side == 0).sum())
    a, b = fp[:first], fp[first:]
    i, j = close_pairs(a, b if len(b) else a, radius)
    roots = local_roots(len(fp), i, j + first if len(b) else j)
    linked = np.flatnonzero(roots != np.arange(len(fp)))
    return pa.RecordBatch.from_arrays([pa.array(fp[linked].view(np.int64)),
                                       pa.array(fp[roots[linked]].view(np.int64))], names=["a", "b"])


def fingerprint_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp`` that connect exactly
    those reachable through pairs at most ``radius`` bits apart."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    cells = []
    for k, pair in enumerate(combinations(blocks, 2)):
        mask = int(np.uint64(pair[0] | pair[1]).view(np.int64))
        cells.append(F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(mask))))
    keyed = nodes.select("fp", F.explode(F.array(*cells)).alias("cell"))
    return map_pairs(tile_pairs(keyed, "fp"), lambda pair: _links(pair, radius), "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits, ``component_id`` is the
    smallest key among all rows reachable through links, the row itself
    included. Null and wordless texts have fingerprint zero and are linked like
    any other; repeated keys keep a row each; a null key is never a component's
    id unless the component has no other. An empty table gives an empty result.
    """
    prints = computed(fingerprints(docs, shingle, key, text))
    nodes = computed(prints.groupBy("fp").agg(F.min("key").alias("least")))
    groups = connected_components(fingerprint_links(nodes.select("fp"), radius))
    rooted = nodes.join(groups, nodes.fp == groups.node, "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    resolved = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(resolved, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")
