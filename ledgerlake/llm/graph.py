"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import computed


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links a[i]-b[i], the smallest node each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")))
                 .first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``; the component is
    its smallest reachable node.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Chains shrink
    to stars in a number of rounds that grows with the logarithm of their
    length. Each round is stored in the checkpoint folder. A node with very
    many links is reduced by a map-side minimum, and its join is a plain
    shuffle join that adaptive execution can split.
    """
    stars = computed(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                     .where("hi != lo").distinct())
    state = _state(stars)
    while state[0]:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            stars.select(F.col("lo"), F.col("hi")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi")
                 .select(F.explode(F.array(F.struct(F.col("hi"), F.col("m").alias("lo")),
                                           F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo"))))
                         .alias("e")).select("e.*").where("hi != lo").distinct())
        stars = computed(small)
        new = _state(stars)
        if new == state:
            break
        state = new
    leaves = stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return leaves.union(stars.select("lo", "lo").distinct())
