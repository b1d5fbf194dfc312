"""Choosing and grouping over pairs of rows that belong together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookup import materialize


def connected_groups(nodes: DataFrame, links: DataFrame, node: str) -> DataFrame:
    """``nodes`` with column ``group``: the smallest node reachable through
    ``links(a, b)``, the node itself included.

    Every round passes labels to direct neighbours and then takes the label's own
    label, so chains shrink faster than link by link. Each round is stored.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = materialize(nodes.select(node, F.col(node).alias("group")))
    while not both.isEmpty():
        heard = (both.join(labels.withColumnRenamed(node, "b"), "b").groupBy(F.col("a").alias(node))
                 .agg(F.min("group").alias("_heard")))
        lower = labels.join(heard, node, "left").select(
            node, "group", F.least("group", "_heard").alias("_lower"))
        ahead = labels.select(F.col(node).alias("_lower"), F.col("group").alias("_ahead"))
        moved = materialize(lower.join(ahead, "_lower").select(
            node, F.least("_lower", "_ahead").alias("group"), (F.col("_lower") < F.col("group")).alias("_moved")))
        labels = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            break
    return nodes.join(labels, node)


def best_first_matches(pairs: DataFrame, left: str, right: str, order: list[str]) -> DataFrame:
    """The pairs taken when going through ``pairs`` by ``order`` and skipping each
    whose ``left`` or ``right`` is taken already.

    A pair that comes first for both of its sides is taken whatever happens to others,
    so each round takes all of those at once and drops the pairs that share a side with
    them. ``order``, ``left`` and ``right`` together must be unique. Each round is
    stored.
    """
    rank = F.struct(*order, left, right)
    rest, taken = materialize(pairs), []
    while not rest.isEmpty():
        firsts = [rest.groupBy(side).agg(F.min(rank).alias(f"_{side}")) for side in (left, right)]
        # The first pair of each left side, kept if it is also its right side's first.
        chosen = materialize(firsts[0].select(f"_{left}.*").join(
            firsts[1].select(f"_{right}.*").select(left, right), [left, right], "left_semi"))
        taken.append(chosen)
        rest = materialize(rest.join(chosen.select(left), left, "left_anti")
                           .join(chosen.select(right), right, "left_anti"))
    # What is left by now has no rows, but the right columns.
    return reduce(DataFrame.unionByName, taken, rest.select(left, right, *order))
