"""Partitions of bounded size for aggregations with many groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

# An aggregation keeps the groups of one partition in memory at a time.
ROWS_PER_TASK = 1 << 17


def spread_by_key(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """``rows``, about ``size`` of them, partitioned by ``keys`` for an aggregation by
    these columns, or by these and others.

    The number of partitions grows with the rows, so a task holds no more groups when
    the tables grow. Adaptive execution would merge partitions by their compressed
    size, which says little about the memory that their groups take.
    """
    return rows.repartition(size // ROWS_PER_TASK + 1, *keys)
