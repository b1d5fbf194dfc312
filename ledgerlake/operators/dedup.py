"""Deduplication by business key with a deterministic winner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` value (all null keys together give one row).

    The kept row is the smallest in ascending order of the remaining columns,
    taken in table order, nulls first and strings in binary order. It is one
    reduction, a ``min`` over a struct that is combined on the map side, so a
    hot key is never gathered in one task.
    """
    rest = [c for c in df.columns if c != key]
    if not rest:
        return df.select(key).distinct()
    return (df.groupBy(key)
            .agg(F.min(F.struct(*rest)).alias("_winner"))
            .select(*[F.col(key) if c == key else F.col("_winner")[c].alias(c)
                      for c in df.columns]))
