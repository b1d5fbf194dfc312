"""Surrogate keys numbered 1..n in a given order, without a single-task window.

A global ``row_number()`` gathers every row in one task. Instead the rows are
range-partitioned and sorted (``orderBy``); each row records the index of its
sorted partition and its position inside it, and that result is written once
to the shared scratch folder, which fixes the numbering even if tasks are
retried or executors are lost. A per-partition offset (a running count over as
many rows as there are partitions) is then added through a broadcast join.

Rows equal in every column are interchangeable. Their last sort key is the
index of the input partition they come from, so a large group of copies spread
over many input partitions is spread over several range partitions too,
instead of one task. That key is deterministic: a retried task computes the
same value for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path


def _order_column(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def with_sequence_ids(df: DataFrame, order: list[Column | str], name: str,
                      tie_break_all: bool = True) -> DataFrame:
    """Prepend a ``name`` column numbering rows 1..n by ``order``.

    With ``tie_break_all`` the remaining columns (ascending, nulls first) break
    ties, so the numbering is deterministic; rows equal in every column are
    interchangeable. Runs one job that writes the sorted rows with their
    positions; the result reads that table.
    """
    spark = df.sparkSession
    order_cols = [_order_column(c) for c in order]
    if tie_break_all:
        named = {c for c in order if isinstance(c, str)}
        order_cols += [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    salted = df.select(*df.columns, F.spark_partition_id().alias("_from"))
    part = F.spark_partition_id()
    positioned = salted.orderBy(*order_cols, F.col("_from")).select(
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)).alias("_pos"),
        *df.columns)
    path = scratch_path(spark, f"sequence-{name}")
    positioned.write.parquet(path)
    fixed = spark.read.parquet(path)
    # One row per sorted partition: the bound on this table is the partition count.
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (fixed.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + F.col("_pos") + 1).alias(name), *df.columns))
