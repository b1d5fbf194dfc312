"""Lookups, guarded inserts and typed unions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared scratch folder and read it from there.

    For small intermediate results that several later steps reuse; it also
    cuts the lineage, so a lost executor does not recompute the inputs.
    """
    from ..session import scratch_root
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_lookup(df: DataFrame, name: str = "lookup") -> DataFrame:
    """A lookup table written as Parquet into the shared scratch folder.

    It is computed once, and its files tell how large it is, so Spark joins it
    by broadcast up to ``spark.sql.autoBroadcastJoinThreshold`` and by a shuffle
    beyond, where adaptive execution splits skewed keys.
    """
    from ..session import scratch_path
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def insert_new_keys(rows: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """One row per ``key`` not yet present in ``target`` (``INSERT IGNORE``); of
    rows that repeat a key, one is kept."""
    rows = rows.dropDuplicates([key])
    if target is None:
        return rows
    return rows.join(target.select(key), key, "left_anti")


def add_row_if_key_free(df: DataFrame, row: dict, key: str) -> DataFrame:
    """Append ``row`` unless ``df`` already has its key value.

    The guard is an anti join of a one-row frame against the key column, so
    nothing is collected to the driver.
    """
    spark = df.sparkSession
    one = spark.range(1).select(*[F.lit(row[c]).cast(df.schema[c].dataType).alias(c)
                                  for c in df.columns])
    free = one.join(df.select(key).where(F.col(key) == F.lit(row[key])), key, "left_anti")
    return df.unionByName(free.select(*df.columns))


def stack_branches(frames: list[DataFrame], schema_from: DataFrame | None = None) -> DataFrame:
    """Union by name after casting every branch to the first branch's types."""
    base = schema_from or frames[0]
    types = {f.name: f.dataType for f in base.schema.fields}
    out = None
    for df in frames:
        aligned = df.select(*[F.col(c).cast(types[c]).alias(c) for c in base.columns])
        out = aligned if out is None else out.unionByName(aligned)
    return out
