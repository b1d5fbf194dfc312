"""Path-based lake tables: overwrite with schema replacement, and read back.

Parquet is the default format. Delta can be chosen where its package is on the
classpath; ``overwriteSchema`` then replaces the table schema like a rewrite
does for Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` (data and schema) with ``df``."""
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the lake table at ``path``."""
    return spark.read.format(fmt).load(path)


def insert_into_table(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into catalog table ``table``, matched by column name and
    cast to the table's column types (extra columns are an error)."""
    from pyspark.sql import functions as F
    target = df.sparkSession.table(table).schema
    missing = set(df.columns) - set(target.fieldNames())
    if missing:
        raise ValueError(f"columns not in {table}: {sorted(missing)}")
    aligned = df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields])
    aligned.write.insertInto(table, overwrite=overwrite)
