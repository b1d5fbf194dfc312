"""Operational tables stored as one dataset per table in a folder.

Each table is read lazily with its declared column types, so Catalyst prunes
columns and pushes filters into the scan; undeclared columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import SOURCE_COLUMNS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast the declared columns of ``table`` to their declared types."""
    declared = SOURCE_COLUMNS.get(table, {})
    cols = []
    for name, dtype in zip(df.columns, [f.dataType for f in df.schema.fields]):
        want = declared.get(name)
        cols.append(F.col(name).cast(want).alias(name) if want is not None and want != dtype
                    else F.col(name))
    return df.select(*cols)


def read_source(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read ``folder/table.<fmt>`` (or ``folder/table``) with their declared types."""
    base = folder.rstrip("/")
    with_suffix = fmt in ("parquet", "orc", "json", "csv")
    path = f"{base}/{table}.{fmt}" if with_suffix else f"{base}/{table}"
    return conform(spark.read.format(fmt).load(path), table)


class SourceTables:
    """Lazy accessor for the operational tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark, self.folder, self.fmt = spark, folder, fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_source(self.spark, self.folder, table, self.fmt)
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return self[table]


class CatalogTables(SourceTables):
    """Operational tables registered in a catalog database (``database.table``)."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, folder="", fmt="table")
        self.database = database

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = conform(self.spark.table(f"{self.database}.{table}"), table)
        return self._cache[table]
