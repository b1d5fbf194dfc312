"""Relational sources read over JDBC with partitioned, parallel reads.

Without partition bounds Spark reads a JDBC table in one task. Given a numeric
partition column, the table is split into ``num_partitions`` ranges read in
parallel; the bounds can be looked up first with one small aggregate query
that the database answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict[str, str]) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column`` (one row, computed by the database)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, num_partitions: int = 8,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    fetch_size: int = 10000) -> DataFrame:
    """Read a whole table; split on ``partition_column`` when given.

    Range bounds only decide the split points: rows outside them (and null
    keys) still land in the first or last partition, so nothing is dropped.
    """
    props = {"fetchsize": str(fetch_size), **properties}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        lower_bound, upper_bound = jdbc_bounds(spark, url, table, partition_column, properties)
    if lower_bound is None or lower_bound == upper_bound:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower_bound),
                           upperBound=int(upper_bound) + 1, numPartitions=num_partitions,
                           properties=props)


class JdbcTables:
    """Operational tables read from one database, for the lakehouse or warehouse.

    ``partition_columns`` maps a table to its numeric key (for example
    ``{"compra": "idcompra"}``); other tables are read in one task.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 partition_columns: dict[str, str] | None = None, num_partitions: int = 8):
        from .tables import conform
        self._conform = conform
        self.spark, self.url, self.properties = spark, url, properties
        self.partition_columns = partition_columns or {}
        self.num_partitions = num_partitions
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            df = read_jdbc_table(self.spark, self.url, table, self.properties,
                                 self.partition_columns.get(table), self.num_partitions)
            self._cache[table] = self._conform(df, table)
        return self._cache[table]
