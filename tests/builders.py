"""Build small operational tables, with their declared types, for tests."""

from __future__ import annotations

from pyspark.sql import types as T

from ledgerlake.schemas import SOURCE_COLUMNS


def table(spark, name: str, rows: list[dict]):
    cols = SOURCE_COLUMNS[name]
    schema = T.StructType([T.StructField(c, t) for c, t in cols.items()])
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


class Tables(dict):
    """Operational tables by name; missing ones are empty."""

    def __init__(self, spark, **tables):
        super().__init__()
        self.spark = spark
        for name, rows in tables.items():
            self[name] = table(spark, name, rows)

    def __missing__(self, name):
        self[name] = table(self.spark, name, [])
        return self[name]
