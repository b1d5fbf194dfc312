"""A stored table that takes changes by key without being rewritten as a whole.

The rows lie in folders by key range. A merge reads and replaces only the ranges
that its changes fall into; invoice ids grow with time, so a batch of recent
messages touches a few of them, however large the table is.

A merge is safe to interrupt. The new content of the touched ranges is written aside
first and noted in a small log, then moved into the table and noted again. A merge
that finds the first note without the second finishes that step before its own. One
writer at a time is assumed; readers see ranges change one after the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RANGE = "key_range"


class KeyedTable:
    """The table at ``path``, in ranges of ``width`` consecutive values of ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType,
                 width: int = 1_000_000):
        self.spark, self.path, self.key, self.width = spark, path.rstrip("/"), key, width
        self._schema = T.StructType([*schema.fields, T.StructField(_RANGE, T.LongType())])
        self._aside, self._log = f"{self.path}-pending", f"{self.path}-log"

    def _ranged(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_RANGE, F.floor(F.col(self.key) / self.width))

    def _write(self, df: DataFrame, path: str, **options: str) -> None:
        df.write.mode("overwrite").options(**options).partitionBy(_RANGE).parquet(path)

    def _read(self, path: str) -> DataFrame:
        # The schema is given because a table without rows has no files to take it from.
        return self.spark.read.schema(self._schema).parquet(path)

    def _note(self, step: int, rows: int, mode: str = "append") -> None:
        self.spark.range(1).select(F.lit(step).cast("long").alias("step"),
                                   F.lit(rows).cast("long").alias("rows")).write.mode(mode).parquet(self._log)

    def _last_note(self) -> tuple[int, int]:
        return tuple(self.spark.read.parquet(self._log).agg(F.max(F.struct("step", "rows")).alias("last"))
                     .select("last.*").first())

    def create(self, df: DataFrame, in_key_order: bool = False) -> None:
        """Replace the table by ``df``, whose rows are brought into key order unless
        they are ``in_key_order`` already."""
        ranged = self._ranged(df)
        self._write(ranged if in_key_order else ranged.repartitionByRange(F.col(self.key)), self.path)
        self._note(0, self._read(self.path).count(), "overwrite")

    def clear(self) -> None:
        """Replace the table by an empty one."""
        self.create(self.spark.createDataFrame([], self._schema).drop(_RANGE), in_key_order=True)

    def read(self) -> DataFrame:
        return self._read(self.path).drop(_RANGE)

    def row_count(self) -> int:
        """Number of rows after the last merge."""
        return self._last_note()[1]

    def near(self, changes: DataFrame) -> DataFrame:
        """The stored rows of all ranges that hold a key of ``changes``."""
        return self._touched(changes)[0].drop(_RANGE)

    def _touched(self, changes: DataFrame) -> tuple[DataFrame, list]:
        self.recover()
        # At most as many values as the table has folders; Spark then reads no others.
        ranges = [r[0] for r in self._ranged(changes.select(self.key)).select(_RANGE).distinct().collect()
                  if r[0] is not None]
        return self._read(self.path).where(F.col(_RANGE).isin(ranges)), ranges

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Apply ``changes``, with non-null keys, and return the number of rows added.

        ``combine(stored, changes)`` gets the stored rows of the touched ranges and
        returns what shall stand in their place.
        """
        stored, ranges = self._touched(changes)
        step, rows = self._last_note()
        if not ranges:
            return 0
        self._write(self._ranged(combine(stored.drop(_RANGE), changes)).repartition(_RANGE), self._aside)
        added = self._read(self._aside).count() - stored.count()
        self._note(step + 1, rows + added)
        self.recover()
        return added

    def recover(self) -> None:
        """Finish a merge that was interrupted after its rows had been written aside."""
        step, rows = self._last_note()
        if step % 2:
            self._write(self._read(self._aside).repartition(_RANGE), self.path,
                        partitionOverwriteMode="dynamic")
            self._note(step + 1, rows)
