"""Replacing a folder of tables as a whole.

A release is a complete set of tables. It is written beside the current one and takes
effect when a note of it is appended to a small table, which happens last and in one
step. A run that fails half-way therefore leaves the current release as it was. There
are two places, used in turn, so every release takes that of the one before the last
and old tables don't pile up.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class Releases:
    """Releases of the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._notes = f"{self.root}/releases"

    def _number(self) -> int:
        try:
            notes = self.spark.read.schema("release long").parquet(self._notes)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        return notes.agg(F.max("release")).first()[0] or 0

    def _place(self, number: int) -> str:
        return f"{self.root}/{'ab'[number % 2]}"

    def current(self) -> str | None:
        """Folder of the current release; None before the first."""
        number = self._number()
        return self._place(number) if number else None

    def upcoming(self) -> str:
        """Folder to write the next release to."""
        return self._place(self._number() + 1)

    def publish(self) -> None:
        """Make what was written to :meth:`upcoming` the current release."""
        self.spark.range(1).select(F.lit(self._number() + 1).cast("long").alias("release")) \
            .write.mode("append").parquet(self._notes)
