"""Text and key columns shared by the corpus operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path, scratch_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# White space is the space and the control characters tab to carriage return.
GAP = r"[\x20\x09-\x0D]+"
GAP_BYTES = re.compile(rb"[\x20\x09-\x0D]+")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; null reads as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def words(text: Column) -> Column:
    """The lower-cased words of ``text`` in order, split at white space."""
    return F.array_remove(F.split(ascii_lower(text), GAP), "")


def fold(key: Column, folds: int) -> Column:
    """Fold 0..folds-1 of a row, from the CRC-32 of its key written as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def computed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's shared checkpoint folder.

    Later steps read the stored rows, so they neither repeat the work nor
    depend on the executors that did it.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """A small lookup table written as Parquet into the shared scratch folder.

    Unlike a checkpoint, files tell their size, so Spark broadcasts the table
    where it fits and shuffles where it doesn't.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def row_name(key: str = "doc_id", text: str = "text") -> Column:
    """Names a row by its key and text, for tables in which keys are null or shared.

    Rows equal in both have one name. Names order like their keys, null keys last.
    """
    return F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.xxhash64(text).alias("digest"))


def without_rows(docs: DataFrame, rejected: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose name is not in ``rejected``, a table of one column. It is
    stored first: where it is small enough to broadcast, the texts are not shuffled."""
    gone = stored(rejected.toDF("name").distinct(), "rejected")
    return docs.join(gone, row_name(key, text) == gone["name"], "left_anti")
