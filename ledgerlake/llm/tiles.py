"""Comparing rows that may match in blocks of bounded size.

Rows that may match share a cell, or lie in neighbouring slots of one cell. A
slot with many rows is cut into tiles, and every pair of tiles becomes one
group of at most two tiles of rows. So no task ever holds a whole hot cell, and
no pair of rows is written out before it has matched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 2048


def tile_pairs(rows: DataFrame, spread: str, slots: bool = False,
               tile_rows: int = TILE_ROWS) -> DataFrame:
    """``rows`` once per pair of tiles they take part in.

    ``rows`` has a long ``cell``; with ``slots`` also an int ``slot`` >= 0, and
    rows of one cell meet if their slots differ by at most one. The column
    ``spread`` deals the rows of a slot to its tiles. Adds ``low`` and ``high``,
    which with ``cell`` name the pair, and ``side``: 0 for rows of the low tile,
    1 for rows of the high one; a tile paired with itself has side 0 only.
    Rows without a possible partner are left out.
    """
    rows = rows if slots else rows.withColumn("slot", F.lit(0))
    sizes = rows.groupBy("cell", "slot").agg(F.count(F.lit(1)).alias("n"))
    tiles = F.ceil(F.col("n") / tile_rows).cast("int")
    if slots:
        near = sizes.select("cell", F.explode(F.array(*[F.col("slot") + d for d in (-1, 0, 1)]))
                            .alias("slot"), F.col("slot").alias("with"), tiles.alias("with_tiles"))
        partners = sizes.select("cell", "slot", tiles.alias("tiles")).join(near, ["cell", "slot"])
    else:
        partners = sizes.where("n > 1").select("cell", "slot", tiles.alias("tiles"),
                                               F.col("slot").alias("with"), tiles.alias("with_tiles"))
    own = F.shiftleft(F.col("slot").cast("long"), 32) + F.pmod(F.xxhash64(spread), F.col("tiles"))
    other = F.shiftleft(F.col("with").cast("long"), 32) + F.col("tile")
    return (rows.join(partners, ["cell", "slot"])
            .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("with_tiles") - 1)))
            .withColumn("low", F.least(own, other)).withColumn("high", F.greatest(own, other))
            .withColumn("side", (own > other).cast("int"))
            .drop("slot", "tiles", "with", "with_tiles", "tile"))


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of equal ``keys`` in a stream sorted by them, one at a time."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        new = np.zeros(table.num_rows, bool)
        for key in keys:
            values = table[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        starts = [0, *np.flatnonzero(new).tolist()]
        for a, b in zip(starts, starts[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(starts[-1])
    if rest is not None:
        yield rest


def map_pairs(paired: DataFrame, function: Callable[[pa.Table], pa.RecordBatch],
              schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each pair of tiles."""
    def run(batches):
        for table in groups(batches, ["cell", "low", "high"]):
            out = function(table)
            if out.num_rows:
                yield out

    return (paired.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
            .mapInArrow(run, schema))
