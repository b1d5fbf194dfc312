"""Packing documents into training sequences of fixed length.

Documents are placed by conflict-constrained best fit: each goes to the fullest
sequence that still has room for it and with which it has no conflict. Two
documents of one duplicate cluster never share a sequence, and a source that
fills half of a sequence gets no more of it. Sequences are found by their
remaining room; each carries a bitmap of its clusters and one of its closed
sources, and the search moves on to the next larger room until a sequence is
compatible.

Documents are dealt at random to groups of bounded size, which are packed
independently, so a hot source or cluster is spread over all groups.
"""

from __future__ import annotations

from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import ascii_lower, row_name

# Characters of a sequence, and the part of it that one source may fill.
CAPACITY, SOURCE_SHARE = 32768, 0.5
# Pieces packed together by one task, on average.
GROUP_ROWS = 50_000


class Sequences:
    """Open sequences, by remaining room and then by their closed sources."""

    def __init__(self, capacity: int, source_limit: float):
        self.capacity, self.source_limit = capacity, source_limit
        self.rooms: dict[int, dict[int, list[int]]] = {}
        # Bit r is set if some sequence has r characters left.
        self.open_rooms = 0
        self.clusters: list[int] = []
        self.closed: list[int] = []
        self.filled: list[dict[int, int]] = []

    def _take(self, room: int, closed: int) -> int:
        found = self.rooms[room][closed].pop()
        if not self.rooms[room][closed]:
            del self.rooms[room][closed]
            if not self.rooms[room]:
                self.open_rooms ^= 1 << room
        return found

    def put_back(self, sequence: int, room: int) -> None:
        at = self.rooms.setdefault(room, {})
        at.setdefault(self.closed[sequence], []).append(sequence)
        self.open_rooms |= 1 << room

    def place(self, size: int, source: int, cluster: int, refused: list[tuple[int, int]]) -> int:
        """The sequence that takes a piece. Sequences that hold its cluster
        already are set aside in ``refused``, so its copies need not meet them."""
        rooms = self.open_rooms >> size
        room = size
        while rooms:
            step = (rooms & -rooms).bit_length() - 1
            room, rooms = room + step, rooms >> step
            for closed in [c for c in self.rooms[room] if not c >> source & 1]:
                while closed in self.rooms[room]:
                    sequence = self._take(room, closed)
                    if not self.clusters[sequence] & cluster:
                        return self._add(sequence, room - size, size, source, cluster)
                    refused.append((sequence, room))
            room, rooms = room + 1, rooms >> 1
        self.clusters.append(0)
        self.closed.append(0)
        self.filled.append({})
        return self._add(len(self.closed) - 1, self.capacity - size, size, source, cluster)

    def _add(self, sequence: int, room: int, size: int, source: int, cluster: int) -> int:
        self.clusters[sequence] |= cluster
        filled = self.filled[sequence]
        filled[source] = filled.get(source, 0) + size
        if filled[source] >= self.source_limit:
            self.closed[sequence] |= 1 << source
        self.put_back(sequence, room)
        return sequence


def pack(sizes: list[int], sources: list[int], clusters: list[int], capacity: int,
         source_share: float = SOURCE_SHARE) -> list[int]:
    """The sequence number of each piece, largest pieces placed first.

    ``clusters`` holds a single bit for pieces with duplicates and 0 for others.
    """
    sequences = Sequences(capacity, capacity * source_share)
    placed = [0] * len(sizes)
    alike = lambda k: (-sizes[k], clusters[k], sources[k])
    for _, run in groupby(sorted(range(len(sizes)), key=alike), alike):
        refused: list[tuple[int, int]] = []
        for k in run:
            placed[k] = sequences.place(sizes[k], sources[k], clusters[k], refused)
        for sequence, room in refused:
            sequences.put_back(sequence, room)
    return placed


def _pack_group(rows: pd.DataFrame, capacity: int, source_share: float) -> pd.DataFrame:
    rows = rows.sort_values(["size", "cluster", "row", "start"], kind="stable", ignore_index=True)
    repeated = rows["cluster"].duplicated(keep=False)
    bits = dict.fromkeys(rows["cluster"][repeated])
    bits = {cluster: 1 << k for k, cluster in enumerate(bits)}
    rows["sequence"] = pack(
        rows["size"].tolist(), pd.factorize(rows["source"], use_na_sentinel=False)[0].tolist(),
        [bits.get(c, 0) for c in rows["cluster"]], capacity, source_share)
    rows["place"] = rows.groupby("sequence").cumcount()
    rows["sequence"] += rows["group"].astype("int64") * (1 << 32)
    return rows[["key", "start", "size", "sequence", "place"]]


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, key: str = "doc_id",
                   text: str = "text", source: str = "source", cluster: Column | None = None,
                   source_share: float = SOURCE_SHARE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Where each document of ``docs`` goes: ``(key, start, size, sequence, place)``.

    A document longer than ``capacity`` characters is cut; each row describes
    the piece of ``size`` characters from character ``start`` on, and its place
    in its sequence. Together the pieces of a document are its whole text.
    ``cluster`` names a document's duplicate cluster; by default, texts that
    differ only in case share one. A null or empty text is a piece of size 0 and
    needs no room; rows without a source share one; repeated keys are packed row
    by row. An empty table gives an empty result.
    """
    cluster = F.xxhash64(ascii_lower(F.col(text))) if cluster is None else cluster.cast("long")
    size = F.coalesce(F.char_length(text), F.lit(0))
    groups = max(1, -(-docs.count() // group_rows))
    rows = docs.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
        F.coalesce(cluster, F.monotonically_increasing_id()).alias("cluster"),
        size.alias("length"), F.monotonically_increasing_id().alias("row"))
    pieces = rows.withColumn("start", F.explode(F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(capacity)))).select(
        "key", "source", "cluster", "row", "start",
        F.least(F.col("length") - F.col("start"), F.lit(capacity)).alias("size"),
        F.pmod(F.xxhash64("row", "start"), F.lit(groups)).cast("int").alias("group"))
    kind = docs.schema[key].dataType.simpleString()
    packed = pieces.groupBy("group").applyInPandas(
        lambda rows: _pack_group(rows, capacity, source_share),
        f"key {kind}, start int, size int, sequence long, place int")
    return packed.withColumnRenamed("key", key)


def packed_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """What :func:`pack_documents` returns, with the text of each piece. Rows with null
    or shared keys keep their own texts."""
    named = docs.withColumn(key, row_name(key, text))
    texts = named.select(F.col(key).alias("name"), F.coalesce(text, F.lit("")).alias("whole")).dropDuplicates(["name"])
    placed = pack_documents(named, key=key, text=text, **options).withColumnRenamed(key, "name")
    return placed.join(texts, "name").select(
        F.col("name")["key"].alias(key), "start", "size", "sequence", "place",
        F.substring("whole", F.col("start") + 1, F.col("size")).alias(text))
