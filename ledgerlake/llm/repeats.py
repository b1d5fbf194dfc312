"""Removal of passages that occur earlier in the corpus, byte for byte.

Each string of ``length`` bytes that also starts earlier is removed. Such a
string is known by its smallest hashed k-mer, the last one if there are several,
so equal strings agree in it, and neighbouring strings with the same one form a
run. One shuffle brings the runs of a k-mer together:

* runs that are equal as a whole are one string with several places; all places
  but the first are repeats;
* of runs that share a k-mer but differ, one copy each is indexed: their
  Burrows-Wheeler transforms are merged (``bwt``), and the repeated intervals
  show which strings start earlier elsewhere;
* where very many different runs share a k-mer, their strings are compared by
  128-bit hashes in one distributed aggregation instead, so that no task has to
  hold them all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bwt import repeated_prefixes
from .text import stored
from .tiles import groups

LENGTH = 100
KMER = 32
# Different runs of one k-mer that are still indexed together, and bytes indexed
# at once.
TOGETHER, INDEXED_BYTES = 4096, 1 << 20
# Bytes whose runs are found at once, and bytes of text whose runs are compared
# before the shuffle.
CHUNK_BYTES, BLOCK_BYTES = 1 << 18, 1 << 24
# Sections of a run that are looked for in other runs before it is indexed.
SECTIONS = 4
PLACE_BITS = np.uint64(20)
PLACES = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                               0xD6E8FEB86659FD93)]


def runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(smallest k-mer hash, its place, start, strings)`` of the text's runs:
    neighbouring strings of ``length`` bytes whose smallest k-mer is the same one."""
    raw = np.frombuffer(text + b"\0" * 8, np.uint8)
    total, window = len(text) - length + 1, length - KMER + 1
    smallest, place = (np.empty(max(total, 0), t) for t in (np.uint64, np.int64))
    for at in range(0, total, CHUNK_BYTES):
        size = min(CHUNK_BYTES, total - at) + length - 1
        words = np.ndarray(size - 7, "<u8", raw, at, (1,))
        kmers = size - KMER + 1
        mixed = words[:kmers] * _MIX[0]
        for k in range(1, KMER // 8):
            mixed = (mixed ^ (mixed >> np.uint64(31)) ^ words[8 * k:8 * k + kmers]) * _MIX[k]
        mixed ^= mixed >> np.uint64(29)
        # The lowest bits count places from the end, which makes later k-mers smaller.
        mixed = (mixed & ~PLACES) | (PLACES - np.arange(kmers, dtype=np.uint64))
        width = 1
        while width * 2 <= window:
            mixed = np.minimum(mixed[:-width], mixed[width:])
            width *= 2
        rest = window - width
        mixed = np.minimum(mixed[:len(mixed) - rest], mixed[rest:])
        smallest[at:at + len(mixed)] = mixed & ~PLACES
        place[at:at + len(mixed)] = at + (PLACES - (mixed & PLACES)).astype(np.int64)
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return smallest[starts] >> PLACE_BITS, place[starts], starts, np.diff(starts, append=max(total, 0))


def _by_age(docs: list[dict]) -> list[tuple]:
    """Document names as tuples that order like the documents."""
    return [(d["key"] is not None, d["key"] if d["key"] is not None else 0, d["twin"]) for d in docs]


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """``(kmer, digest, doc, start, n, at)`` of all runs; ``at`` is the k-mer's
    place in the run. Of equal runs in one block of texts only the first keeps
    its k-mer, so a frequent passage sends few rows to its k-mer's task; the
    others are repeats already and get negative numbers instead."""
    def block(held: dict[tuple, tuple[dict, bytes]], kind: pa.DataType) -> pa.RecordBatch:
        docs, columns, digests = [], [], []
        for name in sorted(held):
            doc, text = held[name]
            kmer, place, start, n = runs(text, length)
            columns.append((kmer.view(np.int64), np.full(len(kmer), len(docs)), start, n, place - start))
            digests += [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in
                        zip(start.tolist(), (start + n + length - 1).tolist())]
            docs.append(doc)
        kmer, doc, start, n, at = (np.concatenate(c) for c in zip(*columns))
        digest = np.array(digests, np.uint64).view(np.int64)
        order = np.argsort(digest, kind="stable")
        again = order[1:][(digest[order[1:]] == digest[order[:-1]]) & (kmer[order[1:]] == kmer[order[:-1]])]
        kmer[again] = -1 - again
        return pa.RecordBatch.from_arrays(
            [pa.array(kmer), pa.array(digest), pa.array(docs, kind).take(pa.array(doc)), pa.array(start),
             pa.array(n), pa.array(at)], names=["kmer", "digest", "doc", "start", "n", "at"])

    def run(batches):
        held, size, kind = {}, 0, None
        for batch in batches:
            docs = batch.column("doc").to_pylist()
            kind = batch.column("doc").type
            for name, doc, text in zip(_by_age(docs), docs, batch.column("text")):
                text = text.as_buffer().to_pybytes()
                if len(text) >= length:
                    held[name] = doc, text
                    size += len(text)
                if size > BLOCK_BYTES:
                    yield block(held, kind)
                    held, size = {}, 0
        if held:
            yield block(held, kind)

    return texts.mapInArrow(run, f"kmer long, digest long, doc {dict(texts.dtypes)['doc']}, "
                                 "start long, n long, at long")


def _strings(texts: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """``(kmer, doc, start, at, bytes)`` of the runs in ``found``."""
    places = found.groupBy("doc").agg(F.collect_list(F.struct("kmer", "start", "n", "at")).alias("runs"))

    def run(batches):
        for batch in batches:
            for doc, text, found in zip(*(batch.column(c) for c in ("doc", "text", "runs"))):
                text, found = text.as_buffer().to_pybytes(), found.values
                start, n = found.field("start"), found.field("n")
                parts = [text[a:a + k + length - 1] for a, k in zip(start.to_pylist(), n.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [found.field("kmer"), pa.array([doc.as_py()] * len(parts), doc.type), start,
                     found.field("at"), pa.array(parts, pa.binary())],
                    names=["kmer", "doc", "start", "at", "bytes"])

    return texts.join(places, texts["doc"] == places["doc"]).select(texts["doc"], "text", "runs").mapInArrow(
        run, f"kmer long, doc {dict(texts.dtypes)['doc']}, start long, at long, bytes binary")


def shared_sections(parts: list[bytes], places: list[int], length: int) -> list[tuple[int, int, int]]:
    """``(run, from, to)``: the bytes of runs with one k-mer that may hold a
    string of another of them.

    Equal strings hold the k-mer at the same distance from their start. So
    strings are put into sections by that distance; all strings of a section
    have most of their bytes in common, and those bytes must occur in the same
    section of another run.
    """
    width = -(-(length - KMER + 1) // SECTIONS)
    owners: dict[tuple[int, bytes], int] = {}
    sections = []
    for run, (part, at) in enumerate(zip(parts, places)):
        last = len(part) - length
        # From the greatest distance to the smallest, in the order of the bytes.
        for section in range(at // width, max(at - last, 0) // width - 1, -1):
            near, far = section * width, section * width + width - 1
            common = section, part[at - near:at - far + length]
            owners[common] = run if owners.get(common, run) == run else -1
            sections.append((run, max(at - far, 0), min(at - near, last) + length, common))
    out: list[tuple[int, int, int]] = []
    for run, start, end, common in sections:
        if owners[common] != -1:
            continue
        if out and out[-1][0] == run and out[-1][2] == start + length - 1:
            start = out.pop()[1]
        out.append((run, start, end))
    return out


def _indexed_repeats(strings: DataFrame, length: int) -> DataFrame:
    """``(doc, start, end)`` of strings that start earlier in another run with
    the same k-mer, found in merged transforms."""
    names = ["doc", "start", "end"]
    kind = dict(strings.dtypes)["doc"]

    def repeats(held: list[tuple[dict, int, bytes]], doc_type: pa.DataType) -> pa.RecordBatch:
        docs, starts, parts = zip(*held)
        string, offset, block = repeated_prefixes(list(parts), length)
        ages = _by_age(docs)
        rank = {d: k for k, d in enumerate(sorted(set(ages)))}
        number = np.array([rank[d] for d in ages])
        at = np.array(starts)[string] + offset
        order = np.lexsort((at, number[string], block))
        string, at, block = string[order], at[order], block[order]
        first = np.concatenate([[True], block[1:] != block[:-1]]) if len(block) else np.empty(0, bool)
        lead = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        # A document that is there twice lists its places twice; none is earlier than itself.
        later = (at != at[lead]) | (number[string] != number[string[lead]])
        return pa.RecordBatch.from_arrays(
            [pa.array([docs[k] for k in string[later]], doc_type), pa.array(at[later]),
             pa.array(at[later] + length)], names=names)

    def run(batches):
        held, size, doc_type = [], 0, None
        for table in groups(batches, ["kmer"]):
            if table.num_rows == 1:
                continue
            doc_type = table["doc"].type
            parts, starts = table["bytes"].to_pylist(), table["start"].to_pylist()
            shared = shared_sections(parts, table["at"].to_pylist(), length)
            docs = table["doc"].take(pa.array([k for k, _, _ in shared], pa.int64())).to_pylist()
            held += [(doc, starts[k] + a, parts[k][a:b]) for doc, (k, a, b) in zip(docs, shared)]
            size += sum(b - a for _, a, b in shared)
            if size > INDEXED_BYTES:
                yield repeats(held, doc_type)
                held, size = [], 0
        if held:
            yield repeats(held, doc_type)

    return strings.repartition("kmer").sortWithinPartitions("kmer").mapInArrow(
        run, f"doc {kind}, start long, end long")


def _hashed_repeats(strings: DataFrame, length: int) -> DataFrame:
    """The same as ``_indexed_repeats``, by hashes of all strings."""
    def run(batches):
        for batch in batches:
            for doc, start, part in zip(*(batch.column(c) for c in ("doc", "start", "bytes"))):
                part = part.as_py()
                count = len(part) - length + 1
                digests = [hashlib.blake2b(part[k:k + length], digest_size=16).digest() for k in range(count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * count, doc.type),
                     pa.array(np.arange(count) + start.as_py()), pa.array(digests, pa.binary())],
                    names=["doc", "start", "digest"])

    places = strings.select("doc", "start", "bytes").mapInArrow(
        run, f"doc {dict(strings.dtypes)['doc']}, start long, digest binary")
    first = places.groupBy("digest").agg(F.min(F.struct("doc", "start")).alias("first"),
                                         F.count(F.lit(1)).alias("n")).where("n > 1")
    return places.join(first, "digest").where(F.struct("doc", "start") != F.col("first")).select(
        "doc", "start", (F.col("start") + length).alias("end"))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc, start, end)``: byte ranges of ``texts(doc, text)`` covered by
    strings of ``length`` bytes that start earlier; ranges may overlap."""
    equal = Window.partitionBy("kmer", "digest").orderBy("doc", "start")
    place = F.struct("doc", "start")
    found = (_runs(texts, length).repartition("kmer")
             .withColumn("again", (F.col("kmer") < 0) | (place != F.first(place).over(equal)))
             .withColumn("lead", (F.row_number().over(equal) == 1).cast("int"))
             .withColumn("different", F.sum("lead").over(Window.partitionBy("kmer"))))
    found = stored(found.where("again or (lead = 1 and different > 1)").drop("digest", "lead"), "runs")
    copies = found.where("again").select("doc", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    varied = found.where("not again")
    return (copies
            .union(_indexed_repeats(_strings(texts, varied.where(F.col("different") <= TOGETHER), length), length))
            .union(_hashed_repeats(_strings(texts, varied.where(F.col("different") > TOGETHER), length), length)))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of byte ranges as maximal ranges."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(starts) - 1]])]


def without_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(key, kept, n_bytes, n_removed, n_spans)`` for every row of ``docs``.

    ``kept`` is the text as UTF-8 bytes without the strings of ``length`` bytes,
    an even number, that also start earlier: in a document with a smaller key,
    or further ahead in the same one. ``n_spans`` counts the ranges removed.
    Cuts may fall inside a character. Null and short texts lose nothing. A null
    key comes first; of rows that share a key but not their text one counts as
    earlier, and equal rows count as one document. An empty table gives an empty
    result.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("twin"))
    texts = docs.select(doc.alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = (repeated_spans(texts, length).groupBy("doc")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def run(batches):
        for batch in batches:
            rows = []
            for value, spans in zip(batch.column("text"), batch.column("spans")):
                raw = value.as_buffer().to_pybytes()
                kept, removed, count = raw, 0, 0
                if spans.is_valid:
                    starts, ends = (spans.values.field(k).to_numpy() for k in ("start", "end"))
                    starts, ends = merge_spans(starts, ends)
                    count, removed = len(starts), int((ends - starts).sum())
                    edges = [0, *np.column_stack([starts, ends]).ravel().tolist(), len(raw)]
                    kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((kept, len(raw), removed, count))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").field("key"), pa.array(columns[0], pa.binary()),
                 *[pa.array(c, pa.int64()) for c in columns[1:]]],
                names=["key", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema[key].dataType.simpleString()
    return texts.join(spans, texts["doc"] == spans["doc"], "left").select(texts["doc"], "text", "spans").mapInArrow(
        run, f"key {kind}, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed(
        "key", key)
