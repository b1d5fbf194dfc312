"""Benchmark questions that leaked into a corpus, re-parameterised ones included.

Texts are reduced to templates: numbers, names and units become typed
placeholders, all other words are lower-cased and stripped of punctuation.
Windows of five template words are hashed, and windows of documents meet those
of the questions in a hash join. Matches that lie about as far apart in the
document as in the question form one occurrence. A document holds a question if
an occurrence has at least four fifths of the question's windows, and the values
behind the placeholders were replaced consistently there: where the question
repeats a name or number, the occurrence repeats its substitute. A document may
hold a question several times, each time with other values.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import computed, row_name, without_rows

WINDOW_WORDS, SHARE = 5, 0.8
# Words of a window that must not be placeholders.
LITERAL_WORDS = 3
# Bits of the filter that spares the join windows no question has.
FILTER_BITS = 1 << 24
# Distinct words whose reading a task remembers.
REMEMBERED = 1 << 20

NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:[.,:/][0-9]+)*|[0-9]*\.[0-9]+)")
MEASURED = re.compile(r"(?:[$€£]\s?)?[+-]?[0-9]+(?:[.,][0-9]+)*(?:%|°|[$€£]|[a-z]{1,4})?")
UNITS = frozenset(
    "% mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms "
    "ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds "
    "minute minutes hour hours day days week weeks month months year years dollar dollars cent cents "
    "euro euros percent degree degrees meter meters metre metres kilometer kilometers".split())
EDGES = "\"'`.,;:!?()[]{}<>*|«»“”‘’…"
NUM, UNIT, NAME, NUM_UNIT = (np.uint64(8 * k) for k in (1, 2, 3, 4))
CAPITAL, ENDS, UNIT_WORD = 1, 2, 4


class Reading(dict):
    """Each word's hash with three marks in its lowest bits: written like a name,
    ends a sentence, can be a unit."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        bare = word.strip(EDGES)
        low = bare.lower()
        if NUMBER.fullmatch(bare):
            code = int(NUM)
        elif bare[:1] in "+-.$€£0123456789" and MEASURED.fullmatch(low):
            code = int(NUM_UNIT)
        else:
            code = xxhash.xxh64_intdigest(low.encode()) & ~7
            code |= CAPITAL * bare.istitle() | UNIT_WORD * (low in UNITS)
        self[word] = code | ENDS * word.rstrip("\"')]»”").endswith((".", "!", "?", ":"))
        return self[word]


def template_windows(text: str, reading: Reading) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's template windows and, per window, the hashes of the
    values behind its placeholders (0 for a literal word)."""
    words = text.split()
    if len(words) < WINDOW_WORDS:
        return np.empty(0, np.uint64), np.empty((0, WINDOW_WORDS), np.uint64)
    read = np.fromiter(map(reading.__getitem__, words), np.uint64, len(words))
    code = read & ~np.uint64(7)
    starts = np.concatenate(([True], (read[:-1] & np.uint64(ENDS)) > 0))
    after_number = np.concatenate(([False], code[:-1] == NUM))
    template = np.where(((read & np.uint64(CAPITAL)) > 0) & ~starts, NAME, code)
    template = np.where(((read & np.uint64(UNIT_WORD)) > 0) & after_number, UNIT, template)
    slot = template <= NUM_UNIT
    size = len(words) - WINDOW_WORDS + 1
    mixed = np.zeros(size, np.uint64)
    for k in range(WINDOW_WORDS):
        mixed = (mixed ^ template[k:k + size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    values = np.where(slot, 1, 0).astype(np.uint64)
    if slot.any():
        places = np.flatnonzero(slot)
        values[places] = [xxhash.xxh64_intdigest(words[p].strip(EDGES).lower()) | 1
                          for p in places.tolist()]
    windows = np.lib.stride_tricks.sliding_window_view(values, WINDOW_WORDS)
    enough = (windows == 0).sum(axis=1) >= LITERAL_WORDS
    return np.where(enough, mixed, np.uint64(0)), windows


def _windows(rows: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """``(key, row, place, window, slots)`` for the template windows of ``rows(key,
    text)``; with a filter, only those that may occur in a question. ``row`` tells
    texts with equal keys apart."""
    def run(batches):
        reading = Reading()
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1).to_pylist()):
                row += 1
                window, slots = template_windows(text or "", reading)
                keep = window != 0
                if only is not None:
                    bit = window & np.uint64(FILTER_BITS - 1)
                    keep &= (only[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))
                             & np.uint64(1)) > 0
                place = np.flatnonzero(keep)
                if len(place):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key.as_py()] * len(place), batch.schema.field(0).type),
                         pa.array(np.full(len(place), row)), pa.array(place, pa.int64()), pa.array(window[place].view(np.int64)),
                         pa.array(list(slots[place].view(np.int64)), pa.list_(pa.int64()))],
                        names=["key", "row", "place", "window", "slots"])

    return rows.mapInArrow(
        run, f"key {rows.dtypes[0][1]}, row long, place long, window long, slots array<long>")


def _filter(windows: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every question's windows are set."""
    bit = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = windows.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(window & 63 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS >> 6, np.uint64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def consistent(matches: list[dict], share: float) -> bool:
    """Whether an occurrence replaces the question's values consistently.

    A match has the window's place ``at`` in the question, its ``shift`` in the
    document and the ``pairs`` of values asked and found. A template that the
    question repeats matches at several shifts; the one most windows have is right.
    """
    shifts = Counter(m["shift"] for m in matches)
    best: dict[int, dict] = {}
    for m in sorted(matches, key=lambda m: (-shifts[m["shift"]], m["shift"])):
        best.setdefault(m["at"], m)
    pairs = {(p["asked"], p["slots"]) for m in best.values() for p in m["pairs"]}
    # A value that stands at several places may meet chance matches of single windows.
    return len(pairs) - len({asked for asked, _ in pairs}) <= (1 - share) * len(pairs)


def leaked_questions(docs: DataFrame, questions: DataFrame, key: str = "doc_id",
                     text: str = "text", item: str = "item_id", question: str = "text",
                     share: float = SHARE) -> DataFrame:
    """``(key, item, share)`` for each question that a document of ``docs`` holds.

    ``share`` is the part of the question's windows found in the occurrence that
    has most of them. Null, empty and very short texts and questions have no
    window and never match. Rows that share a key, and questions that share an
    item, are judged one by one and reported once. Without matches, or with an
    empty table, the result is empty.
    """
    read = computed(_windows(questions.select(F.col(item).alias("key"), F.col(question).alias("text")))
                    .select(F.col("key").alias("item"), F.col("row").alias("question"),
                            F.col("place").alias("at"), "window", F.col("slots").alias("asked")))
    sizes = read.groupBy("question").agg(F.count(F.lit(1)).alias("size"), (F.max("at") + 1).alias("span"))
    asked = computed(read.join(sizes, "question"))
    found = _windows(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), _filter(asked))
    pairs = F.filter(F.arrays_zip("asked", "slots"), lambda s: s["asked"] != 0)
    shift = F.col("place") - F.col("at")
    # Shifts are grouped in steps of half a question, so no two occurrences fall
    # together, and again half a step further, so that none is cut in both.
    step = F.greatest(F.col("span") / 2, F.lit(1))
    parts = F.array(*[F.struct(F.lit(k).alias("grid"), F.floor(shift / step + k / 2).alias("step"))
                      for k in range(2)])
    together = (found.join(asked, "window")
                .select("key", "row", "item", "question", "size", F.explode(parts).alias("part"),
                        F.struct("at", shift.alias("shift"), pairs.alias("pairs")).alias("match"))
                .groupBy("key", "row", "item", "question", "size", "part")
                .agg(F.collect_list("match").alias("matches"))
                .withColumn("share", F.size(F.array_distinct("matches.at")) / F.col("size"))
                .where(F.col("share") >= share).select("key", "item", "share", "matches"))

    def judge(batches):
        for batch in batches:
            keep = [consistent(m, share) for m in batch.column("matches").to_pylist()]
            yield batch.filter(pa.array(keep, pa.bool_())).select(["key", "item", "share"])

    kinds = dict(together.dtypes)
    return (together.mapInArrow(judge, f"key {kinds['key']}, item {kinds['item']}, share double")
            .groupBy(F.col("key").alias(key), F.col("item").alias(item)).agg(F.max("share").alias("share")))


def without_leaks(docs: DataFrame, questions: DataFrame, key: str = "doc_id", text: str = "text",
                  **columns) -> DataFrame:
    """The rows of ``docs`` that hold none of ``questions``. Rows are judged one by one,
    also those with a null or shared key."""
    named = docs.select(row_name(key, text).alias(key), text)
    return without_rows(docs, leaked_questions(named, questions, key, text, **columns).select(key), key, text)
