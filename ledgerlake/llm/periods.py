"""Stretches of text that repeat themselves with a fixed period.

A run is a stretch of consecutive words in which words ``period`` places apart
are identical, at least three periods and 24 words long, and which no
neighbouring word extends. Loops left by broken exports or stuck generators look
like that; collapsing a run keeps its first period.

Runs are found by seed and extend. A run of period q holds two equal stretches q
words apart, which overlap in at least ``max(24 - q, 2 q)`` words. Periods are
therefore taken in bands, each ending at twice its start, and k-grams as long as
the smallest overlap of the band are indexed. Such a k-gram covers a whole
period, so inside a run its next occurrence lies exactly one period on: it is
enough to look at neighbouring occurrences of a k-gram, which are as many as the
words, and not at all pairs. Each pair is a seed on the diagonal of its lag. It
is extended word by word to both sides, unless the furthest place covered on that
diagonal already lies beyond it.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shortest run in words, and in periods.
SHORTEST, REPEATS = 24, 3
# The first band holds periods 1 to 8 * 2; its runs overlap in 16 words or more.
FIRST_GRAM = 16
SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = ("n_words long, runs array<struct<start: long, length: long, period: long>>, "
          "strongest struct<start: long, length: long, period: long>, text string")


def _mixed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of each pair of 64-bit values, order included."""
    x = low * np.uint64(0x9E3779B97F4A7C15) ^ (high + np.uint64(0x632BE59BD9B4E019))
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading places in which ``a`` and ``b`` agree."""
    done, step = 0, 64
    while done < len(a):
        differs = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(differs):
            return done + int(differs[0])
        done, step = done + step, step * 2
    return len(a)


def _seeds(grams: np.ndarray, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Places whose k-gram next occurs ``shortest`` to ``longest`` words on, with
    that lag; of places in a row with one lag, the first. None if no k-gram repeats."""
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return None
    lag = np.zeros(len(grams), np.int64)
    lag[order[:-1][same]] = (order[1:] - order[:-1])[same]
    lag[(lag < shortest) | (lag > longest)] = 0
    first = np.flatnonzero((lag > 0) & (lag != np.concatenate(([0], lag[:-1]))))
    return first, lag[first]


def periodic_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, by
    start, then period."""
    n = len(ids)
    if n < SHORTEST:
        return []
    grams, size = ids.astype(np.uint64), 1
    runs, gram, shortest = [], FIRST_GRAM, 1
    while shortest * REPEATS <= n:
        while size < gram and size * 2 <= n:
            grams, size = _mixed(grams[:-size], grams[size:]), size * 2
        if size < gram:
            break
        seeds = _seeds(grams, shortest, gram)
        if seeds is None:
            break  # longer ones don't repeat either
        covered: dict[int, int] = {}
        for at, lag in zip(*(x.tolist() for x in seeds)):
            if at < covered.get(lag, 0):
                continue
            end = at + _equal_length(ids[at:n - lag], ids[at + lag:])
            start = at - _equal_length(ids[:at][::-1], ids[lag:at + lag][::-1])
            covered[lag] = end
            length = end - start + lag
            if length >= max(SHORTEST, REPEATS * lag):
                runs.append((start, length, lag))
        shortest, gram = gram + 1, gram * 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _kept(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay when every run shrinks to its first period."""
    depth = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return np.cumsum(depth[:-1]) == 0


def collapsed(text: bytes) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words, runs, and the words that remain, joined by one space."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = periodic_runs(ids)
    if runs:
        words = [words[i] for i in np.flatnonzero(_kept(len(words), runs)).tolist()]
    return len(ids), runs, b" ".join(words)


def _strongest(runs: list[tuple[int, int, int]]):
    """The run with most periods; of equals the first, then the one of smallest period."""
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, runs, strongest, text)`` for every row of ``docs``.

    ``runs`` lists start, length and period of each run in words, by start, then
    period; ``strongest`` is the one with most periods, null without runs. In
    ``text`` every run is cut to its first period; its words are joined by one
    space. A word is what white space separates, compared exactly. Null and empty
    texts have no words and give an empty text; repeated and null keys keep a row
    each; other columns are ignored; an empty table gives an empty result.
    """
    def run(batches):
        for batch in batches:
            found = [collapsed(t.as_buffer().to_pybytes()) for t in batch.column(1)]
            sizes, runs, texts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(SPAN)),
                pa.array(map(_strongest, runs), SPAN), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["key", "n_words", "runs", "strongest", "text"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInArrow(run, f"key {kind}, {RESULT}").withColumnRenamed("key", key))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its strongest run, and digests of all runs
    and of the text with every run cut to its first period."""
    line = lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in
                                                   ("start", "length", "period")]), F.lit("\n"))
    top = F.col("strongest")
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        top["start"].alias("start"), top["length"].alias("length"), top["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
