"""Spelling variants: rare words one slip away from a much more frequent one.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Such a slip changes the word's letter counts by at most two in sum, and
by exactly one between words of different length. So words are points in a k-d
tree over letter counts, one tree per length, and each word looks for others of its
own length and of the length below, in the boxes that lie near enough. What is
found there is verified letter by letter.

The upper part of each tree is grown from a bounded sample and cuts the words into
cells; a cell and the words that may have neighbours in it form one task's group,
which grows the lower part of its own tree. All words are compared, whatever the
sample holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import computed

WORD = re.compile("[A-Za-zÀ-ÿ]+")
# Distinct words counted in a task before the counts are handed on.
COUNTED_AT_ONCE = 1 << 19
# Words per cell aimed at, words sampled to find the cells, and words per leaf of
# the tree inside a cell.
CELL, SAMPLE, LEAF = 2048, 1 << 18, 32
# Letters a to z have a count each; all other characters share the remaining six.
LETTERS, BUCKETS = 26, 32
COMPARED_AT_ONCE = 1 << 20


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``(word, n)``: occurrences of each run of letters, A-Z in lower case."""
    def run(batches):
        counts = Counter()
        rows = lambda: pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())},
                                                  schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))
        for batch in batches:
            for value in batch.column(0):
                counts.update(WORD.findall(value.as_buffer().to_pybytes().lower().decode("utf-8", "replace")))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()

    return (docs.where(F.col(text).isNotNull()).select(text).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _codes(words: np.ndarray) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return np.ascontiguousarray(words).view(np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row of code points."""
    bucket = np.where((codes >= 97) & (codes < 97 + LETTERS), codes - 97,
                      LETTERS + codes % (BUCKETS - LETTERS)).astype(np.int64)
    flat = bucket + np.arange(len(codes))[:, None] * BUCKETS
    return np.bincount(flat.ravel(), minlength=len(codes) * BUCKETS).reshape(-1, BUCKETS)


def grow(points: np.ndarray, rows: np.ndarray, size: int, leaves: list):
    """A k-d tree over ``points[rows]``: the number of a leaf of at most ``size``
    rows (more only if they are equal), whose rows are appended to ``leaves``, or
    ``(letter, cut, tree up to cut, tree above)``."""
    values = points[rows]
    if len(rows) > size:
        letter = int(values.var(axis=0).argmax())
        column = values[:, letter]
        cut = min(int(np.median(column)), int(column.max()) - 1)
        if column.min() <= cut:
            below = column <= cut
            return (letter, cut, grow(points, rows[below], size, leaves),
                    grow(points, rows[~below], size, leaves))
    leaves.append(rows)
    return len(leaves) - 1


def reached(tree, points: np.ndarray, radius: int, rows=None, used=None,
            box: dict | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows of ``points`` whose distance to its box, summed over
    all letters, is at most ``radius``."""
    if rows is None:
        rows, used, box = np.arange(len(points)), np.zeros(len(points), np.int64), {}
    if not isinstance(tree, tuple):
        yield tree, rows
        return
    letter, cut, *sides = tree
    low, high = box.get(letter, (0, 1 << 40))
    value = points[rows, letter]
    outside = lambda a, b: np.maximum(a - value, 0) + np.maximum(value - b, 0)
    elsewhere = used - outside(low, high)
    for side, (a, b) in zip(sides, ((low, min(high, cut)), (max(low, cut + 1), high))):
        distance = elsewhere + outside(a, b)
        near = distance <= radius
        if near.any():
            yield from reached(side, points, radius, rows[near], distance[near], box | {letter: (a, b)})


def one_slip(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` is one slip away from the same row of ``b``, which
    has as many code points or one less."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    head = np.cumprod(a[:, :-1] == b, axis=1).sum(axis=1)
    tail = np.cumprod((a[:, 1:] == b)[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= b.shape[1]


def _marks(points: np.ndarray) -> np.ndarray:
    """Two bits per letter, for one and for two or more; words differ in no more
    bits than their letter counts do."""
    bits = np.stack([points > 0, points > 1], axis=2).reshape(len(points), 2 * BUCKETS)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def near_pairs(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of a query and a word one slip apart. All words have the
    same length; the queries have it too, or all are one character longer."""
    a, b = _codes(queries), _codes(words)
    points, leaves = letter_counts(b), []
    wanted = letter_counts(a)
    radius = 2 if a.shape[1] == b.shape[1] else 1
    marks, sought = _marks(points), _marks(wanted)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    tree = grow(points, np.arange(len(words)), LEAF, leaves)
    for leaf, rows in reached(tree, wanted, radius):
        held = leaves[leaf]
        step = max(1, COMPARED_AT_ONCE // max(len(held), a.shape[1]))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            i, j = np.nonzero(np.bitwise_count(sought[some, None] ^ marks[None, held]) <= radius)
            i, j = some[i], held[j]
            for k in range(0, len(i), step):
                right = one_slip(a[i[k:k + step]], b[j[k:k + step]])
                found.append((i[k:k + step][right], j[k:k + step][right]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _neighbours(group: pa.Table) -> pa.Table:
    """For each word of a cell's group: how many near words this cell adds, and the
    most frequent of them (of equals, the first in code-point order)."""
    group = group.take(pc.sort_indices(group["word"]))
    words = np.array(group["word"].to_pylist(), dtype=str)
    n, own = group["n"].to_numpy(), group["own"].to_numpy()
    size = np.char.str_len(words)
    held = np.flatnonzero(own)
    length = int(size[held[0]]) if len(held) else 0
    left, right = [], []
    for longer in (0, 1):
        asked = np.flatnonzero(size == length + longer)
        if len(held) and len(asked):
            i, j = near_pairs(words[asked].astype(f"<U{length + longer}"), words[held].astype(f"<U{length}"))
            i, j = asked[i], held[j]
            once = ~own[i] | (i < j) | bool(longer)
            left.append(i[once])
            right.append(j[once])
    i, j = (np.concatenate([*a, *b, np.empty(0, np.int64)]).astype(np.int64)
            for a, b in ((left, right), (right, left)))
    order = np.lexsort((j, -n[j], i))
    i, j = i[order], j[order]
    at, first, count = np.unique(i, return_index=True, return_counts=True)
    best = j[first]
    return pa.table({"word": pa.array(words[at], pa.string()), "n_near": pa.array(count, pa.int64()),
                     "near": pa.array(words[best], pa.string()), "near_n": pa.array(n[best], pa.int64())})


def _cells(words: DataFrame) -> dict[int, tuple]:
    """Per word length: the upper tree and the number of its first cell."""
    lengths = {r[0]: r[1] for r in words.groupBy(F.char_length("word")).count().collect()}
    share = min(1.0, SAMPLE / max(1, sum(lengths.values())))
    sample: dict[int, list] = {length: [] for length in lengths}
    for (word,) in words.select("word").sample(share, 7).limit(2 * SAMPLE).toLocalIterator():
        sample[len(word)].append(word)
    trees, first = {}, 0
    for length, drawn in sorted(sample.items()):
        leaves: list = []
        points = letter_counts(_codes(np.array(drawn, dtype=f"<U{length}"))) if drawn else \
            np.zeros((0, BUCKETS), np.int64)
        trees[length] = grow(points, np.arange(len(points)), max(4, int(CELL * share)), leaves), first
        first += len(leaves)
    return trees


def _placed(words: DataFrame) -> DataFrame:
    """``(cell, word, n, own)``: each word in its own cell, and in every other one
    that may hold near words; of two cells of one length, only the first is asked."""
    trees = _cells(words)

    def run(batches):
        for batch in batches:
            text = np.array(batch.column(0).to_pylist(), dtype=str)
            size = np.char.str_len(text)
            for length in np.unique(size).tolist():
                at = np.flatnonzero(size == length)
                points = letter_counts(_codes(text[at].astype(f"<U{length}")))
                tree, first = trees[length]
                home = np.zeros(len(at), np.int64)
                for leaf, rows in reached(tree, points, 0):
                    home[rows] = leaf
                out = [(first + leaf, rows[leaf <= home[rows]]) for leaf, rows in reached(tree, points, 2)]
                if length - 1 in trees:
                    shorter, start = trees[length - 1]
                    out += [(start + leaf, rows) for leaf, rows in reached(shorter, points, 1)]
                cell = np.concatenate([np.full(len(rows), c) for c, rows in out])
                rows = np.concatenate([rows for _, rows in out])
                chosen = batch.take(pa.array(at[rows]))
                yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), *chosen.columns,
                                                  pa.array(cell == first + home[rows])],
                                                 names=["cell", "word", "n", "own"])

    return words.select("word", "n").mapInArrow(run, "cell long, word string, n long, own boolean")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: the last form reached. Every round
    doubles the steps taken; a form is several times as frequent as its word, so
    chains are short."""
    steps = computed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        joined = computed(steps.join(ahead, "root", "left"))
        steps = joined.select("word", F.coalesce("ahead", "root").alias("root"))
        if joined.where("ahead is not null").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5,
                      ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of at least
    ``shortest`` characters that occurs ``least`` times in ``docs``.

    A word's ``form`` is its most frequent near word (of equals, the first in
    code-point order) if that is at least ``ratio`` times as frequent, else null;
    ``root`` follows forms to the last one and is the word itself if it has none.
    Null and empty texts hold no words; repeated rows count each time; other columns
    are ignored; an empty table gives an empty result.
    """
    words = computed(word_counts(docs, text).where((F.col("n") >= least) & (F.char_length("word") >= shortest)))
    near = (_placed(words).groupBy("cell")
            .applyInArrow(_neighbours, "word string, n_near long, near string, near_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    known = computed(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best")).alias("best")))
    roots = _roots(known.where("best is not null").select("word", F.col("best.near").alias("form")))
    return known.join(roots, "word", "left").select(
        "word", F.col("best.near").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", "n_near", (-F.col("best.n")).alias("form_n"))
