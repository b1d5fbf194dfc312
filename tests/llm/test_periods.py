"""Periodic runs against a check of every period at every place."""

import random

import numpy as np
import pytest

from ledgerlake.llm.periods import collapse_runs, periodic_runs, run_digests


def expected(words):
    """All runs, found by comparing the words at every distance."""
    runs, n = [], len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        for at in range(n - period + 1):
            if at < n - period and words[at] == words[at + period]:
                continue
            length = at - start + period
            part = words[start:start + length]
            if length >= max(24, 3 * period) and not any(part[p:] == part[:-p] for p in range(1, period)):
                runs.append((start, length, period))
            start = at + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 40])
def test_equals_checking_every_period(letters):
    draw = random.Random(letters)
    for _ in range(150):
        words = []
        while len(words) < draw.choice([10, 80, 300]):
            part = draw.choices(range(letters), k=draw.randint(1, 40))
            words += part * draw.choice([1, 1, 2, 3, 5]) + part[:draw.randint(0, len(part))]
        assert periodic_runs(np.array(words, np.int64)) == expected(words)


def test_a_period_made_of_repeated_parts():
    # Every pair of words occurs twice in the period, so short k-grams repeat early.
    period = [word for word in "a a b b a b".split() for _ in range(1)] + ["c"] * 30 + ["a"] * 20
    words = ["x", *period * 4, "y"]
    assert (1, len(period) * 4, len(period)) in periodic_runs(np.unique(words, return_inverse=True)[1])


def test_odd_texts(spark):
    loop = "uno dos  TRES\n" * 9
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, loop + "fin", "c"), (2, " \t ", "d"),
                                  (3, "la " * 200_000, "e"), (4, "é ü " * 24, "f")],
                                 "doc_id long, text string, runs string")
    rows = {(r.doc_id, r.text): r for r in collapse_runs(docs).collect()}
    assert rows[None, "uno dos TRES fin"].runs == [(0, 27, 3)]
    assert rows[3, "la"].strongest == (0, 200_000, 1)
    assert rows[4, "é ü"].n_words == 24
    assert [r.n_words for k, r in rows.items() if k[0] in (1, 2)] == [0, 0]
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert digests[2].n_runs == 0 and digests[2].start is None and digests[2].runs_sha256
    assert digests[3].exponent_milli == 200_000_000
    assert run_digests(docs.limit(0)).count() == 0
