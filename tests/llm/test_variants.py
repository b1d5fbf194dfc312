"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

import pytest

from ledgerlake.llm import variants
from ledgerlake.llm.variants import spelling_variants


def one_slip(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    counts = Counter(w for t in texts if t for w in variants.WORD.findall(t.encode().lower().decode()))
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in words if one_slip(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("cell", [8, 2048])
def test_equals_comparing_all_words(spark, monkeypatch, cell):
    monkeypatch.setattr(variants, "CELL", cell)
    draw = random.Random(5)
    texts = [None, "", "12 ..", "Àéñöüß " * 30, "x" * 3000 + " " + ("x" * 3001 + " ") * 6]
    stems = ["".join(draw.choices("abcé×", k=draw.randint(6, 9))) for _ in range(60)]
    for stem in stems:
        for n in (300, 40, 7, 5, 4):
            at = draw.randrange(len(stem))
            slip = stem[:at] + draw.choice(["", "a", "b" + stem[at], "Q"]) + stem[at + 1:]
            texts.append(" ".join([slip if n < 300 else stem] * n))
    docs = spark.createDataFrame([(1, t, "x") for t in texts], "doc_id long, text string, word string")
    got = [tuple(r) for r in spelling_variants(docs.repartition(5)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(texts)
    assert sum(r[1] is not None for r in got) > 50


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
