"""Repeated passages against a plain scan of all strings."""

import random

import numpy as np

from ledgerlake.llm.bwt import repeated_prefixes
from ledgerlake.llm import repeats


def plain(rows, length):
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                gone.update(range(k, k + length))
            seen.add(data[k:k + length])
        out[key] = bytes(b for k, b in enumerate(data) if k not in gone)
    return out


def test_without_repeats_equals_a_plain_scan(spark):
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcdé \n", k=rng.randrange(90, 400))) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "x" * 350), (3, "ab" * 200), (4, "short")]
    for key in range(5, 60):
        parts = rng.choices(passages, k=2) + ["".join(rng.choices("efgh", k=rng.randrange(150)))]
        rows.append((key, "".join(rng.sample(parts, 3))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = plain(rows, 100)
    for together in (repeats.TOGETHER, 0):
        repeats.TOGETHER, before = together, repeats.TOGETHER
        found = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()}
        repeats.TOGETHER = before
        assert found == expected


def test_merged_transforms_find_all_repeated_prefixes():
    rng = random.Random(4)
    strings = [bytes(rng.choices(b"ab\0", k=rng.randrange(1, 60))) for _ in range(40)]
    places = {}
    for k, s in enumerate(strings):
        for at in range(len(s) - 5):
            places.setdefault(s[at:at + 6], set()).add((k, at))
    blocks = {}
    for string, offset, block in zip(*(x.tolist() for x in repeated_prefixes(strings, 6))):
        blocks.setdefault(block, set()).add((string, offset))
    key = lambda sets: sorted(sorted(s) for s in sets)
    assert key(blocks.values()) == key(s for s in places.values() if len(s) > 1)


def test_only_suffixes_that_lead_to_full_prefixes_are_merged(monkeypatch):
    rng = random.Random(5)
    strings = [rng.randbytes(103) for _ in range(50)] * 2
    sizes, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda a, **options: sizes.append(len(a)) or argsort(a, **options))
    found = repeated_prefixes(strings, 100)[0]
    monkeypatch.undo()
    # Each string has four prefixes. All suffixes are sorted once, then the prefixes twice a round.
    assert len(found) == 400
    assert sum(sizes) <= 100 * 105 + 400 * (2 * 50 + 1)


def test_without_repeats_of_no_rows(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
