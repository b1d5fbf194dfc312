"""Near-duplicate operators against comparison of all pairs."""

import re

import numpy as np
import xxhash

from ledgerlake.llm.embeddings import embedding_groups
from ledgerlake.llm.simhash import simhash_groups


def components(ids, linked):
    """Smallest id reachable from each row of a link matrix."""
    least = np.array(ids)
    while True:
        new = np.array([least[linked[k] | (np.arange(len(ids)) == k)].min() for k in range(len(ids))])
        if (new == least).all():
            return least.tolist()
        least = new


def plain_fingerprint(text):
    data = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())
    words = re.findall(rb"[^\x20\x09-\x0D]+", data)
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    words = [f"w{k}" for k in range(50)]
    base = [" ".join(rng.choice(words, 120)) for _ in range(6)]
    texts = [None, "", "  \n", "One", "one", "A b\x0bC", "é " * 3000]
    for text in base:
        for _ in range(5):
            part = text.split()
            part[rng.integers(len(part))] = "edit"
            texts += [text, " ".join(part)]
    ids = rng.permutation(len(texts)).tolist()
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, fp string")
    prints = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    expected = components(ids, np.bitwise_count(prints[:, None] ^ prints) <= 4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    assert found == {i: (f"{p:016x}", c) for i, p, c in zip(ids, prints.tolist(), expected)}
    assert len(set(expected)) < len(texts) - 5


def test_simhash_of_no_rows_and_null_keys(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a"), (None, "b c"), (4, "a"), (4, "a")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_groups(docs).collect())
    assert found == [(0, 0), (0, 4), (4, 4), (4, 4)]


def test_embedding_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 16))
    vectors = [(b + rng.normal(size=16) * s).tolist() for b in base for s in (0, 0, 0.02, 0.12, 0.25)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    labels = [k // 20 for k in range(len(vectors))] + [0] * len(odd)
    labels[1] = None
    vectors += odd
    rows = list(zip(range(len(vectors)), vectors, labels))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted(tuple(r) for r in embedding_groups(table).collect())
    n = len(vectors) - len(odd)
    unit = np.array(vectors[:n]) / np.linalg.norm(vectors[:n], axis=1, keepdims=True)
    same = np.array([[a == b and a is not None for b in labels[:n]] for a in labels[:n]])
    linked = np.zeros((len(vectors),) * 2, bool)
    linked[:n, :n] = (unit @ unit.T >= 0.98) & same & ~np.eye(n, dtype=bool)
    least = components(list(range(len(vectors))), linked)
    assert found == [(k, int(linked[k].sum()), c, c == k) for k, c in enumerate(least)]
    assert linked.any()
