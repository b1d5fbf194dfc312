"""Repeated strings of a collection, from merged Burrows-Wheeler transforms.

The strings are dealt to shards. Each shard's suffixes are sorted once and kept
as the symbols before them, the shard's transform. The transforms are then
merged without comparing suffixes again: an interleave says from which shard
the next suffix comes; taking the suffixes by the symbols before them gives the
interleave for suffixes that are longer by those symbols. A round adds two
bytes. A string has few prefixes of ``length`` bytes, and a round merges only the
suffixes that lead to them. Those that still share a block after ``length`` bytes
have that prefix in common, so the blocks are the repeated intervals.
"""

from __future__ import annotations

import numpy as np

SHARD_BYTES = 1 << 18
STEP = 2


def _shard(strings: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix order of a shard to ``depth`` bytes, the two bytes before each
    suffix, and where strings begin. Each string ends in two marks."""
    text = np.frombuffer(b"".join(s + b"\0\0" for s in strings), np.uint8)
    ends = np.cumsum([len(s) + STEP for s in strings])
    starts = ends - np.diff(ends, prepend=0)
    # End marks come before all bytes and differ from each other.
    marks = np.concatenate([ends - 1, ends - 2])
    symbols = text.astype(np.int64) + len(marks)
    symbols[marks] = np.arange(len(marks))
    rank, width = symbols, 1
    while width < depth:
        later = np.zeros(len(text), np.int64)
        later[:-width] = rank[width:] + 1
        rank = rank * (later.max() + 1) + later
        width *= 2
        # Two symbols fit in a number twice before ranks have to be made dense.
        if width != 2:
            rank = np.unique(rank, return_inverse=True)[1]
    order = np.argsort(rank, kind="stable")
    before = np.zeros(len(text), np.uint16)
    before[STEP:] = text[:-2].astype(np.uint16) << 8 | text[1:-1]
    return order, before[order], starts


def repeated_prefixes(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(string, offset, block)`` of each suffix that shares its first
    ``length`` bytes, an even number, with another; sharing ones share a block."""
    shards: list[list[int]] = [[]]
    size = 0
    for k, s in enumerate(strings):
        if size > SHARD_BYTES:
            shards.append([])
            size = 0
        shards[-1].append(k)
        size += len(s)
    owner, place, before, first = [], [], [], []
    for members in shards:
        order, symbols, starts = _shard([strings[k] for k in members], length)
        string = np.searchsorted(starts, order, "right") - 1
        owner.append(np.array(members)[string])
        place.append(order - starts[string])
        before.append(symbols)
    source = np.repeat(np.arange(len(owner), dtype=np.uint16), [len(x) for x in owner])
    owner, place, before = map(np.concatenate, (owner, place, before))
    place = place.astype(np.uint32)
    prefixes = np.maximum([len(s) - length + 1 for s in strings], 0).astype(np.uint32)[owner]

    def merged(depth: int) -> np.ndarray:
        """The next suffix of each shard, in the order of the interleave. Only those take
        part whose first ``depth`` bytes end a prefix of full length; smaller places wrap."""
        taken = np.empty(len(interleave), np.int64)
        taken[np.argsort(interleave, kind="stable")] = np.flatnonzero(place - np.uint32(length - depth) < prefixes)
        return taken

    interleave = source[place - np.uint32(length) < prefixes]
    block = np.zeros(len(interleave), np.int64)
    for depth in range(0, length, STEP):
        symbols = before[merged(depth)]
        order = np.argsort(symbols, kind="stable")
        symbols, block, interleave = symbols[order], block[order], interleave[order]
        new = (symbols[1:] != symbols[:-1]) | (block[1:] != block[:-1])
        block[1:] = np.cumsum(new)
        block[:1] = 0
    taken = merged(length)
    repeated = np.bincount(block)[block] > 1
    return owner[taken][repeated], place[taken][repeated].astype(np.int64), block[repeated]
