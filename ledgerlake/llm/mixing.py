"""Bit-level logistic context mixing over the spelling of words.

Each bit of a word's UTF-8 bytes and of the space that ends it is predicted
from several hashed contexts: the bits of the byte so far together with the
last 1, 2, 3, 4 or 6 bytes of the word, or all of them. A context holds how often a 0 and a 1
followed it. The predictions are combined in the logistic domain with weights
chosen by a gate, the longest context seen before and how well it is known, and
a final table maps the mixed probability to the frequency observed for it.
Weights and table are learned online. A word that is predicted while learning
is first taken out of the counts once, as if it had not been seen yet.
"""

from __future__ import annotations

import numpy as np

ORDERS = (1, 2, 3, 4, 6, None)
# Counters of each order, as powers of two; contexts share them by hash.
SLOT_BITS = (16, 18, 20, 20, 20, 21)
STARTS = np.cumsum([0] + [2 << b for b in SLOT_BITS])
# Bytes predicted at once: while counting and scoring, and for one learning step.
CHUNK_BYTES, STEP_BYTES = 1 << 20, 1 << 15
# Levels of how often the longest known context was seen, and steps of the final table.
LEVELS, STEPS = 6, 81
KNOWN_SINCE = (3, 16, 128, 1024, 8192)
GATES = (len(ORDERS) + 1) * LEVELS
STEPS_PER_LOGIT = 4
# Size of a learning step, divided by the root of the squared slopes so far.
RATE = 0.1
_MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


class Spelling:
    """The bytes of some words, each ended by a space, with their contexts."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.byte = np.frombuffer(b"".join(w + b" " for w in words), np.uint8)
        starts = np.cumsum(self.sizes) - self.sizes
        place = np.arange(len(self.byte)) - np.repeat(starts, self.sizes)
        self.weight = np.repeat(np.asarray(counts, float), self.sizes)
        past = np.zeros(len(self.byte), np.uint64)
        self.contexts = []
        for back in range(1, max(filter(None, ORDERS)) + 1):
            shifted = np.zeros(len(self.byte), np.uint64)
            shifted[back:] = self.byte[:-back]
            past |= np.where(place >= back, shifted, 0).astype(np.uint64) << np.uint64(8 * back - 8)
            if back in ORDERS:
                self.contexts.append(past * _MULTIPLIERS[0])
        # A running sum of bytes times powers of a multiplier identifies the whole past.
        powers = np.full(int(self.sizes.max(initial=0)) + 1, _MULTIPLIERS[1])
        powers = np.multiply.accumulate(powers)
        terms = (self.byte.astype(np.uint64) + np.uint64(1)) * powers[place]
        before = np.cumsum(terms, dtype=np.uint64) - terms
        self.contexts.append((before - np.repeat(before[starts], self.sizes)) * _MULTIPLIERS[0])

    def bits(self):
        """For each of the 8 bits, its value and its counter in each order."""
        for k in range(8):
            node = ((1 << k) | (self.byte.astype(np.uint64) >> np.uint64(8 - k))) * _MULTIPLIERS[1]
            slots = [((c ^ node) * _MULTIPLIERS[2] >> np.uint64(64 - b)).astype(np.int64) * 2 + at
                     for c, b, at in zip(self.contexts, SLOT_BITS, STARTS.tolist())]
            yield (self.byte >> (7 - k)) & 1, slots


def chunks(words: list[bytes], counts: np.ndarray, size: int):
    """Words and counts in runs of about ``size`` bytes."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    cuts = np.unique(np.searchsorted(ends, np.arange(size, ends[-1] + size, size) if len(ends) else []))
    at = 0
    for cut in [*cuts.tolist(), len(words)]:
        cut = min(cut + 1, len(words))
        if cut > at:
            yield slice(at, cut), Spelling(words[at:cut], counts[at:cut])
            at = cut


def count_bits(tables: np.ndarray, spelling: Spelling) -> None:
    """Add the words' bits to ``tables``: zeros at a counter, ones after it."""
    for bit, slots in spelling.bits():
        for slot in slots:
            np.add.at(tables, slot + bit, spelling.weight)


def readings(tables: np.ndarray, left_out: bool) -> tuple[np.ndarray, np.ndarray]:
    """What every counter predicts and the gate it chooses, 0 if it is empty.

    With ``left_out`` there are two readings of each counter, after a 0 and after a 1 was
    taken out of it once.
    """
    kinds = 2 if left_out else 1
    size = len(tables) // 2 * kinds
    logits, gates = np.empty(size, np.float32), np.empty(size, np.uint8)
    for order, (start, end) in enumerate(zip(STARTS.tolist(), STARTS[1:].tolist())):
        for at in range(start, end, CHUNK_BYTES):
            to = min(at + CHUNK_BYTES, end)
            for bit in range(kinds):
                zero, one = tables[at:to:2], tables[at + 1:to:2]
                if left_out:
                    zero, one = np.maximum(zero - np.float32(1 - bit), 0), np.maximum(one - np.float32(bit), 0)
                level = np.searchsorted((1, *KNOWN_SINCE), zero + one, "right")
                part = slice(at // 2 * kinds + bit, to // 2 * kinds, kinds)
                logits[part] = np.log((one + 0.4) / (zero + 0.4))
                gates[part] = np.where(level > 0, (order + 1) * LEVELS + level - 1, 0)
    return logits, gates


class Mixer:
    """Gated weights and the final table, with what they have learned.

    ``readings`` are those of the counters, with the word left out for learning.
    """

    def __init__(self, readings: tuple[np.ndarray, np.ndarray], weights: np.ndarray | None = None,
                 refined: np.ndarray | None = None):
        self.readings = readings
        if weights is None:
            # Trust the longest known context first.
            weights = np.repeat(np.eye(len(ORDERS) + 1, len(ORDERS), -1), LEVELS, axis=0)
        self.weights = weights
        self.refined = refined
        self.mass = np.full(GATES, 1e-9)
        self.slopes = np.full(self.weights.shape, 1e-4)
        self.seen = np.zeros((2, GATES * STEPS))

    def _inputs(self, places: list[np.ndarray]):
        logits, gates = self.readings
        inputs, gate = np.empty((len(ORDERS), len(places[0])), np.float32), np.zeros(len(places[0]), np.uint8)
        for order, at in enumerate(places):
            inputs[order] = logits.take(at)
            # Longer contexts have higher gates.
            np.maximum(gate, gates.take(at), out=gate)
        return inputs, gate.astype(np.int64)

    def _mix(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        logit = np.einsum("ki,ik->i", inputs, self.weights[gate])
        return 1 / (1 + np.exp(-np.clip(logit, -16, 16)))

    @staticmethod
    def _step(p: np.ndarray, gate: np.ndarray) -> np.ndarray:
        level = np.clip(np.rint(np.log(p / (1 - p)) * STEPS_PER_LOGIT) + STEPS // 2, 0, STEPS - 1)
        return gate * STEPS + level.astype(np.int64)

    def learn(self, spelling: Spelling) -> None:
        """Predict each bit, then move the weights of its gate towards it."""
        weight = spelling.weight
        for bit, slots in spelling.bits():
            inputs, gate = self._inputs([slot + bit for slot in slots])
            p = self._mix(inputs, gate)
            step = self._step(p, gate)
            self.seen += [np.bincount(step, weight, GATES * STEPS),
                          np.bincount(step, weight * bit, GATES * STEPS)]
            mass = np.bincount(gate, weight, GATES)
            self.mass += mass
            error = weight * (bit - p)
            for order, x in enumerate(inputs):
                slope = np.bincount(gate, error * x, GATES) / np.maximum(mass, 1)
                self.slopes[:, order] += slope * slope
                self.weights[:, order] += RATE * slope / np.sqrt(self.slopes[:, order])

    def log10_probability(self, spelling: Spelling) -> np.ndarray:
        """Log10 probability of each word with its ending space."""
        total = np.zeros(len(spelling.byte))
        for bit, slots in spelling.bits():
            inputs, gate = self._inputs([slot >> 1 for slot in slots])
            p = self._mix(inputs, gate)
            if self.refined is not None:
                p = (p + self.refined[self._step(p, gate)]) / 2
            total += np.log10(np.where(bit == 1, p, 1 - p))
        return np.add.reduceat(total, np.cumsum(spelling.sizes) - spelling.sizes) if len(total) else total


def refined_table(seen: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Observed frequency of a 1 per step of the mixed probability, drawn to the
    step's own probability where little was seen."""
    own = 1 / (1 + np.exp(-(np.tile(np.arange(STEPS), GATES) - STEPS // 2) / STEPS_PER_LOGIT))
    return np.clip((ones + 32 * own) / (seen + 32), 1e-7, 1 - 1e-7)
