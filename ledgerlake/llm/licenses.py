"""License notices in documents, also when slightly altered.

Notices are short phrases. One with at most k edits still holds one of k + 1 pieces
of the phrase unchanged, so exact searches for the pieces locate every place where
it may stand. Around each, a bounded-error match verifies the edits and gives the
span.

A text is searched as its words joined by single blanks, so line breaks and
punctuation inside a notice don't matter.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes that make up words: digits, letters and everything beyond ASCII.
_WORD = [c for c in range(256) if 48 <= c < 58 or 97 <= c < 123 or c > 127]
_TO_WORDS = bytes(c + 32 if 65 <= c < 91 else c if c in _WORD else 32 for c in range(256))
# Words up to this length must stand unchanged: one edit makes another word of them.
FIRM = 4
# Letters of a phrase per edit allowed.
LETTERS_PER_EDIT = 10

# Phrases and the license they announce.
LICENSE_NOTICES = [
    ("mit license", "mit"), ("permission is hereby granted free of charge to any person", "mit"),
    ("apache license", "apache"), ("apache software foundation", "apache"),
    ("general public license", "gpl"), ("lesser general public license", "lgpl"),
    ("affero general public license", "agpl"), ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"), ("creative commons", "cc"),
    ("licensed under cc by", "cc"), ("licensed under cc0", "cc"), ("bsd license", "bsd"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("released into the public domain", "public-domain"), ("all rights reserved", "reserved"),
]
RESULT = ("n_words long, notices array<struct<phrase: string, label: string, first: long, last: long, "
          "edits: long>>")
_NOTICE = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("first", pa.int64()),
                     ("last", pa.int64()), ("edits", pa.int64())])


def normal_words(text: bytes) -> list[bytes]:
    """The words of UTF-8 ``text``, A-Z in lower case."""
    return text.translate(_TO_WORDS).split()


@dataclass
class Notice:
    """A phrase with its label, its pieces and the pattern that verifies it."""

    phrase: str
    label: str
    edits: int = field(init=False)

    def __post_init__(self) -> None:
        self.phrase = b" ".join(normal_words(self.phrase.encode())).decode()
        size = len(self.phrase)
        self.edits = size // LETTERS_PER_EDIT
        cuts = [size * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.pieces = [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.firm = {w for w in self.phrase.split() if len(w) <= FIRM}
        self.pattern = regex.compile(
            rf"(?b)(?<!\S)(?:{regex.escape(self.phrase, literal_spaces=True)}){{e<={self.edits}}}(?!\S)")

    def windows(self, text: str) -> list[tuple[int, int]]:
        """Stretches of ``text`` in which the phrase may stand, as one of its pieces
        does; each includes the character after the last possible end."""
        starts = set()
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                starts.add(at - offset)
                at = text.find(piece, at + 1)
        return [(max(0, s - self.edits), s + len(self.phrase) + 2 * self.edits + 1) for s in sorted(starts)]

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, end, edits)`` of each place where the phrase stands, by start;
        of overlapping ones the closest."""
        found = []
        for start, end in self.windows(text):
            match = self.pattern.search(text, start, min(end, len(text)))
            if match and self.firm <= set(match.group().split()):
                found.append((sum(match.fuzzy_counts), *match.span()))
        kept, taken = [], set()
        for edits, start, end in sorted(set(found)):
            if not taken.intersection((start, end - 1)):
                taken.update(range(start, end))
                kept.append((start, end, edits))
        return sorted(kept)


def notices_in(text: bytes, notices: list[Notice]) -> tuple[int, list[tuple]]:
    """Number of words, and ``(phrase, label, first word, last word, edits)`` of each
    notice found, by place."""
    words = normal_words(text)
    joined = b" ".join(words).decode("utf-8", "replace")
    found = []
    for notice in notices:
        at = word = 0
        for start, end, edits in notice.search(joined):
            word += joined.count(" ", at, start)
            at = start
            found.append((notice.phrase, notice.label, word, word + joined.count(" ", start, end), edits))
    return len(words), sorted(found, key=lambda x: x[2:])


def license_notices(docs: DataFrame, notices: Iterable[tuple[str, str]] = LICENSE_NOTICES,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, notices)`` for every row of ``docs``.

    ``notices`` (phrase, label) may differ in one edit per ten characters; words of
    up to four letters must stand unchanged. Each place found has its phrase, label,
    first and last word (from 0) and edits. Null and empty texts have no words and no
    notices; repeated and null keys keep a row each; other columns are ignored; an
    empty table gives an empty result.
    """
    wanted = list(notices)

    def run(batches):
        compiled = [Notice(*n) for n in wanted]
        for batch in batches:
            found = [notices_in(t.as_buffer().to_pybytes(), compiled) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([n for n, _ in found], pa.int64()),
                pa.array([places for _, places in found], pa.list_(_NOTICE))],
                names=["key", "n_words", "notices"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInArrow(run, f"key {kind}, {RESULT}").withColumnRenamed("key", key))


def license_summary(docs: DataFrame, named: Iterable[str] = ("mit license", "apache license",
                                                             "general public license")) -> DataFrame:
    """Per document: places where a ``named`` phrase stands word for word, their first
    and last start, their labels, the labels of all notices, and as ``score`` how
    closely the best notice is met (0 without one)."""
    exact = F.filter("notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(list(named)))
    found = license_notices(docs).withColumn("exact", exact)
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda n: n["label"]))), ",")
    starts = F.transform("exact", lambda n: n["first"])
    closeness = F.transform("notices", lambda n: 1 - n["edits"] / F.char_length(n["phrase"]))
    return found.select("doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels("exact").alias("base_labels"), labels("notices").alias("labels"),
                        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"))
