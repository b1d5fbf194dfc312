"""License notices against a word-by-word search, and with edits."""

import random
import re

import pytest

from ledgerlake.llm.licenses import LICENSE_NOTICES, Notice, license_notices, license_summary, notices_in

NOTICES = [Notice(*n) for n in LICENSE_NOTICES]
NAMED = ["mit license", "apache license", "general public license"]


def test_exact_notices_equal_a_word_search():
    draw = random.Random(2)
    parts = "mit license apache general public licence xmit licenses é a it li cense MIT".split()
    for _ in range(3000):
        text = "".join(draw.choice(parts) + draw.choice([" ", "-", "", ".\n"]) for _ in range(draw.randint(0, 30)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        n, found = notices_in(text.encode(), NOTICES)
        assert n == len(words)
        assert sorted((phrase, first) for phrase, _, first, _, edits in found if not edits and phrase in NAMED) == \
            sorted((p, i) for p in NAMED for i in range(n) if words[i:i + len(p.split())] == p.split())


@pytest.mark.parametrize("text, label, edits", [
    ("Released under the MIT Licence.", "mit", 1), ("the Apache\n  Lcense 2.0", "apache", 1),
    ("GNU Genral Pubic License", "gpl", 2), ("Redistributions and use in sources and binary form", "bsd", 3)])
def test_finds_altered_notices(text, label, edits):
    assert [(x[1], x[4]) for x in notices_in(text.encode(), NOTICES)[1]] == [(label, edits)]


@pytest.mark.parametrize("text", ["submit license", "bit license", "a driving license", "mit", ""])
def test_leaves_other_texts_alone(text):
    assert notices_in(text.encode(), NOTICES)[1] == []


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "x " * 300_000 + "MIT license", 0),
                                  (2, "Mozilla Public License; mit-license, MIT LICENSE", 0)],
                                 "doc_id long, text string, notices int")
    rows = sorted((tuple(r) for r in license_summary(docs).collect()), key=str)
    assert rows == [(1, 0, 0, None, None, "", "", 0.0)] * 2 + [
        (2, 7, 2, 3, 5, "mit", "mit,mpl", 1.0), (None, 300_002, 1, 300_000, 300_000, "mit", "mit", 1.0)]
    assert license_notices(docs.limit(0)).count() == 0
