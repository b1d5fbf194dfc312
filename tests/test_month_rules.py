"""Month-text rules against a plain Python statement of the same rules."""

import random
import unicodedata

from ledgerlake.functions import calendar_month, fact_month, is_canonical_month
from ledgerlake.functions.dates import SPANISH_MONTHS


def _fold(text):
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()


def _calendar(text):
    if text is None:
        return 1
    folded = _fold(text)
    for number, name in enumerate(SPANISH_MONTHS, start=1):
        if folded == name.casefold():
            return number
    return 1


def _fact(text):
    if text is not None and _calendar(text) == 1 and _fold(text) != "enero":
        if text and all("0" <= c <= "9" for c in text):
            return int(text)
    return _calendar(text)


def _variants(rnd):
    accents = {"a": "á", "e": "é", "i": "í", "o": "ó", "u": "ú", "n": "ñ"}
    out = [None, "", "13", "03", "0", "12", " 3", "Setiembre", "Mzo", "Marzo ", " Marzo"]
    for _ in range(400):
        name = rnd.choice(SPANISH_MONTHS)
        chars = []
        for c in name:
            c = c.upper() if rnd.random() < 0.3 else c.lower()
            if c.lower() in accents and rnd.random() < 0.15:
                c = accents[c.lower()]
            chars.append(c)
        out.append("".join(chars))
    out += [str(rnd.randint(0, 99)).zfill(rnd.randint(1, 3)) for _ in range(50)]
    return out


def test_month_rules_match_plain_statement(spark):
    texts = _variants(random.Random(3))
    df = spark.createDataFrame([(t,) for t in texts], "mes string")
    got = df.select("mes", calendar_month("mes").alias("c"), fact_month("mes").alias("f"),
                    is_canonical_month("mes").alias("k")).collect()
    for row in got:
        assert row.c == _calendar(row.mes), row
        assert row.f == _fact(row.mes), row
        assert row.k == (row.mes in SPANISH_MONTHS), row


def test_digit_months_are_read_whole(spark):
    rows = [("3\n",), ("99999999999",), ("2147483648",), ("07",)]
    got = [r.m for r in spark.createDataFrame(rows, "t string").select(fact_month("t").alias("m")).collect()]
    # A line break is not a digit; a number too large for any month misses every calendar.
    assert got == [1, 2**31 - 1, 2**31 - 1, 7]
