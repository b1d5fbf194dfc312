"""Personal data in texts, and the words that give it away.

E-mail and IP addresses, payment cards and phone numbers are found by pattern
and checked (number ranges, digit counts, check digit). Then the corpus itself
tells which other words disclose them: for each word that stands near such a
value, the share of the texts holding the word in which it stands near that very
value. A word near one value in most of its texts, in several contexts that have
little in common, identifies its owner; such words are protected wherever they
occur. Equal texts count once, so copies neither add evidence nor take any away.
Everything is computed with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import GAP, ascii_lower, stored

# Patterns find leftmost matches and never give characters back, which keeps
# them linear on long texts. A match may not start inside a run that an earlier
# attempt has already refused.
LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for a pattern to be tried.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = (*PATTERNS, "term")
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Parts whose sizes are summed together when positions are computed.
STRIDE = 256
# Words looked at on either side of a value, found within so many characters.
NEAR_WORDS, NEAR_CHARS = 5, 80
# A word discloses a value if this share of its texts hold it near that value, in
# at least so many contexts of which no two share half of their words.
CERTAINTY, CONTEXTS = 0.8, 3
# Part of the certainty asked for where texts are counted by sketches.
SKETCHED = 0.75
MARKS = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a digit text is right."""
    size = F.char_length(digits)
    values = F.transform(F.sequence(F.lit(1), size), lambda k: F.when(
        (size - k) % 2 == 1, F.substring(digits, k, F.lit(1)).cast("int") * 2)
        .otherwise(F.substring(digits, k, F.lit(1)).cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}$")
    if kind == "card":
        return F.when(F.char_length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """``(start, end, hit)`` of each match of ``pattern``, in characters.

    The parts between matches give the positions. Running totals are taken over
    whole strides first, so a text with very many matches costs little more
    than one pass.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g))
    parts = F.transform(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: F.struct(
        p["gap"].alias("gap"), (p["gap"] + F.coalesce(F.char_length(p["hit"]), F.lit(0))).alias("size"),
        p["hit"].alias("hit")))
    total = lambda of: F.aggregate(of, F.lit(0), lambda a, v: a + v)

    def positioned(parts: Column) -> Column:
        sizes = F.transform(parts, lambda p: p["size"])
        strides = F.transform(F.sequence(F.lit(0), F.floor(F.size(parts) / STRIDE).cast("int")),
                              lambda s: total(F.slice(sizes, s * STRIDE + 1, F.lit(STRIDE))))
        return _let(F.struct(sizes.alias("sizes"), strides.alias("strides")), lambda t: F.transform(
            parts, lambda p, k: _let(
                total(F.slice(t["strides"], F.lit(1), F.floor(k / STRIDE).cast("int")))
                + total(F.slice(t["sizes"], F.floor(k / STRIDE).cast("int") * STRIDE + 1, k % STRIDE)),
                lambda before: F.struct((before + p["gap"]).alias("start"),
                                        (before + p["size"]).alias("end"), p["hit"].alias("hit")))))

    found = _let(parts, lambda p: positioned(p))
    return F.when(F.size(hits) > 0, F.filter(found, lambda m: m["hit"].isNotNull())).otherwise(
        F.array().cast("array<struct<start:int,end:int,hit:string>>"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: str) -> Column:
    """Checked matches of one pattern: ``(start, kind, end, hit)``."""
    number = F.lit(KINDS.index(kind))
    found = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["hit"]))
    spans = F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), number.alias("kind"), m["end"].alias("end"), m["hit"].alias("hit")))
    return F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(
        F.array().cast("array<struct<start:int,kind:int,end:int,hit:string>>"))


def _plain_words(text: Column) -> Column:
    """Lower-cased words of ``text`` without marks at their edges."""
    bare = F.transform(F.split(ascii_lower(text), GAP), lambda w: F.regexp_replace(w, MARKS, ""))
    return F.array_remove(bare, "")


def surroundings(docs: DataFrame) -> DataFrame:
    """``(copy, value, before, after)`` for each value of ``docs(text, spans)``:
    the words on either side, the nearest first. Equal texts have equal ``copy``."""
    return docs.select("text", F.explode("spans").alias("s")).select(
        F.xxhash64("text").alias("copy"), F.xxhash64("s.kind", F.lower("s.hit")).alias("value"),
        F.reverse(_plain_words(F.substring(
            F.col("text"), F.greatest(F.col("s.start") - NEAR_CHARS, F.lit(0)) + 1,
            F.least(F.col("s.start"), F.lit(NEAR_CHARS))))).alias("before"),
        _plain_words(F.substring(F.col("text"), F.col("s.end") + 1, F.lit(NEAR_CHARS))).alias("after"))


def terms_near_values(near: DataFrame) -> DataFrame:
    """``(value, term, texts)``: the words near each value of ``surroundings``
    that at least ``CONTEXTS`` different texts hold there."""
    sides = [F.slice(side, 1, NEAR_WORDS) for side in ("before", "after")]
    return (near.select("copy", "value", F.explode(F.array_distinct(F.concat(*sides))).alias("term")).distinct()
            .groupBy("value", "term").agg(F.count(F.lit(1)).alias("texts"))
            .where(F.col("texts") >= CONTEXTS))


def in_unlike_contexts(pairs: DataFrame, near: DataFrame) -> DataFrame:
    """The rows of ``pairs(value, term, ..)`` whose term stands near the value in
    ``CONTEXTS`` contexts of which no two share half of their words.

    Edited copies of a text keep most words around a value, so however many
    there are, they are one context. Contexts are chosen one after the other,
    each unlike those before it.
    """
    words = F.array_distinct(F.concat("before", "after"))
    sides = F.concat(*[F.slice(side, 1, NEAR_WORDS) for side in ("before", "after")])
    around = (near.select("value", words.alias("words"), F.explode(F.array_distinct(sides)).alias("term"))
              .join(pairs.select("value", "term"), ["value", "term"])
              .select("value", "term", F.array_remove("words", F.col("term")).alias("around"))
              .where(F.size("around") > 0).distinct())
    around = stored(around, "contexts")
    fullest = F.max_by("around", F.struct(F.size("around"), "around"))
    alike = lambda a, b: 2 * F.size(F.array_intersect(a, b)) >= F.least(F.size(a), F.size(b))
    chosen = around.groupBy("value", "term").agg(F.array(fullest).alias("chosen"))
    for _ in range(CONTEXTS - 1):
        unlike = around.join(chosen, ["value", "term"]).where(
            ~F.exists("chosen", lambda c: alike(c, F.col("around"))))
        chosen = unlike.groupBy("value", "term").agg(
            F.concat(F.first("chosen"), F.array(fullest)).alias("chosen"))
    return pairs.join(chosen.select("value", "term"), ["value", "term"])


def protected_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: what to protect in each text, in order.

    A span has ``start``, ``kind`` (an index into ``KINDS``) and ``end``, in
    characters, the end excluded, and the ``hit`` itself. Spans of different
    kinds may overlap. Null and empty texts have none; equal texts have equal
    spans; an empty table gives an empty result. A column of ``docs`` that is
    named ``spans`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    based = docs.withColumn("spans", F.array_sort(F.concat(*[_spans(value, kind) for kind in PATTERNS])))
    near = stored(surroundings(based.where(F.size("spans") > 0).select(value.alias("text"), "spans")),
                  "surroundings")
    pairs = stored(in_unlike_contexts(stored(terms_near_values(near), "near-terms"), near), "unlike-terms")
    if pairs.isEmpty():
        return based
    # Texts are known by their hash; equal texts hold the same terms.
    digest = F.sha2(value, 256)
    held = docs.select(digest.alias("_text"), F.explode(F.array_distinct(_plain_words(value))).alias("term"))
    # A sketch per term rules out the common words, which most texts hold.
    spread = (held.join(pairs.groupBy("term").agg(F.max("texts").alias("texts")), "term").groupBy("term")
              .agg(F.approx_count_distinct("_text").alias("all"), F.first("texts").alias("texts"))
              .where(F.col("texts") >= SKETCHED * CERTAINTY * F.col("all")))
    likely = stored(pairs.join(spread.select("term"), "term"), "likely-terms")
    if likely.isEmpty():
        return based
    # The texts with likely terms are few enough to be counted one by one.
    holding = stored(held.join(likely.select("term").distinct(), "term").distinct(), "texts-with-likely-terms")
    terms = (holding.groupBy("term").agg(F.count(F.lit(1)).alias("exact")).join(likely, "term")
             .where(F.col("texts") >= CERTAINTY * F.col("exact")).select("term").distinct())
    listed = stored(holding.join(terms, "term").groupBy("_text").agg(F.collect_set("term").alias("_terms")),
                    "texts-with-terms")
    words = F.transform(F.filter(matches(value, r"[\p{L}\p{N}](?:[^\x20\x09-\x0D]*[\p{L}\p{N}])?"),
                                 lambda m: F.array_contains("_terms", ascii_lower(m["hit"]))),
                        lambda m: F.struct(m["start"].alias("start"), F.lit(len(KINDS) - 1).alias("kind"),
                                           m["end"].alias("end"), m["hit"].alias("hit")))
    apart = F.filter(words, lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"])
                                                & (w["start"] < s["end"])))
    return (based.withColumn("_text", digest).join(listed, "_text", "left")
            .withColumn("spans", F.when(F.col("_terms").isNotNull(), F.array_sort(F.concat("spans", apart)))
                        .otherwise(F.col("spans"))).select(*based.columns))


def sanitised(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each protected span of ``text`` replaced by its kind, such
    as ``<email>``. Overlapping spans are replaced together, under the kind of
    the first; null texts stay null."""
    # Columns of any name survive, as only the text goes through the steps below.
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    spans = F.col("spans")
    # A span counts from the furthest end of the spans before it.
    merged = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
                         lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] >= a["at"], F.concat(a["out"], F.array(
            F.substring(F.col(text), a["at"] + 1, s["start"] - a["at"]),
            F.element_at(F.array(*[F.lit(f"<{k}>") for k in KINDS]), s["kind"] + 1))))
        .otherwise(a["out"]).alias("out")))
    replaced = _let(merged, lambda m: F.concat(F.array_join(m["out"], ""), F.substring(
        F.col(text), m["at"] + 1, F.char_length(text))))
    changed = protected_spans(docs.select(row, F.col(text)), text).withColumn(
        text, F.when(F.size(spans) > 0, replaced).otherwise(F.col(text)))
    return changed.select(*[F.col(text) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
