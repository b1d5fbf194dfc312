"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block of the page becomes a line, and each
start or end of a container, such as a division or a list, an empty one. Parts
that are never article text, such as menus, forms or comments, become one empty
line each. The lengths of lines are summed over a sliding window. Where the sum
surges, a stretch of text begins; where it dives to nothing, the stretch ends.
What lies between the first surge and the last dive is kept, short lines
included. A page that marks its article states these points itself.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines in the sliding window, and the text that makes a surge: so many
# characters, or half of the page's highest sum if that is less.
WINDOW_LINES, SURGE_CHARS = 2, 250

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|noframes|template|svg|noscript)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""", re.S | re.I)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol "
    "option p pre section summary table tbody tfoot thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Blocks that hold other blocks.
CONTAINERS = frozenset(
    "address article body center details div dl fieldset figure header html main ol section table "
    "ul".split())
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and the names in class, id and role that mark parts outside the article.
ASIDE_TAGS = frozenset("nav footer aside form button select dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus footer form gdpr header login "
    "masthead menu menubar modal nav navbar navigation newsletter notice notices notification "
    "pagination popup promo promotion promotions recommended related replies respond search share "
    "sharing sidebar signup skip social sponsor sponsored sponsors subscribe subscription toolbar "
    "widget widgets".split())
REMARKS = frozenset("comment comments disqus replies respond".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
NAME_PARTS = re.compile(r"[^a-z0-9]+")


def _marks(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element lies outside the article, and whether it holds remarks."""
    if tag in ("html", "body"):
        return False, False
    names = {part for found in NAMED.findall(attributes) if attributes
             for part in NAME_PARTS.split("".join(found).lower())}
    remarks = bool(names & REMARKS)
    if tag in ("article", "main"):
        return remarks, remarks
    outside = (tag in ASIDE_TAGS or (tag == "header" and not in_article)
               or (bool(names & ASIDE_NAMES) and tag not in ("h1", "h2", "p", "span", "a", "b", "i"))
               or bool(attributes and HIDDEN.search(attributes)))
    return outside, remarks


def lines(page: str) -> list[tuple[str, bool]]:
    """The page's blocks in order: their text, and whether an article element
    holds them. Bounds of containers and parts outside the article are empty
    lines; none follows a heading, which belongs to the text after it."""
    out: list[tuple[str, bool]] = []
    piece: list[str] = []
    # Open elements with their marks; counters spare looking through them.
    open_tags: list[tuple[str, bool, bool]] = []
    open_names: Counter[str] = Counter()
    asides: list[int] = []
    articles = remarked = 0
    headed = False
    at = 0

    def end_line(tag: str) -> None:
        nonlocal headed
        text = " ".join("".join(piece).split())
        piece.clear()
        if text:
            out.append((text, articles > 0))
            headed = tag in HEADINGS
        if tag in CONTAINERS and not headed:
            out.append(("", articles > 0))

    def close(depth: int) -> None:
        nonlocal articles, remarked
        while len(open_tags) > depth:
            tag, aside, remarks = open_tags.pop()
            open_names[tag] -= 1
            if aside:
                asides.pop()
            remarked -= remarks
            articles -= tag == "article"

    for found in MARKUP.finditer(page):
        if not asides and found.start() > at:
            piece.append(html.unescape(page[at:found.start()]))
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in ("br", "td", "th"):
            piece.append(" ")
        if tag in BLOCKS and not asides:
            end_line(tag)
        if found[2]:
            if open_names[tag]:
                close(next(k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag))
        elif tag not in EMPTY and not found[4].endswith("/"):
            if tag in ("article", "main") and asides and not remarked:
                # An article inside, or after an unclosed part, is content again.
                close(asides[0])
            aside, remarks = _marks(tag, found[4], articles > 0)
            if tag == "p" and open_tags and open_tags[-1][0] == "p":
                close(len(open_tags) - 1)
            if aside and not asides:
                end_line(tag)
                out.append(("", articles > 0))
            if aside:
                asides.append(len(open_tags))
            open_tags.append((tag, aside, remarks))
            open_names[tag] += 1
            remarked += remarks
            articles += tag == "article"
    if not asides:
        piece.append(html.unescape(page[at:]))
    end_line("")
    return out


def between_surge_and_dive(sizes: list[int]) -> tuple[int, int]:
    """``(start, end)`` of the lines from the first stretch of text that surges
    to the end of the last one."""
    sums = [sum(sizes[k:k + WINDOW_LINES]) for k in range(len(sizes))]
    surge = min(SURGE_CHARS, max(sums, default=0) / 2)
    first, last, start = len(sums), 0, None
    peak = 0
    for k, total in enumerate([*sums, 0]):
        if total:
            start = k if start is None else start
            peak = max(peak, total)
        elif start is not None:
            if peak >= surge:
                first, last = min(first, start), k
            start, peak = None, 0
    return first, last


def main_text(page: str | None) -> str:
    """The article text of ``page``: its blocks, two line breaks apart."""
    found = lines(page or "")
    marked = [text for text, inside in found if text and inside]
    if not marked:
        start, end = between_surge_and_dive([len(text) for text, _ in found])
        marked = [text for text, _ in found[start:end] if text]
    return "\n\n".join(marked)


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"),
                      page: str = "html") -> DataFrame:
    """The columns ``keep`` of every page with its main ``text`` and ``n_chars``,
    the text's length in characters.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by two line breaks. A null page
    and one without article text give the empty text. Rows are independent of
    each other, so repeated pages keep a row each and an empty table gives an
    empty result.
    """
    def run(batches):
        for batch in batches:
            texts = [main_text(p) for p in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             names=[*batch.schema.names[:-1], "text"])

    rows = pages.select(*[F.col(c) for c in keep], F.col(page).alias("_page"))
    schema = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes[:-1]) + ", text string"
    return rows.mapInArrow(run, schema).withColumn("n_chars", F.char_length("text").cast("long"))
