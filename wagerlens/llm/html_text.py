"""Main text of web pages by the distribution of text over their lines.

Markup is stripped first: every block element with text gives one line.  Adverts,
notices and forms leave no line, as they also stand between the paragraphs of an
article.  A line inside a menu, footer, sidebar or comment section is left blank, and
so are runs of lines made of links alone.

Text lengths are then summed over a sliding window of lines.  A stretch of text runs
from a surge, where the sum leaves zero, to the dive where it falls back.  If article
or main elements hold a fair part of the text, compared with the longest stretch
outside them, their text is the main text.  Otherwise it is made of the stretches that
hold a fair part of the longest one, with all that lie beside it in the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.shipping import ship_by_value

ship_by_value(__name__)

WINDOW = 3
FAIR_PART = 0.2
#: Comments, declarations and tags.  A quote opens a value only after an equals sign, as in browsers.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)|"""
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+)(?:>|\Z)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Elements whose content is no text of the page.
RAW = frozenset("script style title noscript template svg math iframe object textarea canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
DROPPED = frozenset("nav footer aside form menu dialog button select head".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar".split())
#: Words of a class or id that mark what is no part of the article.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal "
    "overlay sidebar widget menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments disqus respond share "
    "sharing social related recommended newsletter subscribe subscription signup login pagination pager toolbar".split()
)
#: Words that may stand beside them: ``ad-slot-2`` is an advert, ``related-work`` and ``content-with-sidebar`` are not.
LABEL_PARTS = frozenset(
    "area article articles bar block bottom box button buttons container entry form global icons inner item items link links list main "
    "outer page post posts primary secondary section site slot top unit wrap wrapper".split()
)
#: One of these marks reader comments whatever stands beside it, but for words that only say whether a page takes any.
COMMENT_WORDS = frozenset("comment comments commentlist disqus respond".split())
COMMENT_STATES = frozenset("allowed closed disabled enabled has no off on open with without".split())
#: Tags, roles and words of the page's frame.  What else is dropped may stand in the middle of an article.
FRAME = frozenset(
    "breadcrumb breadcrumbs comment commentlist comments complementary contentinfo disqus footer header masthead menu menubar nav navbar navigation "
    "pager pagination respond sidebar".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(("html", "body", "main"))


def _label_mark(label: str, in_main: bool, container: bool) -> str:
    """The word for which a class or id marks what is no part of the article, or an empty string."""
    words = {w for w in re.split(r"[^a-z]+", label) if w}
    if not in_main and "header" in words and words <= {"header", "site", "global", "main", "top", "wrap", "wrapper", "container", "inner"}:
        return "header"
    if container and words & COMMENT_WORDS and not words & COMMENT_STATES:
        return "comments"
    found = words & DROPPED_WORDS
    return min(found, key=FRAME.__contains__) if found and words - found <= LABEL_PARTS else ""


def _mark(tag: str, attributes: str, in_main: bool) -> str:
    """The tag, role or word for which an element is dropped; empty if it is kept."""
    if tag in CONTAINERS:
        return ""
    if tag in DROPPED or tag == "header" and not in_main:
        return tag
    labelled = tag not in INLINE and tag not in HEADINGS  # ids of headings repeat their text
    for name, *values in ATTRIBUTE.findall(attributes) if attributes.strip(" /") else ():
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
            return "hidden"
        if name == "role" and value in DROPPED_ROLES:
            return value
        if name in ("class", "id") and labelled:
            for label in value.split():
                if mark := _label_mark(label, in_main or tag == "article", tag != "p"):
                    return mark
    return ""


def lines_of(page: str) -> tuple[list[tuple[str, bool, bool, int]], list[int]]:
    """Lines of the stripped page, and for each block element the one around it.

    A line has its text (blank in the page's frame), whether it is in an article or main
    element, whether it is all links, and the number of its block element.
    """
    lines: list[tuple[str, bool, bool, int]] = []
    open_tags: list[tuple[str, str, bool, int]] = []
    around = [0]
    pieces: list[str] = []
    plain = links = at = 0
    framed = False

    def text(piece: str) -> None:
        nonlocal plain, links, framed
        piece = html.unescape(piece)
        dropped = open_tags and open_tags[-1][1]
        if dropped:
            framed = framed or dropped in FRAME and bool(piece.strip())
        else:
            pieces.append(piece)
            if piece.strip():
                linked = any(tag == "a" for tag, *_ in reversed(open_tags))
                plain, links = plain + (not linked), links + linked

    def end_line() -> None:
        nonlocal plain, links, framed
        line = " ".join("".join(pieces).split())
        if line or framed:
            lines.append((line, bool(open_tags) and open_tags[-1][2], bool(links and not plain), open_tags[-1][3] if open_tags else 0))
        pieces.clear()
        plain = links = 0
        framed = False

    while at < len(page):
        mark = MARKUP.search(page, at)
        if mark is None:
            text(page[at:])
            break
        if mark.start() > at:
            text(page[at : mark.start()])
        at = mark.end()
        closing, tag, attributes = mark[1], (mark[2] or "").lower(), mark[3]
        if not tag:
            continue
        if tag == "br":
            text(" ")
            continue
        if tag not in INLINE:
            end_line()
        if closing:
            if any(name == tag for name, *_ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
            continue
        if tag in RAW and not (tag in ("svg", "math") and attributes.endswith("/")):
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
            continue
        if tag in VOID or attributes.endswith("/") and tag in INLINE:
            continue
        if tag not in INLINE:  # an open paragraph ends with the next block
            inner = len(open_tags)
            while inner and open_tags[inner - 1][0] in INLINE:
                inner -= 1
            if inner and (open_tags[inner - 1][0] == "p" or open_tags[inner - 1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
                del open_tags[inner - 1 :]
        dropped, in_main, block = open_tags[-1][1:] if open_tags else ("", False, 0)
        dropped = dropped or _mark(tag, attributes, in_main)
        if tag not in INLINE:
            around.append(block)
            block = len(around) - 1
        open_tags.append((tag, dropped, not dropped and (in_main or tag in ("article", "main")), block))
    end_line()
    return lines, around


def _stretches(lengths: list[int]) -> list[list[int]]:
    """Lines with text between each surge and dive of the text lengths summed over ``WINDOW`` lines."""
    found: list[list[int]] = []
    before = total = 0
    for i, length in enumerate(lengths):
        total += length - (lengths[i - WINDOW] if i >= WINDOW else 0)
        if total and not before:
            found.append([])
        if length:
            found[-1].append(i)
        before = total
    return found


def _texts_among_links(lines: list[tuple[str, bool, bool, int]], around: list[int]) -> list[str]:
    """The lines' texts, with lines of links blank unless a few of them stand beside text in the same element."""
    texts = ["" if linked else line for line, _, linked, _ in lines]
    for linked, group in groupby(range(len(lines)), key=lambda i: lines[i][2]):
        run = list(group)
        if linked and len(run) < WINDOW:
            beside = {around[lines[i][3]] for i in (run[0] - 1, run[-1] + 1) if 0 <= i < len(lines) and lines[i][0]}
            for i in run:
                texts[i] = lines[i][0] if around[lines[i][3]] in beside else ""
    return texts


def main_text(page: str | None) -> str:
    """The article of a page: blocks in page order, one line each."""
    lines, around = lines_of(page or "")
    inside = [line for line in lines if line[1]]
    lines = [line for line in lines if not line[1]]
    texts = _texts_among_links(lines, around)
    lengths = [len(text) for text in texts]
    stretches = _stretches(lengths)
    weights = [sum(lengths[i] for i in stretch) for stretch in stretches]
    longest = max(weights, default=0)
    if any(line for line, *_ in inside) and sum(len(line) for line, _, linked, _ in inside if not linked) >= FAIR_PART * longest:
        return "\n".join(line for line, *_ in inside if line)
    if not stretches:
        return ""

    def shared(a: int, b: int) -> int:
        """The innermost element around both; an element has a larger number than those around it."""
        while a != b:
            a, b = (around[a], b) if a > b else (a, around[b])
        return a

    beside = around[reduce(shared, (around[lines[i][3]] for i in stretches[weights.index(longest)]))]
    return "\n".join(
        texts[i]
        for stretch, weight in zip(stretches, weights)
        if weight >= FAIR_PART * longest or any(shared(lines[i][3], beside) == beside for i in stretch)
        for i in stretch
    )


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(page) for page in batch["html"]]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; a null page has an empty text."""
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(
        _extract, "page_id bigint, url string, text string, n_chars bigint"
    )
