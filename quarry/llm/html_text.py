"""Main text of web pages by text-to-tag ratios.

A streaming parser turns a page into lines, one per block of text, and counts the tags met
since the line before. Lines inside menus, headers, forms and the like are set aside by their
element or class. A class such as ``no-sidebar`` or ``comments-open`` can also stand on what holds the whole
article, so where nothing else does, elements marked by class are let in again. The ratio of text to tags per line is smoothed with a Gaussian and cut at a
threshold between the page's low and high ratios. If article elements hold text above it, all of
their lines are returned. Otherwise the article is the smallest part of the page around that text
and all headings and paragraphs, as titles and short last sections often lie beside the long text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold article text.
ASIDE = frozenset("head title nav footer aside form script style noscript template iframe svg button select textarea dialog menu object".split())
#: Words in class, id or role that mark menus, notices, adverts and reader comments.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe"
    r"|comments?|replies|disqus|sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|share|sharing|social|related)(?:$|[\s_-])"
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that hold running text or its titles, however short; menus seldom use them.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote".split())
_PARTS = frozenset("article main section div td body".split())
_SIGMA = 1.0


class _Lines(HTMLParser):
    """Collects (text, tags before it, the parts of the page it lies in, whether it is prose, the marks around it)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...], bool, tuple[int, ...]]] = []
        self.parts: list[str] = [""]  # tag of each numbered part; 0 is the page
        self.open: list[tuple[str, bool, int, int]] = []  # tag, set aside, part number or 0, mark number or 0
        self.marks = 0
        self.aside = 0
        self.text: list[str] = []
        self.tags = 0

    def flush(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text = []
        if line:
            block = next((t for t, *_ in reversed(self.open) if t in BLOCKS), "")
            parts, marks = (tuple(o[i] for o in self.open if o[i]) for i in (2, 3))
            self.lines.append((line, self.tags, parts, block in PROSE, marks))
            self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.flush()
            if tag == "p" or tag == "li":
                self.close_open(tag, {"ul", "ol", *_PARTS})
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        aside = tag in ASIDE or tag == "header" and not any(t in ("article", "main") for t, *_ in self.open)
        marked = False
        if not aside and tag not in ("html", "body", "article", "main"):
            marked = any(v and k in ("class", "id", "role") and MARKS.search(v.lower()) for k, v in attrs)
        elif tag == "article" and attrs:
            aside = any(v and k in ("class", "id") and re.search(r"\b(comment|reply|teaser|related)", v.lower()) for k, v in attrs)
        number = 0
        if tag in _PARTS:
            number = len(self.parts)
            self.parts.append(tag)
        self.marks += marked
        self.open.append((tag, bool(aside), number, self.marks if marked else 0))
        self.aside += bool(aside)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def close_open(self, tag: str, until: set[str]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.aside -= sum(o[1] for o in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in until:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.flush()
        self.close_open(tag, {"body"} if tag not in ("body", "html") else set())

    def handle_data(self, data: str) -> None:
        if not self.aside:
            self.text.append(data)


def _unmarked(page: _Lines, named: set[int]) -> list[tuple]:
    """The lines outside marked elements, or, if they hold no article, also those in marked ones that do.

    An article is an article element, or for want of one more than half of the text.
    """
    free = [line for line in page.lines if not line[4]]
    if any(not named.isdisjoint(line[2]) for line in free):
        return free
    within = [line for line in page.lines if not named.isdisjoint(line[2])]
    if within:
        # Marks that begin inside the article stay aside.
        inner = {mark for mark in range(1, page.marks + 1) if not all(mark in line[4] for line in within)}
    else:
        sizes = Counter()
        for text, *_, marks in page.lines:
            sizes.update(dict.fromkeys(marks, len(text)))
        half = sum(len(line[0]) for line in page.lines) / 2
        inner = {mark for mark, size in sizes.items() if size <= half}
    return [line for line in page.lines if inner.isdisjoint(line[4])]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by line breaks; empty if there is none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.flush()
    named = {n for n, tag in enumerate(page.parts) if tag in ("article", "main")}
    lines = _unmarked(page, named)
    if not lines:
        return ""
    ratio = np.array([len(text) / max(1, tags) for text, tags, *_ in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * _SIGMA**2))
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), kernel / kernel.sum(), "valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(10):  # two clusters on a line: the cut is half-way between their means
        cut = (low + high) / 2
        below = smooth < cut
        if not below.any():
            break
        low, high = smooth[below].mean(), smooth[~below].mean()
    dense = smooth >= (low + high) / 2
    if any(chosen and not named.isdisjoint(parts) for (_, _, parts, *_), chosen in zip(lines, dense, strict=True)):
        return "\n".join(text for text, _, parts, *_ in lines if not named.isdisjoint(parts))
    around = [set(parts) for (_, _, parts, prose, _), chosen in zip(lines, dense, strict=True) if chosen or prose]
    best = max(set.intersection(*around), default=0)  # parts are numbered from the outside in
    return "\n".join(text for text, _, parts, *_ in lines if not best or best in parts)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [main_text(x) for x in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages(page_id, url, html)``; no shuffle, one row each.

    Returns ``page_id, url, text, n_chars``. A null, empty or text-free page gives an empty text;
    broken markup is read as far as it goes; repeated rows are repeated; other columns are dropped.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )
