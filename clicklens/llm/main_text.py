"""Main text of web pages.

The standard library's parser streams through the page and yields lines: the
text of one block each, with the number of tags in it and its place among the
page's containers. Lines inside menus, forms, adverts and the like are left
out. Of the others, the ratio of text to tags is smoothed with a Gaussian
kernel; runs of lines over a threshold form the content clusters. Where the page's
article and main elements hold nearly all clustered text, every line in them
belongs to the result, short ones too. On other pages that is every line in the
smallest container that holds all clusters.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import map_batches, read_table, texts_of

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
SKIPPED = frozenset(
    "aside button canvas dialog fieldset footer form head iframe input menu nav noscript object script select style svg "
    "template textarea title".split())
CONTAINERS = frozenset("article body div html main section table td".split())
# An open paragraph or list item ends where one of these begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset(("ul", "ol", "dl"))
BOUNDS = CONTAINERS | LISTS | {"p"}.union(*CLOSES.values())
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|alert|banner|breadcrumbs?|comments?|comment\w*|consent|cookies?|disqus|footer|"
    r"login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pagination|popup|promo\w*|related|"
    r"replies|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())


class PageLines(HTMLParser):
    """Collects (text, tags, innermost container) for each block of a page.

    Containers are numbered from 1 as they open, and ``parents`` has the number
    around each; 0 is the page itself. Work for a tag doesn't depend on how
    many others are open.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.stack: list[tuple[str, bool]] = []
        self.open: Counter[str] = Counter()
        self.bounds: list[int] = []  # where in the stack the tags stand that others end or stop at
        self.skipping = 0
        self.parents = [0]
        self.container = 0
        self.articles: set[int] = set()
        self.text: list[str] = []
        self.tags = 0

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.container))
        self.text, self.tags = [], 0

    def _pop(self) -> None:
        tag, skipped = self.stack.pop()
        self.open[tag] -= 1
        self.skipping -= skipped
        if tag in BOUNDS:
            self.bounds.pop()
        if tag in CONTAINERS:
            self.container = self.parents[self.container]

    def _unwanted(self, tag: str, attrs: dict) -> bool:
        if tag in SKIPPED or tag == "header" and not (self.open["article"] or self.open["main"]):
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        return ("hidden" in attrs or (attrs.get("role") or "").lower() in SKIPPED_ROLES
                or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
                or any(SKIPPED_NAMES.search(attrs.get(k) or "") for k in ("class", "id")))

    def _end_implied(self, tag: str) -> None:
        ends = CLOSES.get(tag, set())
        for i in reversed(self.bounds):
            inside = self.stack[i][0]
            if inside in ends or inside == "p":
                while len(self.stack) > i:
                    self._pop()
                return
            if inside in CONTAINERS or inside in LISTS:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.flush()
            self._end_implied(tag)
        self.tags += 1
        if tag in VOID:
            self.text.append(" " if tag == "br" else "")
            return
        skipped = self._unwanted(tag, dict(attrs))
        if tag in BOUNDS:
            self.bounds.append(len(self.stack))
        self.stack.append((tag, skipped))
        self.open[tag] += 1
        self.skipping += skipped
        if tag in CONTAINERS:
            self.parents.append(self.container)
            self.container = len(self.parents) - 1
            if tag in ("article", "main"):
                self.articles.add(self.container)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.tags += 1
        if self.open[tag]:
            while self.stack[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)

    def within(self, chosen: set[int]) -> list[bool]:
        """For each container, whether it is one of ``chosen`` or inside one."""
        found = [0 in chosen]
        for c in range(1, len(self.parents)):
            found.append(c in chosen or found[self.parents[c]])
        return found


def smoothed(values: list[float], sigma: float = 1.0) -> list[float]:
    """Gaussian smoothing over three deviations; ends count what is there."""
    reach = math.ceil(3 * sigma)
    kernel = [math.exp(-((i / sigma) ** 2) / 2) for i in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        near = [(kernel[j - i + reach], values[j]) for j in range(max(0, i - reach), min(len(values), i + reach + 1))]
        out.append(sum(k * v for k, v in near) / sum(k for k, _ in near))
    return out


def clusters(ratios: list[float], level: float = 0.75) -> list[bool]:
    """Which lines belong to content clusters: runs whose smoothed ratio is at
    least ``level`` times the mean, both as logarithms, so that one very long
    paragraph doesn't hide the others. Smoothing bridges short lines within a run; at its ends
    it would reach out to a menu nearby, so there only lines count whose own
    ratio is high enough."""
    ratios = [math.log1p(r) for r in ratios]
    smooth = smoothed(ratios)
    threshold = level * sum(smooth) / len(smooth)
    marked = [r >= threshold for r in smooth]
    for order in (range(len(ratios)), reversed(range(len(ratios)))):
        inside = False
        for i in order:
            inside = marked[i] = marked[i] and (inside or ratios[i] >= threshold)
    return marked


def main_text(html: str, share: float = 0.8) -> str:
    """The article of a page: one line for each block; empty if there is none."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.flush()
    if not page.lines:
        return ""
    content = clusters([len(text) / max(1, tags) for text, tags, _ in page.lines])
    held = [0] * len(page.parents)
    for (text, _, container), marked in zip(page.lines, content):
        held[container] += len(text) if marked else 0
    total, chosen = sum(held), page.within(page.articles)
    if not page.articles or sum(n for n, inside in zip(held, chosen) if inside) < share * total:
        # Those inside a container have higher numbers: add up from the last one.
        for c in range(len(held) - 1, 0, -1):
            held[page.parents[c]] += held[c]
        chosen = page.within({max(c for c, n in enumerate(held) if n == total)})
    return "\n".join(text for text, _, container in page.lines if chosen[container])


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages``, repeated rows included.
    Null or empty html has no text; without rows the result is empty."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            texts = pa.array(map(main_text, texts_of(b.column(2))), pa.string())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), texts], names=["page_id", "url", "text"])

    return map_batches(
        pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")),
        batches, "page_id long, url string, text string")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
