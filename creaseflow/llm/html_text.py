"""The main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where much of its
text sits in links.  The smallest density on the path from the body to the
densest element is the threshold an element must reach, and of those that do, the
one whose children's densities have the largest sum is the article.  Headings
and paragraphs that stand beside it in boxes of their own belong to it too.
Elements that are never article text by name or label (menus, footers, forms, adverts,
comments, ...) are left out before any density is computed.  A form or a label counts
only where it does not hold an article or most of the page's text, and a label only as a
whole class, id or role; readers' comments may be longer than the article they follow.

Defined results: null, empty and text-free pages give an empty text; broken
markup is read as far as it goes; repeated rows are read alike.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is not markup; it ends at their own end tag.
RAW = "script|style|iframe|textarea|title"
ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^>"'])*"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})(?=[\s/>]){ATTRIBUTES}>.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)|<[!?][^>]*>"
    rf"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>{ATTRIBUTES})>",
    re.DOTALL | re.IGNORECASE,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that an opening tag of the same kind closes.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
DROPPED = frozenset(
    "head nav footer aside button select label legend datalist dialog menu noscript template svg object".split()
)
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements of running text, with what marks words in it.
PROSE = HEADINGS | frozenset("p blockquote a abbr b cite code em i q s small span strong sub sup time u".split())
NAMES = re.compile(r"""(?<![^\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Whole names that mark what surrounds an article: such a word, alone or among words for places and boxes.
_COMMENTS = "comments?|disqus"
_AROUND = (
    r"ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related"
    r"|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
)
_PLACES = (
    "site|page|main|primary|secondary|top|bottom|left|right|header|global|list|area|section|box|bar|block|buttons?|links?|icons?"
    "|items?|posts?|articles?|stories|container|wrapper|wrap|inner|slot|unit|form|thread|media|[0-9]+"
)
LABEL = re.compile(
    rf"(?:(?:{_PLACES})[-_]+)*(?:(?P<comments>{_COMMENTS})|{_AROUND})(?:[-_]+(?:{_COMMENTS}|{_AROUND}|{_PLACES}))*", re.IGNORECASE
)


def label(tag: str, attributes: str) -> str | None:
    """``comments`` or ``around`` if a class, id or role says so; a heading's id only names its topic."""
    found = None
    for name, *values in NAMES.findall(attributes):
        if name.lower() == "id" and tag in HEADINGS:
            continue
        for match in filter(None, map(LABEL.fullmatch, "".join(values).split())):
            if match["comments"]:
                return "comments"
            found = "around"
    return found


class Page:
    """Elements of a page in order of their start tags, with what density needs."""

    def __init__(self, source: str) -> None:
        self.tag, self.parent, self.end = ["body"], [-1], [0]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [0], [0], [0]
        self.pieces: list[tuple[int, str | None]] = []  # text, or None where a block begins or ends
        self._left_out, self._in_link = [False], [False]
        self._labels: dict[int, str] = {}
        self._open_names = Counter()  # how many elements of each name are open
        open_now, at = [0], 0
        for match in TOKEN.finditer(source):
            self._text(open_now[-1], source[at : match.start()])
            at = match.end()
            if name := match["name"]:
                (self._close if match["end"] else self._open)(open_now, name.lower(), match["attributes"])
        self._text(open_now[-1], source[at:])
        while open_now:
            self.end[open_now.pop()] = len(self.tag)
        if self._labels:
            self._leave_out_labelled()
        self._own_chars = self.chars.copy()
        for counts in (self.chars, self.tags, self.link_chars, self.link_tags):
            self._add_up(counts)

    def _add_up(self, counts: list[int]) -> list[int]:
        """Add every element's count to those of the elements around it."""
        for i in range(len(self.tag) - 1, 0, -1):
            counts[self.parent[i]] += counts[i]
        return counts

    def _leave_out_labelled(self) -> None:
        """Leave out what labels mark, except where it holds the article."""
        chars = self._add_up(self.chars.copy())
        articles = self._add_up([int(t in ARTICLES and n > 0) for t, n in zip(self.tag, chars, strict=True)])
        last = 0
        for i, kind in self._labels.items():  # in order of their start tags
            if i < last:
                continue
            if kind == "comments":
                kept = articles[i] == articles[0] > 0 or chars[i] == chars[0]
            else:
                kept = articles[i] > 0 or 2 * chars[i] > chars[0]
            if not kept:
                last = self.end[i]
                self._left_out[i:last] = [True] * (last - i)
                for counts in (self.chars, self.tags, self.link_chars, self.link_tags):
                    counts[i:last] = [0] * (last - i)
        self.pieces = [(node, text) for node, text in self.pieces if text is None or not self._left_out[node]]

    def _text(self, node: int, text: str) -> None:
        if text and not self._left_out[node]:
            self.pieces.append((node, text))
            size = len("".join(text.split()))
            self.chars[node] += size
            self.link_chars[node] += size * self._in_link[node]

    def _pop(self, open_now: list[int]) -> None:
        """End the innermost open element here."""
        node = open_now.pop()
        self.end[node] = len(self.tag)
        self._open_names[self.tag[node]] -= 1

    def _open(self, open_now: list[int], name: str, attributes: str) -> None:
        if name in ("html", "body"):
            return
        if name in BLOCKS or name == "br":
            closes = SIBLINGS.get(name, set())
            if closes and self.tag[open_now[-1]] in closes:
                self._pop(open_now)
            if name != "br" and self.tag[open_now[-1]] == "p":
                self._pop(open_now)
        up = open_now[-1]
        if name in VOID or (name == "svg" and attributes.endswith("/")):
            self.tags[up] += not self._left_out[up]
            self.pieces.append((up, None if name in BLOCKS else " "))
            return
        if name in BLOCKS:
            self.pieces.append((up, None))
        in_article = self._open_names["article"] > 0
        out = self._left_out[up] or name in DROPPED or (name == "header" and not in_article)
        if not out and name not in ARTICLES and (kind := label(name, attributes) or ("around" if name == "form" else None)):
            self._labels[len(self.tag)] = kind
        link = self._in_link[up] or name == "a"
        for values, value in (
            (self.tag, name), (self.parent, up), (self.end, 0), (self.chars, 0), (self.link_chars, 0),
            (self.tags, int(not out)), (self.link_tags, int(link and not out)), (self._left_out, out), (self._in_link, link),
        ):
            values.append(value)
        open_now.append(len(self.tag) - 1)
        self._open_names[name] += 1

    def _close(self, open_now: list[int], name: str, _: str) -> None:
        if name in BLOCKS:
            self.pieces.append((open_now[-1], None))
        if self._open_names[name]:
            while self.tag[open_now[-1]] != name:
                self._pop(open_now)
            self._pop(open_now)

    def densities(self) -> list[float]:
        """Link-adjusted characters per tag of every element."""
        body_links = self.link_chars[0] / max(self.chars[0], 1)
        out = []
        for chars, tags, link_chars, link_tags in zip(self.chars, self.tags, self.link_chars, self.link_tags, strict=True):
            if not chars:
                out.append(0.0)
                continue
            base = math.log(chars / max(chars - link_chars, 1) * link_chars + body_links * chars + math.e)
            ratio = chars / max(link_chars, 1) * max(tags, 1) / max(link_tags, 1)
            out.append(chars / max(tags, 1) * max(math.log(ratio), 0.0) / base)
        return out

    def article(self) -> int:
        """The element that holds the main text."""
        density = self.densities()
        sums = [0.0] * len(density)
        for i in range(1, len(density)):
            sums[self.parent[i]] += density[i]
        node = max(range(len(density)), key=density.__getitem__)
        threshold = density[node]
        while node >= 0:
            threshold, node = min(threshold, density[node]), self.parent[node]
        best = max((i for i, d in enumerate(density) if d >= threshold), key=sums.__getitem__)
        node = best
        while node > 0:  # the title and lead stand beside the densest part
            if self.tag[node] in ARTICLES:
                return node
            node = self.parent[node]
        return best

    def _beside(self, article: int) -> list[tuple[int, int]]:
        """Ranges of elements with the article: itself and the prose around it, such as a headline in a box of its own."""
        ranges = [(article, self.end[article])]
        if self.tag[article] in ARTICLES:
            return ranges
        prose = self._add_up([n if t in PROSE else 0 for n, t in zip(self._own_chars, self.tag, strict=True)])
        inner = article
        while inner > 0:
            outer = self.parent[inner]
            i = outer + 1
            while i < self.end[outer]:
                if i != inner and 0 < self.chars[i] == prose[i] and 2 * self.link_chars[i] < self.chars[i]:
                    ranges.append((i, self.end[i]))
                i = self.end[i]
            inner = outer
        return ranges

    def text(self) -> str:
        """The article's blocks, joined by empty lines."""
        chosen = bytearray(len(self.tag))
        for first, end in self._beside(self.article()):
            chosen[first:end] = b"\1" * (end - first)
        blocks, block = [], []
        for node, piece in [*self.pieces, (0, None)]:
            if piece is not None and chosen[node]:
                block.append(piece)
            elif block:
                blocks.append(" ".join(html.unescape("".join(block)).split()))
                block = []
        return "\n\n".join(b for b in blocks if b)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every page."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [Page(source or "").text() for source in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInPandas(run, "page_id long, url string, text string, n_chars long")
