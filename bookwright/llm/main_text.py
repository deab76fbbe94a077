"""Main text of web pages by line-block distribution.

Markup is stripped, and every block element gives one line.  The lengths of
lines are summed over a sliding window: where the sum first surges the article
starts, where it last dives it ends, and every line between is kept, however short.
Text that is mostly links has no length, so menus don't surge.

Elements and labels also mark articles and what stands beside them, and the densest
block of the page tells which marks to trust: what surrounds it is no sidebar
whatever its label, all else that is marked so is left out, and an article elsewhere
may be a teaser.  The lines of each marked container are summed apart from those
around it.

Defined cases: null and empty pages have an empty text; where no sum reaches the
threshold, as in an article of one word, the highest takes its place; an unclosed container
ends with its parent, or where HTML ends it implicitly; a tag cut off by the end
of the page is dropped; repeated rows are extracted each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.tables import corpus_table
from bookwright.llm.words import long_texts

#: Lines summed on each side of a line.
REACH = 1
#: Characters that a window must hold inside an article.
SURGE_CHARS = 80

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?>[^>\"']+|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

#: Lengths count so many times more in the marked article around the densest block, whose short lines belong to it.
ARTICLE_WEIGHT = 10
#: The densest block lies in a container marked as beside the article only if it is so many times denser than any other.
ASIDE_WEIGHT = 50

#: Elements that seldom belong to the article.
ASIDE_TAGS = frozenset("nav header footer aside form dialog menu".split())
#: Elements that hold no prose at all.
CONTROL_TAGS = frozenset(("button", "select"))
#: Parts of class, id and role values that mark the same on other elements.
ASIDE_LABELS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice popup promo promotion related reply replies respond search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
#: Next to these, a label tells what the page has elsewhere, as in "has-sidebar".
ELSEWHERE = frozenset("has no not with without".split())
ARTICLE_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "li main ol p pre section summary table tbody tfoot thead tr ul".split())


#: Elements that a start tag ends if they are open, and the elements that shield them.
LIST_TAGS = ("ul", "ol", "menu")
ENDS = {"li": (("li",), LIST_TAGS), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
        **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot"), ("table",)))}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = (BLOCK_TAGS | ASIDE_TAGS) - frozenset(
    "body caption dd dt figcaption html li tbody tfoot thead tr".split())


class Line(NamedTuple):
    text: str
    link_chars: int
    #: The innermost marked container around the line.
    container: int


class Container(NamedTuple):
    parent: int
    kind: str


def _kind(tag: str, attributes: str) -> str:
    """What an element marks its content as: article, aside, control or nothing."""
    if tag in ARTICLE_TAGS:
        return "article"
    if tag in CONTROL_TAGS:
        return "control"
    if tag in ASIDE_TAGS:
        return "aside"
    if attributes and tag not in ("body", "html"):
        for label in LABELS.findall(attributes):
            for name in label.lower().strip("\"'").split():
                words = re.split(r"[^a-z]+", name)
                if not ASIDE_LABELS.isdisjoint(words) and ELSEWHERE.isdisjoint(words):
                    return "aside"
    return ""


class _OpenElements:
    """The elements open at a place of the page, and the marked container that each stands in."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.container = 0

    def open(self, tag: str) -> None:
        self.places[tag].append(len(self.stack))
        self.stack.append((tag, self.container))

    def last(self, tags: tuple[str, ...], shields: tuple[str, ...] = ()) -> int:
        """The place of the last open element of these, or -1 if there is none or a shield is open in it."""
        place = max(self.places[t][-1] if self.places[t] else -1 for t in tags)
        return -1 if any(self.places[t] and self.places[t][-1] > place for t in shields) else place

    def close(self, place: int) -> None:
        """End the element at a place and all that is open in it."""
        while len(self.stack) > place:
            tag, self.container = self.stack.pop()
            self.places[tag].pop()


def page_lines(html: str) -> tuple[list[Line], list[Container]]:
    """The text of each block element, and the marked containers, each after its parent; the first is the page."""
    lines: list[Line] = []
    containers = [Container(0, "")]
    parts: list[str] = []
    links: list[str] = []
    elements = _OpenElements()
    in_link, done = False, 0

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, len(" ".join(unescape("".join(links)).split())), elements.container))
        parts.clear()
        links.clear()

    def add(text: str) -> None:
        parts.append(text)
        if in_link:
            links.append(text)

    def close(place: int) -> None:
        if place >= 0:
            if elements.stack[place][1] != elements.container:
                end_line()
            elements.close(place)

    for m in MARKUP.finditer(html):
        add(html[done:m.start()])
        done = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        closes = bool(m["close"])
        kind = "" if closes or tag in VOID_TAGS else _kind(tag, m["attributes"])
        if tag in BLOCK_TAGS or tag in ASIDE_TAGS or kind:
            end_line()
        elif tag in ("br", "td", "th"):
            add(" ")
        if tag == "a":
            in_link = not closes
        if closes:
            if places := elements.places[tag]:
                close(places[-1])
            continue
        if tag in ENDS_PARAGRAPH and elements.places["p"]:
            close(elements.last(("p",), ("td", "th", "button")))
        if tag in ENDS:
            close(elements.last(*ENDS[tag]))
        if tag not in VOID_TAGS:
            elements.open(tag)
            if kind:
                containers.append(Container(elements.container, kind))
                elements.container = len(containers) - 1
    add(html[done:])
    end_line()
    return lines, containers


def _length(line: Line) -> int:
    return len(line.text) if 2 * line.link_chars <= len(line.text) else 0


def _weights(containers: list[Container], around: set[int] | None = None) -> list[float]:
    """The weight of each container's own lines; ``around`` holds those around the densest block, once it is known."""
    weights = [1.0]
    for i, (parent, kind) in enumerate(containers[1:], 1):
        weight = min(weights[parent], 1.0)
        if kind == "control":
            weight = 0.0
        elif kind == "aside" and around is None:
            weight /= ASIDE_WEIGHT
        elif kind == "aside" and i not in around:
            weight = 0.0
        elif kind == "article" and around and i in around:
            weight *= ARTICLE_WEIGHT
        weights.append(weight)
    return weights


def _block_sums(lengths: list[int]) -> list[int]:
    """The length of the lines around each line, itself included."""
    return [sum(lengths[max(at - REACH, 0):at + REACH + 1]) for at in range(len(lengths))]


def main_text(html: str) -> str:
    """The lines between the surge and the dive of the line-block sums of each container."""
    lines, containers = page_lines(html)
    members: dict[int, list[int]] = {}
    for i, line in enumerate(lines):
        members.setdefault(line.container, []).append(i)
    sums = {c: _block_sums([_length(lines[i]) for i in own]) for c, own in members.items()}

    def highest(weights: list[float]) -> tuple[float, int]:
        return max(((weights[c] * max(own), -c) for c, own in sums.items()), default=(0.0, 0))

    at, around = -highest(_weights(containers))[1], {0}
    while at:
        around.add(at)
        at = containers[at].parent
    weights = _weights(containers, around)
    surge = min(SURGE_CHARS, highest(weights)[0])
    kept = []
    for container, own in members.items():
        # The text starts and ends with prose, not with links beside it.
        high = [k for k, total in enumerate(sums[container])
                if surge and weights[container] * total >= surge and _length(lines[own[k]])]
        kept += own[high[0]:high[-1] + 1] if high else []
    return "\n".join(lines[i].text for i in sorted(kept))


def extracted_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and its number of characters for every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in long_texts(batch.column("html"))]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def main_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted_texts(corpus_table(spark, base_dir, "pages"))
