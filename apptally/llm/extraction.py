"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score for content and tags
against it, and one linear scan finds the contiguous region with the best total:
the article. Words inside elements that hold no content (menus, adverts, forms)
score against it too and are left out of the region's text.

The weights come from pages whose own markup labels the article: how often words
below an element belong to it, and how often a tag stands inside it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from apptally.llm.tables import each, in_small_batches

TRAINING_PAGES = 400
TRAINING_PAGE_BYTES = 50_000   # longer pages are not used for training

LABEL = "article"
BOILERPLATE = -2.5             # log-odds of content below which an element's words are left out
BORDER = 60.0                  # what a tag costs, in words, that never stands inside an article
STEP = 0.05                    # what any tag costs
INLINE_LIMIT = 1.5             # the most that a tag within a line costs

RAW = "script|style|noscript|template|textarea|title|iframe|svg"
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br td th".split())
SPACING = frozenset("br td th".split())
# Elements that hold anything; only their class or id says what.
GENERIC = frozenset("html body main div section center ul ol li dl dt dd table thead tbody tfoot tr figure blockquote pre".split())
# Elements and class or id words taken to hold no content until labelled pages say otherwise.
EMPTY_NAMES = "head nav header footer aside form menu button select dialog"
EMPTY_CLASSES = "ad ads advert advertisement banner comment comments cookie cookies footer header menu nav newsletter notice promo related share sidebar social"

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z!?][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Event:
    """A tag or a run of text, with the elements around it; a tag is within its own element."""
    text: str = ""
    words: int = 0
    tag: str = ""
    around: tuple[str, ...] = ()


def events(page: str) -> Iterator[Event]:
    """Tags and text of a page in order; comments, scripts and styles are dropped."""
    open_: list[tuple[str, tuple[str, ...]]] = [("", ())]
    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at and (text := html.unescape(page[at:m.start()])):
            yield Event(text, len(text.split()), around=open_[-1][1])
        at = m.end()
        if not m["name"]:
            continue
        name = m["name"].lower()
        leaf = name in VOID or name in INLINE or name == "p"
        if not m["end"] and not leaf:
            named = " ".join(x for g in _NAMES.findall(m["attributes"]) for x in g).lower()
            keys = (*([] if name in GENERIC else [name]), *(f".{c}" for c in re.split(r"[\s_-]+", named) if c))
            open_.append((name, tuple(dict.fromkeys(open_[-1][1] + keys))))
        yield Event(tag=("/" if m["end"] else "") + name, around=open_[-1][1])
        if m["end"] and not leaf and any(name == n for n, _ in open_):
            while open_.pop()[0] != name:
                pass
    if at < len(page) and (text := html.unescape(page[at:])):
        yield Event(text, len(text.split()), around=open_[-1][1])


def _prior_words() -> dict[str, list[float]]:
    names = [*EMPTY_NAMES.split(), *(f".{c}" for c in EMPTY_CLASSES.split())]
    return {k: [0.5, 50.0] for k in names}


_PRIOR = frozenset(_prior_words())


@dataclass
class Weights:
    """Counts over labelled pages. Tags within elements that hold no content are no evidence about the tag."""
    below: dict[str, list[float]] = field(default_factory=_prior_words)   # element: words in and outside articles below it
    inside: Counter = field(default_factory=Counter)                      # tag: times inside an article
    seen: Counter = field(default_factory=Counter)

    def learn(self, page: str) -> None:
        """Count a page that marks exactly one article; other pages have no label."""
        found = list(events(page))
        edges = [k for k, e in enumerate(found) if e.tag in (LABEL, "/" + LABEL)]
        if [found[k].tag for k in edges] != [LABEL, "/" + LABEL]:
            return
        for k, e in enumerate(found):
            content = edges[0] < k < edges[1]
            if e.tag:
                if _PRIOR.isdisjoint(e.around):
                    self.seen[e.tag] += 1
                    self.inside[e.tag] += content
                continue
            for key in e.around:
                self.below.setdefault(key, [1.0, 1.0])[not content] += e.words

    def settle(self) -> "Scores":
        empty = {k for k, (good, bad) in self.below.items() if log(good / bad) < BOILERPLATE}
        cost = {t: STEP + BORDER * (1 - (self.inside[t] + 2) / (n + 2)) for t, n in self.seen.items()}
        for name in ("article", "main", *EMPTY_NAMES.split()):
            for t in (name, "/" + name):
                cost.setdefault(t, BORDER)
        return Scores(frozenset(empty), {t: min(c, INLINE_LIMIT) if t.strip("/") in INLINE else c for t, c in cost.items()})


@dataclass
class Scores:
    empty: frozenset[str]
    cost: dict[str, float]

    def extract(self, page: str | None) -> str:
        """Blocks of the best region, joined by an empty line."""
        found = list(events(page or ""))
        best, total, start, region = 0.0, 0.0, 0, (0, 0)
        for k, e in enumerate(found):
            if e.tag:
                total -= self.cost.get(e.tag, STEP)
            elif e.words:
                total += e.words if self.empty.isdisjoint(e.around) else -STEP
            if total <= 0:
                total, start = 0.0, k + 1
            elif total > best:
                best, region = total, (start, k + 1)
        blocks = [[]]
        for e in found[slice(*region)]:
            if not e.tag:
                if self.empty.isdisjoint(e.around):
                    blocks[-1].append(e.text)
            elif (name := e.tag.strip("/")) in SPACING:
                blocks[-1].append(" ")
            elif name not in INLINE:
                blocks.append([])
        lines = (" ".join("".join(b).split()) for b in blocks)
        return "\n\n".join(x for x in lines if x)


def train(pages: list[str]) -> Scores:
    weights = Weights()
    for page in pages:
        weights.learn(page)
    return weights.settle()


def main_text(pages: DataFrame, html_col: str = "html", keep_cols: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep_cols`` with the page's main ``text`` and its length ``n_chars`` in characters.

    The weights are learned from the first ``TRAINING_PAGES`` pages that mark an
    article and have at most ``TRAINING_PAGE_BYTES``; the text is taken from all
    pages, whole. Null and empty pages, and pages without content, have an empty
    text. Every row is read by itself, repeated ones too. Other columns are ignored.
    """
    labelled = in_small_batches(pages).where(F.octet_length(html_col) <= TRAINING_PAGE_BYTES).where(F.col(html_col).contains(f"<{LABEL}")) \
        .select(html_col).limit(TRAINING_PAGES).collect()
    scores = train([r[0] for r in labelled])

    @arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array(map(scores.extract, each(column)), pa.string())

    return pages.select(*keep_cols, extract(F.col(html_col)).alias("_text")).select(
        *keep_cols, F.col("_text").alias("text"), F.char_length("_text").cast("long").alias("n_chars"))
