"""Main text of web pages: the best-scoring contiguous region of words and tags.

A page is a sequence of words and tags. Words score positive and tags negative, by
weights learned from pages that mark their article themselves (``<article>`` or
``<main>``). One linear scan finds the region with the highest sum. The text of the
article, or else of the smallest section, around that region is returned, block by block. Parts that
never belong to an article (menus, forms, adverts, reader comments and the like, told by
their tag or class names) are left out before the scan, so that an advert in the middle
does not split the article. A part that holds an article is never left out. If next to no
words stand outside such parts, as on pages that are one form as a whole, the largest part
is kept and searched in the same way, but never one of reader comments or adverts.

Edge cases: a null or empty page, and one without words, has an empty text; unclosed tags
are tolerated, and an unclosed part is not left out; a ``<`` that starts no tag is text;
equal pages get equal texts; of equally good regions the first wins; a very long page is read
whole, in time that grows with its length; other columns play no part.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.sources.tables import read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|textarea|title|template|noscript|iframe|svg)\b[^>]{0,100000}>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)
     ((?:[^<>"']++|"[^"<>]*+(?:[<>][^"<>]*+){0,200}"|'[^'<>]*+(?:[<>][^'<>]*+){0,200}'){0,1000}+|[^>]{0,100000})>
    |<[!?/][^>]{0,100000}>""", re.S | re.I | re.X)
"""Comments, elements without text of their own, and tags. A loose quote would make a tag run on to
the end of the page; the limits on what is quoted let such a tag end at its first ``>``."""

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
"""Tags inside a block; every other one starts a new block, but ``br`` only a new word."""

SECTIONS = frozenset("article main section div td body center".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LEFT_OUT = frozenset("aside button canvas dialog dir fieldset footer form head menu nav object select".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline-share comment comments "
    "consent cookie cookies disclaimer discussion disqus footer gdpr menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promoted promotion recommended related replies reply share sharing sidebar "
    "signup skip social sponsor sponsored subscribe toolbar widget widgets".split())
"""Class, id and role names that mark what is not the article."""
FOREIGN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising comment comments discussion disqus promo promoted promotion "
    "replies reply sponsor sponsored".split())
"""Those of parts that readers or advertisers wrote. The others can also stand for a place that
holds the article."""
LEAST_WORDS = 5
"""With fewer words outside all parts that are left out, the article must be in one of them."""
PAGE_HEADER_NAMES = frozenset(("header", "masthead", "topbar"))
"""The same, for parts that are the article's own title inside an article."""
PLACE_NAMES = frozenset(
    "area bar block body bottom box button buttons container footer form group inner item items left links list main "
    "outer page panel posts primary right secondary section site slot top unit wrap wrapper".split())
"""Words that may stand beside those in a name: ``ad-box`` is an advert, but ``has-sidebar``
no sidebar and ``related-work`` no list of links."""
TITLED = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd section".split()) | INLINE
"""Tags whose ids are often made from the words of a title and say nothing about the part."""

ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|display\s*:\s*none""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

DEFAULT_WEIGHTS = {"word": 1.0, "linked word": 0.2}
"""Used where no page marks its article, with ``DEFAULT_TAG`` for all tags."""
DEFAULT_TAG = -2.0
TRAINING_PAGES = 5000


@lru_cache(maxsize=10_000)
def _not_article(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    return _named(tag, attributes, LEFT_OUT_NAMES if in_article else LEFT_OUT_NAMES | PAGE_HEADER_NAMES) or bool(
        HIDDEN.search(attributes))


@lru_cache(maxsize=10_000)
def _named(tag: str, attributes: str, wanted: frozenset[str]) -> bool:
    """Whether a whole name in the attributes is one of ``wanted``, alone or with words for places."""
    for attribute, value in ATTRIBUTE.findall(attributes):
        if attribute.lower() != "id" or tag not in TITLED:
            for name in value.strip("\"'").split():
                words = {w.lower() for w in NAME_PART.findall(name)}
                if words & wanted and words <= wanted | PLACE_NAMES:
                    return True
    return False


def _extents(source: str, tokens: list[re.Match]) -> tuple[dict[int, int], list[int], list[int]]:
    """Where the element that starts at a token is closed, the tokens that start an article (a
    reader's comment is none), and the number of words before each token and in all."""
    closed, articles, words, end = {}, [], [0], 0
    opened: dict[str, list[int]] = {}
    for i, token in enumerate(tokens):
        words[-1] += len(source[end:token.start()].split())
        words.append(words[-1])
        end = token.end()
        tag = (token[3] or "").lower()
        if token[2]:
            if opened.get(tag):
                closed[opened[tag].pop()] = i
        elif tag and tag not in VOID:
            opened.setdefault(tag, []).append(i)
            if tag in ("article", "main") and not _named(tag, token[4], LEFT_OUT_NAMES):
                articles.append(i)
    words[-1] += len(source[end:].split())
    return closed, articles, words


def _own_articles(tokens: list[re.Match], closed: dict[int, int], articles: list[int]) -> list[int]:
    """The articles outside comments and adverts; all of them if there is none outside."""
    own, end = [], -1
    for i, token in enumerate(tokens if articles else ()):
        if i > end and i in closed and token[4] and _named(token[3].lower(), token[4], FOREIGN_NAMES):
            end = closed[i]
        elif i > end and articles[bisect(articles, i) - 1] == i:
            own.append(i)
    return own or articles


def _wrappers(tokens: list[re.Match], closed: dict[int, int], articles: list[int], words: list[int]) -> set[int]:
    """Parts that are kept whatever their names, because next to no words stand beside them: in
    the page, or in each article if it has some. Every token is looked at once for each article."""
    kept, spans = set(), []
    for start in articles:
        if not spans or start >= spans[-1][1]:
            spans.append((start + 1, closed.get(start, len(tokens))))
    for first, last in spans or [(0, len(tokens))]:
        while True:
            parts, i, beside = [], first, words[last] - (words[first - 1] if first else 0)
            while i < last:
                if i in closed and _not_article(tokens[i][3].lower(), tokens[i][4], bool(articles)):
                    parts.append((words[closed[i]] - words[i], -i))
                    beside -= parts[-1][0]
                    i = closed[i]
                i += 1
            parts = [(n, i) for n, i in parts if n and not _named(tokens[-i][3].lower(), tokens[-i][4], FOREIGN_NAMES)]
            if beside >= LEAST_WORDS or not parts:
                break
            largest = -max(parts)[1]
            kept.add(largest)
            first, last = largest + 1, closed[largest]
    return kept


class Page:
    """The words and tags of one page, without the parts that are never its article.

    ``items`` holds tags as (name, "", section) and runs of text as ("word" or "linked word",
    text, section). ``sections`` holds each section's (tag, parent), and ``marked`` whether it is
    an article or within one."""

    def __init__(self, source: str):
        self.items: list[tuple[str, str, int]] = []
        self.sections: list[tuple[str, int]] = [("page", 0)]
        self.marked = [False]
        tokens = list(TOKEN.finditer(source))
        closed, articles, words = _extents(source, tokens)
        articles = _own_articles(tokens, closed, articles)
        wrappers = _wrappers(tokens, closed, articles, words)
        opened: Counter[str] = Counter()
        section, links, end, skipped = 0, 0, 0, -1
        for i, token in enumerate(tokens):
            if i > skipped and token.start() > end:
                self.items.append(("linked word" if links else "word", source[end:token.start()], section))
            end = token.end()
            if not token[3]:
                continue
            tag, closing = token[3].lower(), bool(token[2])
            if i <= skipped:
                if i == skipped:
                    self.items.append((tag, "", section))
                continue
            if i in closed and i not in wrappers and _not_article(tag, token[4], self.marked[section]):
                if bisect(articles, i) == bisect(articles, closed[i]):
                    skipped = closed[i]
                    continue
            if tag in SECTIONS:
                if not closing:
                    self.sections.append((tag, section))
                    self.marked.append(self.marked[section] or tag in ("article", "main"))
                    section = len(self.sections) - 1
                    opened[tag] += 1
                while closing and opened[tag]:
                    ended, section = self.sections[section]
                    opened[ended] -= 1
                    closing = ended != tag
            elif tag == "a":
                links = 0 if closing else 1
            self.items.append((tag, "", section))
        if end < len(source):
            self.items.append(("word", source[end:], section))

    def around(self, section: int) -> list[int]:
        """The section and all around it, from the inside out."""
        out = [section]
        while out[-1]:
            out.append(self.sections[out[-1]][1])
        return out

    def best_region(self, weights: dict[str, float]) -> tuple[int, int]:
        """First item of the region with the highest sum of weights, and the one after its last."""
        best, region, total, start = 0.0, (0, 0), 0.0, 0
        for i, (kind, text, _) in enumerate(self.items):
            if total <= 0:
                total, start = 0.0, i
            total += weights.get(kind, DEFAULT_TAG) * (len(text.split()) if text else 1)
            if total > best:
                best, region = total, (start, i + 1)
        return region

    def text(self, weights: dict[str, float]) -> str:
        first, last = self.best_region(weights)
        if first == last:
            return ""
        # A section around both ends holds the whole region; the article is the best such one.
        inner = set(self.around(self.items[last - 1][2]))
        both = [s for s in self.around(self.items[first][2]) if s in inner]
        article = next((s for s in both if self.sections[s][0] in ("article", "main")), both[0])
        if self.sections[article][0] in ("page", "body"):
            while first and self.items[first - 1][0] in ("word", "h1", "h2", *INLINE):
                first -= 1
            kept = self.items[first:last]
        else:
            within = [False]
            for s, (_, parent) in enumerate(self.sections[1:], 1):
                within.append(s == article or within[parent])
            kept = [item for item in self.items if within[item[2]]]
        blocks, block = [], []
        for kind, text, _ in [*kept, ("end", "", 0)]:
            if text:
                block.append(html.unescape(text))
            elif kind == "br":
                block.append(" ")
            elif kind not in INLINE:
                blocks.append(" ".join("".join(block).split()))
                block = []
        return "\n".join(b for b in blocks if b)


def token_counts(pages: DataFrame) -> DataFrame:
    """How many words and tags of each ``kind`` are ``inside`` and ``outside`` the article of
    pages that mark it, as one row per task and kind; sum them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for source in batch.column("html").to_pylist():
                page = Page(source)
                for kind, text, section in page.items if any(page.marked) else ():
                    (inside if page.marked[section] else outside)[kind] += len(text.split()) if text else 1
        kinds = sorted(inside | outside)
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string())] + [
            pa.array([n[k] for k in kinds], pa.int64()) for n in (inside, outside)], ["kind", "inside", "outside"])

    return pages.select("html").mapInArrow(count, "kind string, inside long, outside long")


def learn_weights(pages: DataFrame, sample: int = TRAINING_PAGES) -> dict[str, float]:
    """Weights of words and tags, learned from about ``sample`` pages drawn by a hash."""
    pages = pages.where("html IS NOT NULL")
    share = min(1.0, sample / max(pages.count(), 1))
    drawn = pages.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = (token_counts(drawn).groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
            .collect())
    inside, outside = sum(r.inside for r in rows), sum(r.outside for r in rows)
    if not inside:
        return DEFAULT_WEIGHTS
    # A tag costs more the rarer it is per word of an article; a tag that is commoner
    # outside costs up to twice as much.
    words = max(1, sum(r.inside for r in rows if "word" in r.kind))
    weights = dict(DEFAULT_WEIGHTS)
    for r in rows:
        foreign = (r.outside + 1) / (outside + 1) / ((r.outside + 1) / (outside + 1) + (r.inside + 1) / (inside + 1))
        if r.kind == "linked word":
            weights[r.kind] = max(0.05, 1 - foreign)
        elif r.kind != "word":
            weights[r.kind] = -(1 + foreign) * min(3.0, max(0.5, 0.05 * words / (r.inside + 1)))
    return weights


def main_text(weights: dict[str, float]) -> Callable[[Column], Column]:
    """A column function from HTML to the page's main text."""
    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([Page(source.as_py() or "").text(weights) for source in pages], pa.string())

    return extract


def page_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, source_dir, "pages")
    extract = main_text(learn_weights(pages))
    return (pages.select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
