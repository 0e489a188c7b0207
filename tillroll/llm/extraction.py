"""Main-text extraction from raw web pages by the maximum-scoring run of tokens.

A page is read as a sequence of words and tags. Words score positive and tags
negative, and one linear scan finds the contiguous run with the highest sum.
The text is what the run holds, one line per block, without the words that
score below zero themselves.

How much a token scores is learned from labelled pages. A logistic model tells
words of the main text from others by the elements around them: their tags,
also inline ones such as links, and their class, id and role names. A token
scores by the sum over the elements that hold it, so tags among links and other
side matter cost much, those between paragraphs little.

Labelled pages cannot show every name. So elements known not to be main text
(menus, forms, adverts, scripts, reader comments and so on) are left out in any
case. A class, id or role marks such an element only if the whole name does, as
``related-posts``; ids of headings, sections and inline elements say what the
text is about and do not count.

Markup may be broken: tags left open or closed twice, a page that stops in the
middle. Null or empty html gives an empty text. Extra columns pass through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import takewhile
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.joins import settled
from tillroll.tables import read_table

#: About so many pages serve to count the weights.
LABELLED_PAGES = 2000
#: Keeps the weights of elements that mostly occur together alike, so that a list inside main text is not taken for a menu.
REGULARISATION = 1e-3
#: What a tag scores among main text.
TAG_SCORE = -0.1
#: What ``article`` and ``main`` add to the score of a word: as much as a menu of links takes away.
LABEL_WEIGHT = 4.0

# Comments, declarations, elements with raw text, and tags with their attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""",
    re.DOTALL | re.IGNORECASE,
)
# Elements that end a line of text but hold no other blocks of their own.
_LINES = frozenset("p h1 h2 h3 h4 h5 h6 pre dt dd td th caption figcaption legend hr".split())
# Elements that hold blocks.
_CONTAINERS = frozenset(
    "html head body article main section div nav header footer aside form ul ol li dl table thead tbody tfoot tr"
    " blockquote figure details dialog fieldset address menu button".split()
)
_NEVER_MAIN = frozenset("head nav footer aside form dialog menu button fieldset".split())
_MAIN = frozenset(["article", "main"])
# Words in class, id and role attributes that name parts of a page beside its main text.
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo"
    " cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notification pagination"
    " popup promo related respond search share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Words that complete the name of such a part, before and after, as in "site-footer", "related-posts" or "search-form".
_OWNERS = "article block bottom entry google main post primary secondary site top wp".split()
_PIECES = (
    "area articles bar block box button buttons container form holder icons inner links list notice panel posts section signup slot"
    " trail unit wrap wrapper"
).split()
# A whole name of a part beside the main text; others that contain such a word, as "search-algorithms" or "has-sidebar", name something else.
_SIDE_NAME = re.compile(
    r"(?:(?:{})[-_:]+)*(?:{})(?:[-_:]+(?:{}))*(?:[-_:]*\d+(?:x\d+)?)?".format(
        "|".join(_OWNERS), "|".join(_SIDE_WORDS), "|".join([*_SIDE_WORDS, *_PIECES])
    )
)
# Names of a site's own header, as opposed to that of an article.
_SITE_HEADERS = frozenset(["header", "site-header"])
# Elements whose id is mostly made from their heading or term.
_ANCHORS = frozenset("section h1 h2 h3 h4 h5 h6 dt".split())
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

WORD = "word"
#: Elements without content or end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that only group others: what they hold shows in their names, not in their tag.
_PLAIN = frozenset("html body div section span".split())


def _names(tag: str, attributes: str) -> dict[str, list[str]]:
    """The names in ``class``, ``id`` and ``role`` that tell what kind of element this is."""
    given = {name.lower(): "".join(values).lower().split() for name, *values in _NAMES.findall(attributes)} if attributes else {}
    if tag in _ANCHORS or tag not in _CONTAINERS and tag not in _LINES or "section" in given.get("class", ()):
        given.pop("id", None)
    return given


def _is_side(tag: str, names: list[str], in_main: bool) -> bool:
    if tag in _NEVER_MAIN or tag == "header" and not in_main:
        return True
    if tag in _MAIN or tag in ("html", "body"):
        return False
    if tag in _CONTAINERS and not _SITE_HEADERS.isdisjoint(names) and not in_main:
        return True
    return any(_SIDE_NAME.fullmatch(name) for name in names)


class _Element(NamedTuple):
    tag: str
    #: Tags, and names after a dot, of this element and those that hold it, each once.
    around: tuple[str, ...]
    side: bool


def read_page(html: str) -> Iterator[tuple[str, str, _Element]]:
    """The texts and tags of a page in order: ``(word, text, element that holds it)`` and ``(tag, "", element)``.

    Tags that begin or end a block come as ``(tag, "\\n", element)``.
    """
    top = _Element("", (), False)
    holders, open_tags, at = [top], Counter(), 0

    def leave() -> None:
        open_tags[holders.pop().tag] -= 1

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            yield WORD, html[at : m.start()], holders[-1]
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        block = tag in _CONTAINERS or tag in _LINES
        if block:
            # Lines and inline elements left open end with their block.
            while len(holders) > 1 and holders[-1].tag not in _CONTAINERS:
                leave()
        if m[2]:
            if tag in _CONTAINERS and open_tags[tag]:
                while holders[-1].tag != tag:
                    leave()
                leave()
            elif not block and open_tags[tag] and any(h.tag == tag for h in _inline(holders)):
                while holders[-1].tag != tag:
                    leave()
                leave()
            yield "/" + tag, "\n" if block else "", holders[-1]
            continue
        holder = holders[-1]
        if tag not in _VOID:
            names = [n for own in _names(tag, m[4]).values() for n in own]
            side = holder.side or _is_side(tag, names, any(open_tags[t] for t in _MAIN))
            features = dict.fromkeys([*({tag} - _PLAIN), *(f".{n}" for n in names)])
            own = [f for f in features if f not in holder.around]
            holders.append(_Element(tag, (*holder.around, *own) if own else holder.around, side))
            open_tags[tag] += 1
        yield tag, "\n" if block else "", holders[-1]
    yield WORD, html[at:], holders[-1]


def _inline(holders: list[_Element]) -> Iterator[_Element]:
    return takewhile(lambda h: h.tag and h.tag not in _CONTAINERS, reversed(holders))


def best_run(scores: list[float]) -> tuple[int, int]:
    """``[start, end)`` of the contiguous run with the largest sum; empty if no score is positive."""
    best = total = 0.0
    start, found = 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The main text of a page, one line per block.

    ``weights`` has what every word scores as ``word``, and what an element adds
    by its tag and, after a dot, by each of its names. A token scores 1 at most, a
    tag as a word in its place would but never above ``TAG_SCORE``.
    """
    lines: list[list[str]] = [[]]
    scores: list[float] = []
    places: list[int] = []
    known: dict[tuple[str, ...], float] = {}
    for kind, text, element in read_page(html or ""):
        if text == "\n" and kind != WORD and lines[-1]:
            lines.append([])
        if element.side:
            continue
        if element.around not in known:
            known[element.around] = max(-1.0, min(1.0, weights[WORD] + sum(weights.get(f, 0.0) for f in element.around)))
        score = known[element.around]
        if kind != WORD:
            scores.append(min(TAG_SCORE, score))
            places.append(-1)
            if kind == "br":
                lines[-1].append(" ")
            continue
        if score > 0:
            lines[-1].append(text)
        scores.append(score * len(text.split()))
        places.append(len(lines) - 1 if score > 0 else -1)
    start, end = best_run(scores)
    chosen = [line for line in places[start:end] if line >= 0]
    if not chosen:
        return ""
    found = (" ".join(unescape("".join(parts)).split()) for parts in lines[chosen[0] : chosen[-1] + 1])
    return "\n".join(line for line in found if line)


def _count_words(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words by the elements around them and by whether they are main text."""
    words: Counter = Counter()
    for html in (h for part in parts for h in part["html"]):
        for kind, text, element in read_page(html):
            if kind == WORD and (n := len(text.split())):
                inside = not _MAIN.isdisjoint(element.around)
                if not (inside and element.side):
                    words[element.around, inside] += n
    rows = [([f for f in around if f not in _MAIN], float(inside), n) for (around, inside), n in words.items()]
    yield pd.DataFrame(rows, columns=["around", "label", "words"])


def fit_weights(labelled: DataFrame) -> dict[str, float]:
    """Weights of words, tags and names from pages ``html`` whose markup labels the main text as ``article`` or ``main``.

    The labelling elements themselves are hidden from the model, so that pages
    without them are read as well; where a page has them, they add ``LABEL_WEIGHT``.
    Main text and the rest weigh the same. Without labelled words, only the
    elements known beforehand are told apart.
    """
    counted = labelled.select("html").mapInPandas(_count_words, "around array<string>, label double, words long")
    counted = settled(counted.groupBy("around", "label").agg(F.sum("words").alias("words")))
    totals = dict(counted.groupBy("label").agg(F.sum("words")).collect())
    labels = dict.fromkeys(_MAIN, LABEL_WEIGHT)
    if len(totals) < 2 or counted.where("size(around) > 0").isEmpty():
        return {**labels, WORD: 1.0}
    share = F.col("words") / F.when(F.col("label") == 1, totals[1.0]).otherwise(totals[0.0])
    counted = counted.withColumn("share", share)
    elements = CountVectorizer(inputCol="around", outputCol="elements", binary=True).fit(counted)
    learner = LogisticRegression(featuresCol="elements", weightCol="share", regParam=REGULARISATION, standardization=False)
    model = learner.fit(elements.transform(counted))
    learned = dict(zip(elements.vocabulary, map(float, model.coefficients), strict=True))
    # A word with nothing telling around it counts as text.
    return {**learned, **labels, WORD: max(0.5, model.intercept)}


def labelled_sample(pages: DataFrame, rows: int = LABELLED_PAGES) -> DataFrame:
    """About ``rows`` of the pages that label their main text (all, if there are fewer), always the same ones."""
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)\b")).select("html")
    share = min(1.0, rows / max(1, marked.count()))
    return marked.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))


def with_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Each row of ``pages`` as a struct ``page``, with the ``text`` extracted from its ``html``."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda page: main_text(page, weights))

    return pages.select(F.struct("*").alias("page"), extract(F.coalesce("html", F.lit(""))).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = with_main_text(pages, fit_weights(labelled_sample(pages)))
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
