"""Main text of a web page by its density of text over tags.

A page is read as a stream of parser events and cut into lines, one for each
block of text.  Each line's ratio of characters to tags is smoothed over its
neighbours, and a threshold splits the lines into dense and sparse ones.  The
element that holds the dense lines is the content region; all its lines are
kept, short ones too, but for menus, forms, adverts, comments and the like.
These are told by their tags, or by names, which count only as long as there is
an article beside them: a layout "with sidebar" may hold the whole page.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold a piece of text, never a part of the page.
BLOCKS = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figure figcaption address tr".split())
#: Elements that never hold the article.
ASIDE = frozenset(
    "head title script style noscript template svg canvas iframe object nav footer aside form button select option "
    "textarea dialog menu".split()
)
#: Words in a class, id or role that mark such an element.
ASIDE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|breadcrumbs?|masthead|footer|"
    r"sidebar|widget|related|share|sharing|social|cookies?|consent|notice|notification|alert|newsletter|subscribe|signup|"
    r"login|popup|modal|comments?|disqus|replies|complementary|contentinfo|search)(?:$|[^a-z])"
)
#: An open element that one of these begins to follow ends first.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
#: Reach of the smoothing in lines.
SIGMA = 1.5
#: Share of all dense text that the content region must hold.
REGION_SHARE = 0.8


def _named_aside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role marks an element as beside the article; for a piece of text it must be the whole name."""
    names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value).lower()
    if tag not in BLOCKS or tag in ("ul", "ol", "dl", "figure"):
        return bool(ASIDE_NAMES.search(names))
    return any(map(ASIDE_NAMES.fullmatch, names.split()))


class _Lines(HTMLParser):
    """Cuts a page into lines: text, number of tags, enclosing parts of the page, and those of them beside the article.

    Part 0 stands for what a tag puts beside the article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...], frozenset[int]]] = []
        self.open: list[tuple[str, int, frozenset[int]]] = [("", 0, frozenset())]
        self.articles: set[int] = set()
        self.text: list[str] = []
        self.tags = self.elements = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, tuple(x[1] for x in self.open if x[0] not in BLOCKS), self.open[-1][2]))
            self.tags = 0
        self.text = []

    def end_element(self, names: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of one of these names, unless one of ``within`` lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in names:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            if self.open[-1][0] != "button":
                self.end_element(("p",), ("table", "td", "article", "section", "div"))
            if tag in CLOSES:
                self.end_element(CLOSES[tag], ("ul", "ol", "dl", "table"))
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        self.elements += 1
        beside = self.open[-1][2]
        if tag in ASIDE or any(name == "hidden" for name, _ in attrs) or tag == "header" and not any(x[0] in ("article", "main") for x in self.open):
            beside = beside | {0}
        elif tag not in ("html", "body", "article", "main") and _named_aside(tag, attrs):
            beside = beside | {self.elements}
        self.open.append((tag, self.elements, beside))
        if tag in ("article", "main"):
            self.articles.add(self.elements)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        self.end_element((tag,), () if tag not in INLINE | {"p", "li"} else ("article", "section", "div", "td"))

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def smoothed(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian mean of each value and its neighbours."""
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    middle = slice(len(reach) // 2, len(reach) // 2 + len(values))
    return np.convolve(values, kernel)[middle] / np.convolve(np.ones(len(values)), kernel)[middle]


def _aside_parts(parser: _Lines, sizes: np.ndarray) -> set[int]:
    """Parts of the page beside the article.

    If all articles lie in parts that are named so, or there is none, a part
    that holds most of the text is not beside it, whatever its name.
    """
    held: dict[int, float] = {0: 0.0}
    text, beyond_names = 0.0, False
    for size, (_, _, elements, beside) in zip(sizes, parser.lines):
        if 0 not in beside:
            text += size
            beyond_names = beyond_names or not beside and not parser.articles.isdisjoint(elements)
            for part in beside:
                held[part] = held.get(part, 0) + size
    return {part for part, size in held.items() if not part or beyond_names or size < REGION_SHARE * text}


def extract(html: str | None) -> str:
    """The article of a page, a line for each block of text; empty for a null, an empty page or one without text."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(CUT_TAG.sub("", html))
    parser.close()
    parser.end_line()
    sizes = np.array([len(text) for text, *_ in parser.lines], dtype=float)
    aside = _aside_parts(parser, sizes)
    inside = np.array([not beside & aside for *_, beside in parser.lines], dtype=bool)
    if not inside.any():
        return ""
    lines = [line for line, kept in zip(parser.lines, inside) if kept]
    ratios = smoothed(sizes / [max(1, tags) for _, tags, *_ in parser.lines])
    dense = inside & (ratios >= min(ratios.std(), ratios[inside].max()))
    held: dict[int, float] = {}
    for i in np.flatnonzero(dense):
        for element in parser.lines[i][2]:
            held[element] = held.get(element, 0) + sizes[i]
    region = max(element for element, size in held.items() if size >= REGION_SHARE * sizes[dense].sum())
    path = next(elements for _, _, elements, _ in lines if region in elements)
    everything = max(element for element, size in held.items() if size == sizes[dense].sum())
    region = max((element for element in path if element <= region and element in parser.articles), default=everything)
    return "\n".join(text for text, _, elements, _ in lines if region in elements)


def main_text(html: Column | str) -> Column:
    """The article of each page as a column; see ``extract``."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py()) for page in pages], pa.string())

    return texts(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = read_table(spark, base_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
