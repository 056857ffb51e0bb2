"""Main text of web pages: the article without the page around it.

The standard library's parser streams a page's events, from which every block
of text becomes one line with the number of tags in it.  Lines of running text
have many characters for each tag; menus and link lists have few.  These
ratios are smoothed with a Gaussian along the page, so that a short paragraph
between long ones counts with them, and lines above a threshold form the
content cluster.  The smallest element that holds the whole cluster is the
article, and all of its lines are kept in page order, short ones too.  An
``article`` or ``main`` element that holds nearly all of the cluster sets the
article's edges instead.

Elements that are never part of an article (menus, page headers and footers,
sidebars, forms, scripts, adverts, notices, reader comments) are left out by
their tag, role, class or id.  A form, role, class or id alone does not leave out
an element that holds the page's article or nearly all of its running text: it
then belongs to the page's layout.
"""

import math
import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 1.0
NEARLY_ALL = 0.8
# Elements nested deeper than this end blocks but are no candidates for the article's element.
MAX_DEPTH = 256

# Elements whose text is not part of an article.
_DROPPED = frozenset(
    "aside button canvas datalist dialog footer iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
# Elements that hold blocks, and so can be the article's element.
_HOLDERS = frozenset("article body div form header main section table td ul ol dl blockquote figure details".split())
# Elements that begin and end a block without holding others.
_BREAKS = frozenset(
    "address caption center dd dt figcaption h1 h2 h3 h4 h5 h6 head hr html li p pre summary tbody tfoot th thead tr".split()
)
# Holders that are part of an article rather than all of it.
_PARTS = frozenset("table ul ol dl blockquote figure details".split())
# Words in a class, id or role that mark an element as something other than the article; "has-sidebar" does not.
_MARKED = re.compile(
    r"(?<![a-z])(?<![^a-z]has[-_])(?<![^a-z]no[-_])(?<![^a-z]with[-_])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promotion|related|share|sharing|sidebar|"
    r"social|sponsor|sponsored|subscribe|widget)(?![a-z])"
)
_ARTICLE = frozenset(("article", "main"))


class _Lines(HTMLParser):
    """Collects the lines of one page: (text, tags in it, the numbers of the elements that hold it)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool, tuple[int, ...]]] = [("", False, (0,))]
        self.parts: list[str] = []
        self.tags = 1
        self.articles: set[int] = set()
        self.marked: set[int] = set()
        self.holders: dict[int, str] = {0: ""}
        self.elements = 0
        self.too_deep = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` sections of any kind, as browsers do; the standard parser stops at unknown ones."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append((text, self.tags, self.open[-1][2]))
            self.parts = []
        self.tags = 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DROPPED or tag in _HOLDERS:
            self.end_line()
            if len(self.open) > MAX_DEPTH and tag not in _DROPPED:
                self.too_deep += 1
                return
            _, dropped, path = self.open[-1]
            named = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role")) if attrs else ""
            inside = not self.articles.isdisjoint(path)
            dropped = dropped or tag in _DROPPED or tag == "header" and not inside
            self.elements += 1
            self.holders[self.elements] = tag
            if tag == "form" or named and tag not in _ARTICLE and tag != "body" and _MARKED.search(f" {named}"):
                self.marked.add(self.elements)
            if tag in _ARTICLE and not dropped:
                self.articles.add(self.elements)
            self.open.append((tag, dropped, (*path, self.elements)))
        elif tag in _BREAKS:
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _DROPPED or tag in _HOLDERS:
            self.end_line()
            if self.too_deep and tag not in _DROPPED:
                self.too_deep -= 1
                return
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    del self.open[depth:]
                    break
        elif tag in _BREAKS:
            self.end_line()
        self.tags += 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def _smoothed(ratios: list[float], spread: float) -> list[float]:
    """Each ratio's Gaussian mean over its neighbours."""
    reach = math.ceil(3 * spread)
    weights = [math.exp(-((d / spread) ** 2) / 2) for d in range(-reach, reach + 1)]
    out = []
    for i in range(len(ratios)):
        low, high = max(0, i - reach), min(len(ratios), i + reach + 1)
        near = weights[low - i + reach : high - i + reach]
        out.append(sum(w * r for w, r in zip(near, ratios[low:high], strict=True)) / sum(near))
    return out


def _cluster(lines: list[tuple[str, int, tuple[int, ...]]], spread: float) -> tuple[dict[int, int], list[tuple[int, ...]]]:
    """Characters of the content cluster in every element, and the paths of its lines that are dense by themselves."""
    ratios = [len(text) / tags for text, tags, _ in lines]
    smooth = _smoothed(ratios, spread)
    threshold = sum(smooth) / len(smooth) / 2
    weight: dict[int, int] = {}
    dense = []
    for (text, _, path), own, ratio in zip(lines, ratios, smooth, strict=True):
        if ratio >= threshold:
            for element in path:
                weight[element] = weight.get(element, 0) + len(text)
            if own >= threshold:
                dense.append(path)
    return weight, dense


def _around_text(parser: _Lines) -> set[int]:
    """The elements that hold nearly all text of the page's ``article`` or ``main`` element, or of a page without one.

    It is the one with most text of its own.  One inside a marked element, as
    reader comments are, needs far more text than the others.
    """
    own: dict[tuple[int, ...], list[tuple[int, tuple[int, ...]]]] = {}
    for text, _, path in parser.lines:
        inner = max((i for i, e in enumerate(path) if e in parser.articles), default=0)
        own.setdefault(path[: inner + 1], []).append((len(text), path))

    def rank(place: tuple[int, ...]) -> tuple[bool, float]:
        share = 1 if parser.marked.isdisjoint(place) else 1 - NEARLY_ALL
        return len(place) > 1, share * sum(size for size, _ in own[place])

    held: dict[int, int] = {}
    for size, path in own[max(own, key=rank)]:
        for element in path:
            held[element] = held.get(element, 0) + size
    return {element for element, size in held.items() if size >= NEARLY_ALL * held[0]}


def article_blocks(html: str | None, spread: float = SPREAD) -> list[str]:
    """The blocks of a page's main text in page order, with white space collapsed; none for null or empty pages."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return []
    if parser.marked:
        left_out = parser.marked - _around_text(parser)
        lines = [line for line in lines if left_out.isdisjoint(line[2])]
        if not lines:
            return []
    weight, dense = _cluster(lines, spread)
    shared = [e for e in dense[0] if all(e in path for path in dense)] if dense else [0]
    parts = [i for i, e in enumerate(shared) if parser.holders[e] in _PARTS]
    cell = parser.holders[shared[-1]] == "td" and len(dense) > 1
    article = shared[-1] if cell or not parts else shared[parts[0] - 1]
    tagged = [e for e in parser.articles if weight.get(e, 0) >= NEARLY_ALL * weight.get(article, 0)]
    if tagged:
        article = max(tagged, key=lambda e: (weight.get(e, 0), -e))
    return [text for text, _, path in lines if article in path]


def extract_text(
    pages: DataFrame, key: str = "page_id", html: str = "html", carry: Sequence[str] = (), spread: float = SPREAD
) -> DataFrame:
    """(key, columns in ``carry``, text) of every page: the blocks of its main text, joined by an empty line.

    Null and empty pages, and pages without an article, give an empty text.
    Repeated rows are treated alike; columns not named are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(article_blocks(page.as_py(), spread)) for page in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], [*names, "text"])

    names = [key, *carry]
    rows = pages.select(F.col(html).alias("_html"), *names)
    kinds = [f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in names]
    return rows.mapInArrow(run, ", ".join([*kinds, "text string"]))
