"""Main text of web pages, with the help of a style tree of each site.

Pages of one host share their layout. Their element trees are merged into one tree
whose nodes count, over all pages of the host, the presentations (child elements)
and contents (text) seen there. A node that looks and reads nearly the same on
every page has a low entropy and belongs to the layout; its branch is removed from
each page. Copies of a page count once: they say nothing about the layout. What an
element says about itself (navigation, adverts, comments, ...) removes it in any case.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.url_templates import split_url

# A node is layout below this share of the highest entropy that its pages could have. One
# further page that differs is assumed, so that a few equal pages do not make a layout.
LEAST_IMPORTANCE = 0.2
# Tasks that the pages of one host are spread over.
PARTS = 256

SILENT = "script|style|title|noscript|template|svg|iframe|object|select|button|textarea|canvas|audio|video"
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({SILENT})\b.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    | <(/?)([a-z][^\s/>]*)([^>]*+)>
    | <[!?/][^>]*+>""",
    re.S | re.I | re.X,
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre search section summary table tbody"
    " td tfoot th thead tr ul".split()
)
# Elements that end when the next one of a kind begins, and what keeps them apart.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, set()),
}
# Elements and words in class, id or role that mark what is not part of an article.
ASIDE_TAGS = frozenset("aside dialog footer form head menu nav search".split())
ASIDE_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar"
    " navigation menu breadcrumb breadcrumbs sidebar aside complementary footer contentinfo cookie cookies consent gdpr"
    " notice notification popup modal alert comment comments disqus replies respond related recommended share sharing"
    " social newsletter subscribe subscription login signup search pagination pager toolbar widget".split()
)
# Words that say where or what a part is; beside one of the above they leave no doubt.
PLACE_WORDS = frozenset(
    "area bar block bottom box button buttons container content desktop footer global group header icons inline inner item"
    " items left link links list local main mobile outer page panel post primary right row secondary section site slot sticky"
    " top unit wrap wrapper".split()
)
# Headers belong to the page, unless they head an article.
HEADER_WORDS = frozenset("header masthead".split())


def _digest(*parts: int | str) -> int:
    return xxhash.xxh64_intdigest("\n".join(map(str, parts)).encode("utf-8", "replace")) >> 1


def is_aside(tokens: list[str]) -> bool:
    """Whether a class, id or role says that an element is no part of an article.

    All words of a name must agree: ``site-footer`` and ``ad_slot`` do, ``share-price`` and
    ``ad-hoc`` do not.
    """
    for token in tokens:
        words = set(re.findall(r"[a-z]+", token))
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLACE_WORDS:
            return True
    return False


@dataclass(slots=True)
class Element:
    """An open element: its path as a hash, what it is, and what its text looks and reads like so far."""

    tag: str
    path: int
    aside: bool = False
    article: bool = False
    layout: bool = False
    looks: dict[int, None] = field(default_factory=dict)
    text: int = 0


class Page:
    """The text blocks of a page outside the elements of ``layout``, and its element tree.

    Every element is summed up when it ends and then counts as one part of its parent, so the work
    grows with the page, however deep its elements lie.
    """

    def __init__(self, html: str, layout: frozenset[int] = frozenset()):
        self.layout = layout
        # Element path -> hashes of its presentation and of its text.
        self.nodes: dict[int, tuple[int, int]] = {}
        self._blocks: list[tuple[bool, str]] = []  # within an article, text
        self._open = [Element("", 0)]
        self._tags: Counter[str] = Counter()
        self._text: list[str] = []
        at = 0
        for m in TOKEN.finditer(html):
            self._text.append(unescape(html[at : m.start()]))
            at = m.end()
            name = (m[3] or m[6] or "").lower()
            if name in BLOCKS:
                self._flush()
                (self._end if m[2] or m[5] else self._begin)(name, m[4] or m[7] or "")
            elif name == "br":
                self._text.append(" ")
        self._text.append(unescape(html[at:]))
        self._flush()
        self._close(1)
        root = self._open[0]
        self.content = _digest(*root.looks, root.text)

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        inner = self._open[-1]
        if text and not inner.aside:
            inner.looks[0] = None
            inner.text = _digest(inner.text, text)
            if not inner.layout:
                self._blocks.append((inner.article, text))

    def _close(self, depth: int) -> None:
        """End the elements from ``depth`` on."""
        while len(self._open) > depth:
            e = self._open.pop()
            self._tags[e.tag] -= 1
            if e.text:
                # Elements of one path are one node.
                look, text = self.nodes.get(e.path, (0, 0))
                shape = _digest(*e.looks)
                self.nodes[e.path] = (look if look == shape else _digest(look, shape) if look else shape, _digest(text, e.text))
                parent = self._open[-1]
                parent.looks[_digest(e.path, shape)] = None
                parent.text = _digest(parent.text, e.text)

    def _begin(self, name: str, attributes: str) -> None:
        if name == "hr":
            return
        if self._open[-1].tag == "p":
            self._close(len(self._open) - 1)
        ended, fence = ENDED_BY.get(name, (set(), set()))
        if any(self._tags[tag] > 0 for tag in ended):
            depth, last = len(self._open), 0
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i].tag in fence:
                    break
                if self._open[i].tag in ended:
                    last = i
            self._close(last or depth)
        tokens = sorted({t for m in LABEL.finditer(attributes) for t in "".join(filter(None, m.groups())).lower().split()})
        outer = self._open[-1]
        header = not outer.article and (name == "header" or any(not HEADER_WORDS.isdisjoint(re.findall("[a-z]+", t)) for t in tokens))
        aside = outer.aside or header or name in ASIDE_TAGS or (name != "body" and is_aside(tokens))
        # Numbers in a label tell elements apart that are of one kind.
        path = _digest(outer.path, name, *sorted({w for t in tokens for w in re.findall("[a-z]+", t)}))
        self._open.append(Element(name, path, aside, outer.article or name in ("article", "main"), outer.layout or path in self.layout))
        self._tags[name] += 1

    def _end(self, name: str, _: str) -> None:
        if self._tags[name] > 0:
            self._close(next(i for i in range(len(self._open) - 1, 0, -1) if self._open[i].tag == name))

    def text(self) -> str:
        """The blocks, a line each; only those of an article or main element, if one has text."""
        chosen = [text for article, text in self._blocks if article] or [text for _, text in self._blocks]
        return "\n".join(chosen)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (host, page.content, node, kind, value)
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())
            for page in [Page(html or "")]
            for node, values in page.nodes.items()
            for kind, value in enumerate(values)
        ]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 5
        names = ["host", "content", "node", "kind", "value"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        htmls, layouts = batch.column("html").to_pylist(), batch.column("layout").to_pylist()
        texts = [Page(html or "", frozenset(layout or ())).text() for html, layout in zip(htmls, layouts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )


def site_layout(pages: DataFrame) -> DataFrame:
    """``(host, layout)``: the element paths of each host that hold its layout.

    ``pages`` has ``host`` and ``html``. Importance is the larger of the entropies of
    presentation and content, relative to that of pages that all differ. Pages with the
    same content count as one.
    """
    values = pages.mapInArrow(_nodes, "host string, content bigint, node bigint, kind int, value bigint").distinct()
    counts = values.groupBy("host", "node", "kind", "value").count()
    sums = counts.groupBy("host", "node", "kind").agg(
        F.sum("count").alias("pages"), F.sum(F.col("count") * F.log("count")).alias("weighted")
    )
    more = F.col("pages") + 1
    importance = 1 - F.col("weighted") / more / F.log(more)
    return (
        sums.groupBy("host", "node")
        .agg(F.max(importance).alias("importance"))
        .filter(F.col("importance") < LEAST_IMPORTANCE)
        .groupBy("host")
        .agg(F.collect_list("node").alias("layout"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the main text of every page, one block to a line.

    Character references are decoded and white space within a block becomes one space.
    If an article or main element of a page has text, only that counts. ``pages`` needs
    ``page_id``, ``url`` and ``html``; further columns are ignored. A null or empty
    page has an empty text; pages without a host share one style tree.
    """
    own = pages.select("page_id", "url", split_url(F.col("url"))[0].alias("host"), "html")
    layout = site_layout(own.select("host", "html"))
    # One host may have a large share of all pages: they spread over many tasks, and the
    # short list of its layout goes to each.
    layout = layout.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    own = own.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).cast("int"))
    return own.join(layout, ["host", "part"], "left").select("page_id", "url", "html", "layout").mapInArrow(
        _texts, f"page_id {dict(own.dtypes)['page_id']}, url string, text string"
    )
