"""Main text of web pages, with each site's template removed.

What a site repeats around its articles (menus, notices, footers) shows up as
equal element subtrees on many of its pages. Every subtree outside the marked
article is hashed, the hashes are counted per host over all pages, and subtrees
that recur on many pages of their host are deleted with all they hold. Pages
with the same text count once, so copies of a page are no template. Regions
that say by their tag, role or class that they are not part of the article are
left out as well, for pages whose menus or adverts vary.

Paragraphs inside ``article`` and ``main`` may recur, as licence lines do, and
are always kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postlens.runtime import materialise

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section select "
    "summary table tbody td tfoot th thead title tr ul".split()
)
ARTICLE = frozenset(("article", "main"))
# Elements that never hold article text, and those that do so only inside an article.
CHROME = frozenset(
    "aside button dialog footer form head iframe nav noscript object script select style svg template textarea title".split()
)
OUTER_CHROME = frozenset(("header",))
# Roles, and words of a class or id, that name something other than the article.
READERS = frozenset("comment comments disqus".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

PARSED = "page_id long, url string, blocks array<struct<text: string, within: array<long>>>, subtrees array<long>"


class _Element:
    def __init__(self, tag: str, label: str, article: bool, chrome: bool, readers: bool, first: int):
        self.tag, self.article, self.chrome, self.readers, self.first = tag, article, chrome, readers, first
        self.parts = [tag, label]


class _Page(HTMLParser):
    """Collects text blocks, and for those outside an article the subtrees around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = [_Element("", "", False, False, False, 0)]
        self.begun = False
        self.pending: list[str] = []
        self.blocks: list[tuple[str, list[int], bool]] = []
        self.subtrees: set[int] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self._end_block()
            self._close("p", within=BLOCK - {"p"})
            if tag in ("li", "option", "tr", "td", "th", "dt", "dd"):
                self._close(tag, within=("ul", "ol", "select", "table", "tr", "dl"))
        elif tag == "br":
            self.pending.append(" ")
        if tag in VOID:
            return
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        label = f"{named.get('class', '')} {named.get('id', '')}".lower()
        names = set(re.split(r"[\s_-]+", label))
        around = self.open[-1]
        readers = around.readers or not READERS.isdisjoint(names)
        # The page's first article ends menus and adverts that were never closed.
        opens = tag in ARTICLE and not self.begun and not readers
        self.begun |= opens
        article = around.article or tag in ARTICLE
        chrome = (
            readers
            or (around.chrome and not opens)
            or tag in CHROME
            or (tag in OUTER_CHROME and not article)
            or named.get("role", "").lower() in ROLES
            or not NAMES.isdisjoint(names)
        )
        self.open.append(_Element(tag, label, article, chrome, readers, len(self.blocks)))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        around = self.open[-1]
        if not around.chrome:
            self.pending.append(data)
        elif not around.article:
            around.parts.extend(data.split())

    def close(self) -> None:
        # A page may be cut off in the middle of a tag, which is not text.
        cut = re.search(r"<[/!?a-zA-Z][^<>]*\Z", self.rawdata)
        if cut and not self.cdata_elem:
            self.rawdata = self.rawdata[: cut.start()]
        super().close()
        self._end_block()
        while len(self.open) > 1:
            self._pop()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pending).split())
        self.pending.clear()
        if text:
            around = self.open[-1]
            if not around.article:
                around.parts.append(text)
            self.blocks.append((text, [], not around.article))

    def _close(self, tag: str, within: frozenset[str] | tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag`` and all in it, unless one of ``within`` is nearer."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                while len(self.open) > i:
                    self._pop()
                return
            if self.open[i].tag in within:
                return

    def _pop(self) -> None:
        done = self.open.pop()
        if done.article:
            return
        digest = xxh64_intdigest("\0".join(done.parts)) - (1 << 63)
        self.open[-1].parts.append(str(digest))
        self.subtrees.add(digest)
        for _, within, deletable in self.blocks[done.first :]:
            if deletable:
                within.append(digest)


def parse(html: str | None) -> tuple[list[tuple[str, list[int]]], set[int]]:
    """Text blocks with the hashes of the subtrees around them, and all subtree hashes.

    Blocks in an article have no subtrees around them that could be deleted.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    return [(text, within) for text, within, _ in page.blocks], page.subtrees


def _parsed(pages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parse(html.as_py()) for html in batch.column(2)]
            blocks = [[{"text": t, "within": w} for t, w in blocks] for blocks, _ in found]
            kind = pa.list_(pa.struct([("text", pa.string()), ("within", pa.list_(pa.int64()))]))
            yield pa.record_batch(
                [
                    *batch.columns[:2],
                    pa.array(blocks, kind),
                    pa.array([list(s) for _, s in found], pa.list_(pa.int64())),
                ],
                names=["page_id", "url", "blocks", "subtrees"],
            )

    narrow = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return narrow.mapInArrow(run, PARSED)


def template_subtrees(
    parsed: DataFrame, least_pages: int = 5, least_share: float = 0.02, enough_pages: int = 50
) -> DataFrame:
    """``host, subtree`` of the subtrees on at least so many, and such a share, of a host's pages.

    ``enough_pages`` are enough on a host of any size. Pages of a host with the
    same ``content`` count once.
    """
    distinct = F.count_distinct("content")
    pages = parsed.groupBy("host").agg(distinct.alias("pages"))
    uses = (
        parsed.select("host", "content", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(distinct.alias("uses"))
        .where(F.col("uses") >= least_pages)
    )
    needed = F.least(F.col("pages") * least_share, F.lit(enough_pages))
    return uses.join(pages, "host").where(F.col("uses") >= needed).select("host", "subtree")


def main_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.02) -> DataFrame:
    """``page_id, url, text`` of every page: its blocks in page order, one per line.

    White space within a block becomes one space. A NULL or empty page has an
    empty text. Pages without a URL count as one host. Pages whose blocks all
    lie in an article are settled once parsed; only the others are joined with
    their host's template.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1), F.lit(""))
    added = {"host": F.lower(host), "content": F.xxhash64("blocks.text"), "row": F.monotonically_increasing_id()}
    parsed = materialise(_parsed(pages).withColumns(added), "parsed")
    loose = F.exists("blocks", lambda b: F.size(b["within"]) > 0)
    unsettled = parsed.where(loose)
    around = unsettled.select(
        "row", "host", F.explode(F.array_distinct(F.flatten("blocks.within"))).alias("subtree")
    )
    template = template_subtrees(parsed, least_pages, least_share)
    gone = around.join(template, ["host", "subtree"]).groupBy("row").agg(F.collect_list("subtree").alias("gone"))
    none = F.array().cast("array<long>")
    cleaned = unsettled.join(gone, "row", "left").withColumn(
        "blocks",
        F.filter("blocks", lambda b: ~F.arrays_overlap(b["within"], F.coalesce("gone", none))),
    )
    settled = parsed.where(~loose)
    both = settled.select("page_id", "url", "blocks").union(cleaned.select("page_id", "url", "blocks"))
    return both.select("page_id", "url", F.array_join("blocks.text", "\n").alias("text"))
