"""Main text of web pages by removing each site's template.

A site repeats its menus, notices and footers on many pages. Every element outside a page's
marked article is hashed with all it holds, the hashes are counted per host, and elements
that recur across many different pages are deleted. Menus often list other links on
every page, and boxes beside an article other teasers. So elements that are mostly links, and
named ones on pages with an article, also count by their tags and names alone.

What a page marks as its article (`article`, `main`) is never a template, however often its
paragraphs recur. Beside it only paragraphs can carry on the story. Elements that
declare themselves as menus, adverts, forms, comments and the like go everywhere, so hosts
with few pages are clean as well; the article and what is around it never do.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.text_batches import bounded, text_slices
from campuslake.session import work_dir

# A quote opens a value only after an equals sign; anywhere else it is a letter like any other.
TAG = re.compile(r"""<!--|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^=>]++|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""")
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title iframe noscript xmp noframes template".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre search section summary table tbody td tfoot th"
    " thead tr ul caption".split()
)
# Opening one of these ends an open element of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
DROPPED = set("head nav footer aside form button select dialog menu search svg object canvas audio video".split()) | RAW
# Beside a marked article, text inside these may belong to the story.
STORY = {"p", "blockquote", "pre"}
# Names in class, id or role that declare an element to be something other than the text,
DECLARED = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice"
    " alert popup modal newsletter subscribe sidebar complementary menu navbar nav navigation breadcrumb breadcrumbs"
    " pagination search comment comments disqus replies social share sharing related footer contentinfo".split()
)
# also with these words beside them: `share-buttons`, but not `market-share`.
NEUTRAL = set(
    "area bar block body box btn button buttons container content form header icon icons inner item items link links list main"
    " module outer panel post posts row section slot text thread top bottom left right unit widget wrap wrapper".split()
)
# Names of a reader's comment or a list of them, unlike those of an article open to comments.
COMMENT = re.compile(r"(?:^|\s)comments?(?:[-_](?:\d+|area|body|content|item|list|section|text|thread))?(?!\S)")


def declares(names: str, header: bool) -> bool:
    """Whether one of the names consists of words for furniture; numbers count as neutral."""
    for name in names.split():
        words = {word for word in re.split(r"[_-]+", name) if word and not word.isdigit()}
        if not words.isdisjoint(DECLARED) and words <= DECLARED | NEUTRAL or header and "header" in words and words <= NEUTRAL:
            return True
    return False


class Page:
    """Text blocks of one page, and its elements with what they hold.

    Reading takes time in proportion to the source, however tags are nested or left open.
    """

    def __init__(self, source: str) -> None:
        self.parents, self.names, self.said = [-1], [""], [""]
        self.dropped, self.main = [False], [False]
        # The innermost article, main or comment around each element, whether its names
        # declare it to be something else, and how many such elements it is in.
        self._part, self._declared, self._depth = [""], [False], [0]
        self._marks: dict[str, list[int]] = {"article": [], "main": []}
        # Text with its element; None ends a block.
        self._pieces: list[tuple[int, str | None]] = []
        self._stack, self._open_names = [0], Counter()
        self._read(source)
        self._drop_declared()

    def _flush(self) -> None:
        if self._pieces and self._pieces[-1][1] is not None:
            self._pieces.append((self._stack[-1], None))

    def _read(self, source: str) -> None:
        at, last = 0, source.rfind(">") + 1
        while tag := TAG.search(source, at, last):
            self._text(source[at : tag.start()])
            at = tag.end()
            if tag[0] == "<!--":
                end = source.find("-->", at)
                at = end + 3 if end >= 0 else len(source)
                continue
            name = (tag[2] or "").lower()
            if not name:
                continue
            if name in BLOCKS:
                self._flush()
            if tag[1]:
                self._close(name)
            elif name in VOID:
                self._text(" ")
            else:
                if name in BLOCKS:
                    self._close("p")
                if self.names[self._stack[-1]] in ENDS.get(name, ()):
                    self._close(self.names[self._stack[-1]])
                self._open(name, tag[3])
                if name in RAW:
                    end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(source, at)
                    at = end.end() if end else len(source)
                    self._close(name)
        self._text(source[at:])
        self._flush()

    def _text(self, text: str) -> None:
        if text and not self.dropped[self._stack[-1]]:
            self._pieces.append((self._stack[-1], text))

    def _close(self, name: str) -> None:
        """Close the innermost element of this name, if any, and all it holds."""
        while self._open_names[name]:
            closed = self.names[self._stack.pop()]
            self._open_names[closed] -= 1
            if closed == name:
                break

    def _open(self, name: str, attributes: str) -> None:
        parent = self._stack[-1]
        part, dropped = self._part[parent], self.dropped[parent] or name in DROPPED
        said: dict[str, str] = {}
        if attributes and not dropped:
            for found in ATTRIBUTE.finditer(attributes):
                if (key := found[1].lower()) in ("class", "id", "role"):
                    said.setdefault(key, (found[2] or found[3] or found[4] or "").lower())
        values = " ".join(said.values())
        marks = ""
        if name == "main" or said.get("role") == "main":
            marks = "main"
        elif part in ("", "main"):
            if values and name not in ("html", "body") and COMMENT.search(values):
                part = "comment"
            elif name == "article":
                marks = "article"
        if marks and part != "article":
            part = marks
            if not dropped:
                self._marks[marks].append(len(self.names))
        main = self.main[parent] or bool(marks)
        declared = bool(values) and not marks and name not in ("html", "body") and declares(values, not main)
        self.parents.append(parent)
        self.names.append(name)
        self.said.append(f"{said.get('class', '')} {said.get('role', '')}".strip())
        self.dropped.append(dropped or name == "header" and not main)
        self.main.append(main)
        self._part.append(part)
        self._declared.append(declared)
        self._depth.append(self._depth[parent] + declared)
        self._open_names[name] += 1
        self._stack.append(len(self.names) - 1)

    def _drop_declared(self) -> None:
        """Drop elements by their names, except those around the article.

        Of several articles, those in the fewest declared elements decide: others are
        comments or teasers in a part of the page beside them.
        """
        around = set()
        for marks in self._marks.values():
            fewest = min((self._depth[node] for node in marks), default=0)
            for node in [node for node in marks if self._depth[node] == fewest]:
                while self._depth[node] and node not in around:
                    around.add(node)
                    node = self.parents[node]
        for node, parent in enumerate(self.parents[1:], 1):
            self.dropped[node] |= self.dropped[parent] or self._declared[node] and node not in around
        self.marked = any(main and not dropped for main, dropped in zip(self.main, self.dropped, strict=True))
        if not self.marked:
            self.main = [False] * len(self.main)
        self._story = [False] * len(self.names)
        for node, parent in enumerate(self.parents[1:], 1):
            self._story[node] = self._story[parent] or self.main[node] or self.names[node] in STORY

    def blocks(self, gone: set[int]) -> Iterator[str]:
        """Text blocks in page order, without elements that are dropped or gone."""
        pieces: list[str] = []
        for node, piece in self._pieces:
            if piece is None:
                if text := " ".join("".join(pieces).split()):
                    yield text
                pieces = []
            elif not self.dropped[node] and node not in gone and (self._story[node] or not self.marked):
                pieces.append(html.unescape(piece))

    def subtrees(self) -> dict[int, set[int]]:
        """Hashes of every element with text that neither is in nor holds an article.

        From the innermost out, each element is hashed from its own text and the hashes of
        what it holds: once with all text and once with tags and names only. The second
        counts where over half of the text is in links, or the element is named and the
        page has an article elsewhere.
        """
        size = len(self.names)
        texts, inner, shapes = ([[] for _ in range(size)] for _ in range(3))
        chars, linked, holds = [0] * size, [0] * size, list(self.main)
        for node, piece in self._pieces:
            if piece and not self.dropped[node] and not self.main[node] and (text := " ".join(piece.split())):
                texts[node].append(text)
                chars[node] += len(text)
        result = {}
        for node in range(size - 1, 0, -1):
            parent, name = self.parents[node], self.names[node]
            holds[parent] |= holds[node]
            if holds[node] or not chars[node]:
                continue
            if name == "a":
                linked[node] = chars[node]
            opening = f"{name} {self.said[node]}"
            whole = xxhash.xxh64_intdigest(repr((opening, texts[node], inner[node])))
            shape = xxhash.xxh64_intdigest(repr((opening, sorted(set(shapes[node])))), 1)
            if name not in ("html", "body"):
                by_shape = 2 * linked[node] > chars[node] or self.marked and self.said[node]
                result[node] = {whole - (1 << 63), shape - (1 << 63)} if by_shape else {whole - (1 << 63)}
            inner[parent].append(whole)
            shapes[parent].append(shape)
            chars[parent] += chars[node]
            linked[parent] += linked[node]
        return result

    def text(self, templates: set[int]) -> str:
        """What remains of the page without its site's templates, in page order."""
        gone = {node for node, hashes in self.subtrees().items() if not hashes.isdisjoint(templates)} if templates else set()
        if gone:
            for node, parent in enumerate(self.parents):
                if parent in gone:
                    gone.add(node)
        return "\n\n".join(self.blocks(gone))


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(""))


def _list_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page and distinct hash."""
    for batch in text_slices(batches, "html"):
        found = [sorted(set().union(*Page(source or "").subtrees().values())) for source in batch.column("html").to_pylist()]
        rows = pa.array([i for i, hashes in enumerate(found) for _ in hashes], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("host").take(rows), batch.column("content").take(rows), pa.array([h for hashes in found for h in hashes], pa.int64())],
            names=["host", "content", "subtree"],
        )


def site_templates(listed: DataFrame, min_pages: int) -> DataFrame:
    """host and subtree of what recurs on enough different pages of a host, from the distinct listed subtrees.

    Exact copies of a page count once, or a page posted many times would erase itself. The
    number of pages doesn't grow with the host: a section's menu is on few pages of a large one.
    """
    return listed.groupBy("host", "subtree").count().where(F.col("count") >= min_pages).select("host", "subtree")


def extract_main_text(pages: DataFrame, min_pages: int = 10) -> DataFrame:
    """page_id, url and text of every page; text is empty where nothing remains.

    White space within a block becomes one space and blocks are joined by an empty line.
    A null page is empty; a null or odd url belongs to the host without a name. Templates
    are elements on at least min_pages different pages of a host.
    """
    spark = pages.sparkSession
    folder = work_dir(spark, "page-text")
    # A page is known by its host and source, so rows without an id or with a repeated one are safe.
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("content"))
    bounded(pages.select("host", "content", "html")).mapInArrow(_list_subtrees, "host string, content long, subtree long").distinct().write.parquet(
        f"{folder}/subtrees"
    )
    listed = spark.read.parquet(f"{folder}/subtrees")
    site_templates(listed, min_pages).write.parquet(f"{folder}/templates")
    # What pages hold is written first, so that the size of the file decides how they are joined to it.
    listed.join(spark.read.parquet(f"{folder}/templates"), ["host", "subtree"]).groupBy("host", "content").agg(
        F.collect_set("subtree").alias("templates")
    ).write.parquet(f"{folder}/held")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [
                Page(source or "").text(set(templates or ()))
                for source, templates in zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    found = pages.join(spark.read.parquet(f"{folder}/held"), ["host", "content"], "left")
    return bounded(found.select("page_id", "url", "html", "templates")).mapInArrow(extract, "page_id long, url string, text string")
