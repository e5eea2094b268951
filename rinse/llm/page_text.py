"""Main text of web pages: site templates are found by counting element subtrees for each host.

Parts that a page itself marks as something else (navigation, adverts, forms and
the like) are left out first. What remains is cut into blocks; every element
above them is hashed with all it holds, and subtrees that most of a host's pages
share are its template and go too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinse.llm.urls import url_host
from rinse.session import materialize

#: Elements whose content is never main text.
SKIPPED = frozenset(
    "script style noscript template title nav menu aside footer form button select textarea input iframe object svg canvas dialog".split()
)
#: Classes, ids and roles that mark a part as something else than main text.
MARKS = frozenset(
    "ad ads advert advertisement advertisements sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs header masthead "
    "footer sidebar aside complementary contentinfo cookie cookies consent notice notices alert popup modal newsletter subscribe "
    "comment comments respond replies disqus share sharing social related widget".split()
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figure figcaption table caption thead tbody tfoot tr td th "
    "div section article main header address details summary hr body html".split()
)
#: Elements that hold the page or name a part of it; such marks don't speak of their text.
FRAMES = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
_CELLS = frozenset(("td", "th"))
_SECTIONS = frozenset("caption thead tbody tfoot".split())
#: Open elements whose end tag may be left out before a start tag.
ENDED = (
    {name: frozenset(("p",)) for name in BLOCKS | frozenset("nav menu aside footer form dialog".split())}
    | {"li": frozenset(("li", "p")), "dt": frozenset(("dt", "dd", "p")), "dd": frozenset(("dt", "dd", "p"))}
    | {"td": _CELLS, "th": _CELLS, "tr": _CELLS | {"tr"}}
    | {name: _CELLS | {"tr"} | _SECTIONS for name in _SECTIONS}
)
_IN_TABLE = _CELLS | {"tr"} | _SECTIONS
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)(?:>|\Z)", re.S
)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|\Z)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def _set_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in SKIPPED or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    marks = {w for m in _MARK.findall(attributes) for w in "".join(m).lower().split()} if name not in FRAMES else set()
    return not marks.isdisjoint(MARKS) or bool(_HIDDEN.search(attributes))


def _first_ended(names: list[str], name: str, closing: bool) -> int:
    """Index of the outermost of the open elements ``names`` that a tag ends; their number if it ends none."""
    first = len(names)
    ended = () if closing else ENDED.get(name, ())
    if closing or ended:
        for k in range(len(names) - 1, -1, -1):
            if closing:
                if names[k] == name:
                    return k
            elif names[k] in ended:
                first = k
            elif names[k] == "table" or (names[k] in BLOCKS and name not in _IN_TABLE):
                break
    return first


class PageBlocks:
    """Blocks of text outside the parts set aside, and the subtrees they lie in.

    ``subtrees`` holds (hash, first block, end) for each element with text. If
    the page has an ``article`` or ``main`` element, only blocks inside one count.
    """

    def __init__(self, page: str | None):
        self.blocks: list[str] = []
        self.subtrees: list[tuple[int, int, int]] = []
        inside: list[bool] = []
        text: list[str] = []
        open_: list[tuple[str, int]] = []  # element and its first block
        names: list[str] = []  # open elements, then those of the part being set aside
        page = page or ""
        at, articles = 0, 0

        def close_block() -> None:
            words = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if words:
                self.blocks.append(words)
                inside.append(articles > 0)

        def close_element() -> None:
            nonlocal articles
            name, first = open_.pop()
            names.pop()
            articles -= name in ("article", "main")
            if len(self.blocks) > first:
                held = "\0".join([name, *self.blocks[first:]])
                self.subtrees.append((xxhash.xxh64_intdigest(held.encode("utf-8", "replace")) - (1 << 63), first, len(self.blocks)))

        while found := _TAG.search(page, at):
            skipping = len(names) > len(open_)
            if not skipping:
                text.append(page[at : found.start()])
            at = found.end()
            closing, name, attributes = found[1], (found[2] or "").lower(), found[3] or ""
            if not name:
                continue
            empty = name in VOID or attributes.endswith("/")
            if name in RAW and not closing:  # markup inside is plain text
                if not empty:
                    if not skipping:
                        close_block()
                    end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                    at = end.end() if end else len(page)
                continue
            ended = _first_ended(names, name, bool(closing))
            if skipping:
                if ended > len(open_):
                    del names[ended:]
                    if not closing and not empty:
                        names.append(name)
                    continue
                del names[len(open_) :]
                if closing and ended == len(open_):
                    continue
            if name == "br":
                text.append(" ")
            if name in BLOCKS:
                close_block()
            aside = not closing and _set_aside(name, attributes, articles > 0)
            if aside and empty:
                continue
            if aside:
                close_block()
            if aside or name in BLOCKS:
                while len(open_) > ended:
                    close_element()
            if aside:
                names.append(name)
            elif name in BLOCKS and name not in VOID and not closing:
                open_.append((name, len(self.blocks)))
                names.append(name)
                articles += name in ("article", "main")
        if len(names) == len(open_):
            text.append(page[at:])
        close_block()
        while open_:
            close_element()
        self.kept = inside if any(inside) else [True] * len(self.blocks)

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """Blocks in page order, two line breaks apart, without the subtrees in ``template``."""
        kept = list(self.kept)
        for subtree, first, end in self.subtrees:
            if subtree in template:
                kept[first:end] = [False] * (end - first)
        return "\n\n".join(b for b, k in zip(self.blocks, kept) if k)


def site_templates(pages: DataFrame, min_pages: int = 10, min_share: float = 0.5) -> DataFrame:
    """(host, template): hashes of the subtrees that recur across a host's pages.

    A subtree counts as template if at least ``min_pages`` pages of the host and
    ``min_share`` of them hold it. Pages with the same main text count once, so
    that an article published many times isn't taken for template.
    """

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for host, page in zip(rows["host"], rows["html"]):
                blocks = PageBlocks(page)
                whole = xxhash.xxh64_intdigest(blocks.text().encode("utf-8", "replace")) - (1 << 63)
                found += [(host, whole, s) for s in {0, *(s for s, _, _ in blocks.subtrees)}]
            yield pd.DataFrame(found, columns=["host", "page", "subtree"])

    # Subtree 0 stands for the page itself, so that its count is the host's number of pages.
    found = pages.select(url_host(F.col("url")).alias("host"), "html").mapInPandas(subtrees, "host string, page bigint, subtree bigint")
    # Signatures are spread by page first: a host with a third of all pages is counted by many tasks.
    counts = found.distinct().groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    counts = materialize(counts)
    hosts = counts.where("subtree = 0").select("host", F.col("pages").alias("of"))
    recurring = counts.where("subtree != 0").join(hosts, "host").where(F.col("pages") >= min_share * F.col("of"))
    return recurring.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.5) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``; NULL and empty pages give an empty text.

    Repeated rows each give a row. Pages without a host share the empty one.
    Other columns are not read.
    """
    templates = materialize(site_templates(pages, min_pages, min_share))

    @F.pandas_udf("string")
    def main_text(pages: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([PageBlocks(p).text(frozenset(() if t is None else t.tolist())) for p, t in zip(pages, templates)], dtype=object)

    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    if templates.isEmpty():  # nothing to look up, so the pages need no join
        rows = rows.withColumn("template", F.lit(None).cast("array<bigint>"))
    else:
        rows = rows.join(templates, "host", "left")
    return rows.select("page_id", "url", main_text("html", "template").alias("text"))
