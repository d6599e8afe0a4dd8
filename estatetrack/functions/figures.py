"""Reading the figures of index, district, band, list and market pages, many pages at a time.

A list page shows dozens of items, each an element with others inside. String
expressions would copy the page for every search; here, as for detail pages, tasks get
pages in Arrow batches and find what their kind of page shows.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from estatetrack.functions.elements import FLAGS, attribute, clean, content, element, pieces, stripped, text
from estatetrack.functions.html import CONTAINER_TAGS, open_tag
from estatetrack.functions.text import WHITE_SPACE

_DIGITS = re.compile("[0-9]+")
_NO_SPACES = dict.fromkeys(map(ord, WHITE_SPACE))
_href, _page_data = attribute("href"), attribute("page-data")


def _long(digits: str | None) -> int | None:
    """All-digit text as a number that a bigint holds, else None."""
    if not digits or not _DIGITS.fullmatch(digits):
        return None
    value = int(digits.lstrip("0")[:20] or 0)
    return value if value < 1 << 63 else None


_DISTRICTS = re.compile(open_tag("[A-Za-z][A-Za-z0-9]*", attr=("data-role", "ershoufang")), FLAGS)
_LINK = re.compile(r"(<a(?:\s[^>]*)?>)(.*?)</a\s*>", FLAGS)


def _links(html: str) -> list[dict] | None:
    """The links to districts in document order."""
    found = _DISTRICTS.search(html)
    tag = re.match("<([A-Za-z0-9]+)", found[0])[1].lower() if found else None
    if tag not in CONTAINER_TAGS:
        return None
    links = ({"href": _href(opening), "inner": inner} for opening, inner in _LINK.findall(content(html, found.end(), tag)))
    return [link for link in links if (link["href"] or "").startswith("/ershoufang")]


_total, _span = element("h2", cls_exact="total fl"), element("span")


def _advertised(html: str) -> int:
    """The advertised number of listings, 0 when unreadable."""
    return _long(stripped(_span(_total(html)))) or 0


_PAGER = re.compile(open_tag("div", cls_exact="page-box house-lst-page-box"), FLAGS)


def _pager(html: str) -> str | None:
    """The pager's JSON."""
    found = _PAGER.search(html)
    return _page_data(found[0]) if found else None


_ITEM, _LINK_TAG = re.compile(open_tag("li", cls_token="clear"), FLAGS), re.compile(open_tag("a"), FLAGS)
_title = element("div", cls_token="title")


def _hrefs(html: str) -> list[str | None]:
    """The link of every listing shown, in document order."""
    links = (_LINK_TAG.search(_title(item) or "") for item in pieces(html, _ITEM, "li"))
    return [_href(link[0]) if link else None for link in links]


_item, _num = element("div", cls_exact="item item-1-2"), element("div", cls_token="num")


def _deals(html: str) -> int | None:
    """Yesterday's deals of a district."""
    return _long((text(_span(_num(_item(html)))) or "").translate(_NO_SPACES))


_box, _NUM = element("div", cls_token="box-l-b"), re.compile(open_tag("div", cls_token="num"), FLAGS)


def _nums(html: str) -> list[str] | None:
    """The texts of a city's market counters."""
    box = _box(html)
    return None if box is None else [stripped(num) for num in pieces(box, _NUM, "div")]


# What is read, from which kinds of pages, with its types in Spark and Arrow.
FIGURES = {
    "links": (_links, ["index"], "array<struct<href: string, inner: string>>", pa.list_(pa.struct({"href": pa.string(), "inner": pa.string()}))),
    "advertised": (_advertised, ["district", "band"], "bigint", pa.int64()),
    "pager": (_pager, ["band"], "string", pa.string()),
    "hrefs": (_hrefs, ["list"], "array<string>", pa.list_(pa.string())),
    "deals": (_deals, ["district_market"], "bigint", pa.int64()),
    "nums": (_nums, ["city_market"], "array<string>", pa.list_(pa.string())),
}


def _batch_figures(kind: pa.Array, html: pa.Array) -> pa.Array:
    kinds = kind.to_pylist()
    pages = [None if page is None else clean(page) for page in html.to_pylist()]
    columns = [pa.array([read(page) if page is not None and k in of else None for k, page in zip(kinds, pages)], arrow)
               for read, of, _, arrow in FIGURES.values()]
    return pa.StructArray.from_arrays(columns, names=list(FIGURES))


def figures(kind: Column, html: Column) -> Column:
    """A struct of FIGURES for each page; those that its kind doesn't show are null."""
    shown = F.when(kind.isin(*{k for _, of, _, _ in FIGURES.values() for k in of}), html)
    return F.arrow_udf(_batch_figures, ", ".join(f"{name} {spark}" for name, (_, _, spark, _) in FIGURES.items()))(kind, shown)
