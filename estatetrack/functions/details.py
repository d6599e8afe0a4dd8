"""Reading detail pages, many pages at a time.

A detail page is searched for ten blocks, some inside others, and these for two dozen
fields. As string expressions each search would copy and decode its text anew; here a
task gets pages in Arrow batches, reads each one once and also judges it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from estatetrack.functions.elements import FLAGS, clean, element, stripped, text
from estatetrack.functions.text import NO_DATA, WHITE_SPACE

# Class of the icon that only pages of missing listings show.
NOT_FOUND = "icon-404 icon fl"

_LINK = re.compile(r"<a(?:\s[^>]*)?>(.*?)</a\s*>", FLAGS)

_not_found = element("div", cls_exact=NOT_FOUND)
_total, _unit = element("span", cls_token="total"), element("div", cls_token="unitPrice")
_room, _main = element("div", cls_token="room"), element("div", cls_token="mainInfo")
_community, _area = element("div", cls_token="communityName"), element("div", cls_token="areaName")
_info = element("div", cls_exact="newwrap baseinform")
_base, _trans = element("div", cls_token="base"), element("div", cls_token="transaction")


def page_blocks(html: str) -> tuple:
    """The values of BLOCKS on one page."""
    html = clean(html)
    info = _info(html)
    areas = [*_LINK.findall(_area(html) or "")[:2], None, None]
    community = [*_LINK.findall(_community(html) or "")[:1], None]
    return (_not_found(html) is not None, info, stripped(_total(html)), text(_unit(html)), stripped(_main(_room(html))),
            stripped(community[0]), stripped(areas[0]), stripped(areas[1]), text(_base(info)), text(_trans(info)))


BLOCKS = ["_is404", "_info", "_total", "_unit", "_layout", "_community", "_district", "_subarea", "_base", "_trans"]

HEADER = ["total_price", "unit_price", "layout", "community", "district", "subarea"]
UTILITIES = ["water", "electricity"]
# Fields with a line of their own, and its label.
BASE_LINES = {
    "layout_structure": "户型结构", "building_type": "建筑类型", "orientation": "房屋朝向", "building_structure": "建筑结构", "decoration": "装修情况",
    "elevator_ratio": "梯户比例", "heating": "供暖方式", "has_elevator": "配备电梯", "tenure": "产权年限",
}
BASE = ["floor_level", "total_floors", "gross_area", "inner_area", *BASE_LINES]
TRANSACTION = {
    "listed_on": "挂牌时间", "ownership_type": "交易权属", "usage": "房屋用途", "holding_period": "房屋年限", "title_sharing": "产权所属", "mortgage": "抵押信息",
}
FIELDS = ["reject_reason", *HEADER, *BASE, *UTILITIES, *TRANSACTION]

_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _value(block: str | None, label: str, end: str = "\n", skip: str = "") -> str | None:
    """What stands after a label, and the characters of skip, up to the first end, trimmed; None without the label."""
    at = block.find(label) if block else -1
    if at < 0:
        return None
    at += len(label)
    while skip and at < len(block) and block[at] in skip:
        at += 1
    stop = block.find(end, at)
    return (block[at:stop] if stop >= 0 else block[at:]).strip(WHITE_SPACE)


def page_fields(html: str | None) -> tuple:
    """The values of FIELDS on one page; the reject reason is its first failing check, None if it is valid."""
    missing, info, total, unit, layout, community, district, subarea, base, trans = page_blocks(html) if html is not None else (None,) * len(BLOCKS)
    unit = None if unit is None else unit.replace("元/平米", "").strip(WHITE_SPACE)
    gross, floors = _value(base, "建筑面积", "㎡"), _value(base, "(共", "层")
    inner = None if NO_DATA in (_value(base, "套内面积") or "") else _value(base, "套内面积", "㎡")
    floor_at = base.find("所在楼层") if base else -1
    if html is None:
        reason = "fetch_failed"
    elif missing:
        reason = "not_found"
    elif total is None or not _NUMBER.fullmatch(total):
        reason = "bad_price"
    elif None in (unit, layout, community, subarea, base) or (floor_at >= 0 and base.find("(共", floor_at) < 0):
        reason = "malformed"
    elif gross is None or not _NUMBER.fullmatch(gross):
        reason = "bad_area"
    else:
        reason = "malformed" if trans is None else None
    nodes = f">{info or ''}<"
    return (reason, total, unit, layout, community, district, subarea, _value(base, "所在楼层", "("), floors, gross, inner,
            *[_value(base, label) for label in BASE_LINES.values()],
            "商水" if ">商水<" in nodes else "民水", "商电" if ">商电<" in nodes else "民电",
            *[_value(trans, label, skip=WHITE_SPACE) for label in TRANSACTION.values()])


def _batch_fields(html: pa.Array) -> pa.Array:
    """A struct of FIELDS for every page."""
    rows = [page_fields(page) for page in html.to_pylist()]
    columns = zip(*rows) if rows else [()] * len(FIELDS)
    return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names=FIELDS)


def fields(html: Column) -> Column:
    """A struct of FIELDS, all text, for each page."""
    return F.arrow_udf(_batch_fields, ", ".join(f"{name} string" for name in FIELDS))(html)
