"""Builders of small listing snapshot tables for the tests. All values are made up."""

import datetime as dt
from decimal import Decimal

from estatetrack import schema as S


def row(city, day, lid, price, area, district="东城", community="示例花园", crawled=None, unit=None):
    values = {c: None for c in S.SNAPSHOT_COLUMNS}
    values.update(
        city=city, snapshot_date=day, listing_id=lid,
        crawled_at=crawled or dt.datetime.combine(day, dt.time(10, 0)),
        url=f"https://{city}.example.com/ershoufang/{lid}.html",
        district=district, subarea="片区", community=community, layout="2室1厅",
        total_price=Decimal(str(price)), unit_price=Decimal(str(unit)) if unit is not None else None,
        gross_area=Decimal(str(area)), floor_level="中楼层", total_floors=18, water="民水", electricity="民电",
    )
    return tuple(values[c] for c in S.SNAPSHOT_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, S.LISTING_SNAPSHOTS)
