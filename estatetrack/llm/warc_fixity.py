"""Fixity audit of WARC archives by Merkle trees.

An archive is a set of files of WARC records, given as rows of file, position (from
0 in each file), offset and record (the bytes). Records are hashed together with
their offset range. Up to 32 hashes in order make the next level's hash, first within
a file, then over neighbouring files, up to one root. Two replicas with equal roots
are equal. Otherwise the audit goes down level by level, and only below nodes that
differ, to the records that were changed, lost or added.

A null record is hashed as such and differs from an empty one. Rows that repeat a
file and position are hashed together, so a repeated record shows as a change. An
empty archive has no root and differs from every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatetrack.llm import common
from estatetrack.session import stage

FAN_OUT = 32
FILE_RECORDS = FAN_OUT**2  # records of a file; its tree has two levels below its root


def archive(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """WARC response records of pages, stored in files of FILE_RECORDS records in order of key, nulls last; null bodies are empty.

    Keys may repeat: every row is a record with a place of its own.
    """
    content = F.encode(F.coalesce(F.col(body), F.lit("")), "utf-8")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(F.col(url), F.lit("")),
                    F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(key).cast("string"), F.lit("")),
                    F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(F.encode(head, "utf-8"), content, F.encode(F.lit("\r\n\r\n"), "utf-8"))
    rows = common.in_order(pages.select(F.col(key).alias("key"), record.alias("record")), F.col("key").asc_nulls_last())
    # ROW counts from 0 in each stored part, whose number stands in its upper bits.
    part, begins, total = F.shiftright(common.ROW, 33), [], 0
    for number, size in sorted(rows.groupBy(part).count().collect()):
        begins.append((number, total - (number << 33)))
        total += size
    moved = rows.sparkSession.createDataFrame(begins, "part bigint, move bigint")
    row = F.col(common.ROW) + F.col("move")
    before = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(F.broadcast(moved), part == F.col("part")).select(
        F.floor(row / FILE_RECORDS).alias("file"), (row % FILE_RECORDS).cast("int").alias("position"), "record")
    return stage(placed.withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).cast("bigint"))
                 .select("file", "position", "offset", "record"), "archive")


def _joined(children: Column) -> Column:
    """Hash of (place, hash) pairs in order of place; places count, so a lost child shows."""
    ordered = F.array_sort(F.collect_list(children))
    return F.sha2(F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c["place"], c["hash"])), ","), 256)


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """The tree's levels from records to root, as node, hash and, for records, offset and length."""
    length = F.coalesce(F.octet_length("record"), F.lit(-1))
    leaf = F.sha2(F.concat_ws(":", F.col("offset"), length, F.sha2(F.coalesce("record", F.lit(b"")), 256)), 256)
    leaves = records.select((F.col("file") * FILE_RECORDS + F.col("position")).cast("bigint").alias("node"),
                            leaf.alias("hash"), "offset", length.cast("bigint").alias("length"))
    levels = [stage(leaves.groupBy("node").agg(_joined(F.struct(F.lit(0).alias("place"), "hash")).alias("hash"), F.min("offset").alias("offset"),
                                               F.max("length").alias("length")), "merkle-level")]
    top = levels[0].agg(F.max("node")).first()[0] or 0
    while top:
        below = levels[-1].select(F.floor(F.col("node") / FAN_OUT).alias("node"), F.struct((F.col("node") % FAN_OUT).alias("place"), "hash").alias("child"))
        levels.append(stage(below.groupBy("node").agg(_joined(F.col("child")).alias("hash")), "merkle-level"))
        top //= FAN_OUT
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """file, position, offset, length and damage (changed, lost or added) of all records that differ."""
    a, b = merkle_levels(original), merkle_levels(replica)
    while len(a) != len(b):  # the lower tree's root is the other's first node at that height
        (a if len(a) < len(b) else b).append((a if len(a) < len(b) else b)[-1].select("node", "hash"))
    differing = None
    for left, right in zip(reversed(a), reversed(b)):
        if differing is not None:
            parents = differing.select(F.col("node").alias("parent"))
            left, right = (x.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(parents, "parent", "left_semi") for x in (left, right))
        both = left.alias("l").join(right.alias("r"), "node", "full_outer")
        differing = both.where(~F.col("l.hash").eqNullSafe(F.col("r.hash")))
    damage = F.when(F.col("r.hash").isNull(), "lost").when(F.col("l.hash").isNull(), "added").otherwise("changed")
    return differing.select(F.floor(F.col("node") / FILE_RECORDS).alias("file"), (F.col("node") % FILE_RECORDS).alias("position"),
                            F.coalesce("l.offset", "r.offset").alias("offset"), F.coalesce("l.length", "r.length").alias("length"), damage.alias("damage"))
