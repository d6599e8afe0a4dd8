"""Near-duplicate documents by similarity sketches, banding and exact verification.

A document is the set of its word shingles. Two documents are linked when their
sets' intersection holds at least 80 % of their union, and linked documents form
groups. The steps:

1. Every set gets a sketch of 150 coordinates. In each round every shingle is
   thrown into one bin by a hash of the round; a bin keeps the smallest value of the
   first round that reached it, and the last rounds fill whatever bin is still
   empty. So all coordinates exist after little work, even for tiny sets, and the
   share of equal coordinates is close to the sets' similarity.
2. Documents with equal sets are folded into the one with the smallest key.
3. Sketches are cut into 30 bands of 5 coordinates. Linked documents have an equal
   band with a probability above 0.99999. In each group of equal bands, the smallest
   key leads, and all others are compared with it: this joins most copies without
   all pairs. What a set lacks or adds against its leader's set is kept.
4. Where followers of one leader are still in different components, a link between
   two of them needs much in common in what they lack and add, since one of them is
   not linked with the leader. Only pairs that agree early in their ordered
   differences can have that much, so the others are never made. The differences
   also give the exact intersection, without the texts.

Each comparison counts the whole sets. Null, empty and blank texts have no shingles
and are linked with nothing. Rows with a repeated or null key are documents of their
own; one row of a group is kept, one with the smallest key, nulls counting as largest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatetrack.llm import common
from estatetrack.llm.components import connected_components
from estatetrack.session import stage

BANDS, ROWS = 30, 5
FILTER_BITS = 1 << 26
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, joined, and each text's count.

    A text with fewer words than a shingle has one shingle, all its words.
    """
    hashes, before = common.word_hashes(*common.text_bytes(texts))
    sizes = np.diff(before)
    rolling, by_size = hashes, {1: hashes}
    for n in range(2, words + 1):
        rolling = common.mix(rolling[: max(0, len(hashes) - n + 1)] * np.uint64(0x9E3779B97F4A7C15) + hashes[n - 1 :])
        by_size[n] = rolling
    sets = [np.zeros(0, np.uint64) if not size else
            np.unique(by_size[min(size, words)][start : start + max(1, size - words + 1)])
            for start, size in zip(before[:-1].tolist(), sizes.tolist())]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(s) for s in sets], np.int64)


def sketches(shingles: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """One row of bins values for each set; sets without shingles keep the largest number everywhere."""
    out = np.full(len(counts) * bins, _EMPTY)
    owner = np.repeat(np.arange(len(counts)), counts)
    for turn in range(2 * bins):
        if not len(shingles):
            break
        value = common.mix(shingles + np.uint64((turn + 1) * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF))
        place = (value >> np.uint64(32)).astype(np.int64) % bins if turn < bins else turn - bins
        slot = owner * bins + place
        free = out[slot] == _EMPTY
        np.minimum.at(out, slot[free], common.mix(value[free]) >> np.uint64(1))
        if turn % 4 == 3 or turn < 4:
            unfilled = (out.reshape(-1, bins) == _EMPTY).any(axis=1)[owner]
            shingles, owner = shingles[unfilled], owner[unfilled]
    return out.reshape(-1, bins)


def signatures(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """id, n (shingles), same (equal for equal sets only) and bands of every document."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, counts = shingle_sets(batch.column(1), words)
        rows = sketches(shingles, counts, BANDS * ROWS).reshape(len(counts), BANDS, ROWS)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
        for i in range(ROWS):
            band = common.mix(band * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
        ends = np.cumsum(counts)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (shingles, common.mix(shingles))]
        same = [(s[ends] - s[ends - counts]).view(np.int64) for s in sums]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(counts), pa.array(same[0]), pa.array(same[1]),
             common.list_array(band.reshape(-1).view(np.int64), [BANDS] * len(counts), pa.int64())],
            ["id", "n", "same1", "same2", "bands"])

    return common.map_batches(common.keyed_texts(docs, key, text), work,
                              "id bigint, n bigint, same1 bigint, same2 bigint, bands array<bigint>", rows=128)


def _named(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """Those texts whose id may be needed, so that few others are shuffled.

    The needed ids set bits in a map of FILTER_BITS bits, in at most FILTER_BITS / 64
    rows whatever the number of ids (16 MB), which makes it safe to broadcast.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {FILTER_BITS}) % 64 as int))")
    bits = needed.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return texts.select("*", word).join(F.broadcast(bits), "word").where(F.col("bits").bitwiseAND(bit) != 0).select(*texts.columns)


def differences(pairs: DataFrame, texts: DataFrame, words: int, cell_pairs: int = 2000) -> DataFrame:
    """a, b, m and n (their sets' sizes) and delta (shingles that only b has, then those that only a has) of pairs (a, b).

    Pairs are dealt over a square of cells by the hashes of a and b, about cell_pairs to
    a cell. A cell gets each of its texts once, however many pairs name it.
    """
    side = math.ceil(math.sqrt(pairs.count() / cell_pairs)) or 1

    def cut(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(side))

    placed = pairs.select((cut("a") * side + cut("b")).alias("cell"), "a", "b")
    needed = placed.select(F.col("cell").alias("place"), F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = needed.join(_named(texts, needed), "id")

    def work(asked: pa.Table, known: pa.Table) -> pa.Table:
        ids = known["id"].to_numpy()
        shingles, counts = shingle_sets(known["text"].combine_chunks(), words)
        order, ends = np.argsort(ids), np.cumsum(counts)
        left, right = (order[np.searchsorted(ids, asked[c].to_numpy(), sorter=order)] for c in ("a", "b"))
        deltas = []
        for i, j in zip(left.tolist(), right.tolist()):
            lead, other = shingles[ends[i] - counts[i] : ends[i]], shingles[ends[j] - counts[j] : ends[j]]
            deltas += [np.setdiff1d(other, lead, assume_unique=True), np.setdiff1d(lead, other, assume_unique=True)]
        sizes = np.array([len(d) for d in deltas], np.int64).reshape(-1, 2).sum(axis=1)
        joined = np.concatenate([np.zeros(0, np.uint64), *deltas]).view(np.int64)
        return pa.table({"a": asked["a"], "b": asked["b"], "m": counts[left], "n": counts[right],
                         "delta": common.list_array(joined, sizes, pa.int64())})

    return placed.groupBy("cell").cogroup(needed.groupBy("place")).applyInArrow(
        work, "a bigint, b bigint, m bigint, n bigint, delta array<bigint>")


def _alike(m: Column, n: Column, differing: Column, percent: int) -> Column:
    """Whether sets of m and n shingles, of which so many stand in one set only, are similar enough."""
    return differing * (100 + percent) <= (m + n) * (100 - percent)


def links_beside_leaders(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between followers of one leader that are in different components.

    For sets x and y with s shingles in common in their differences, d(x) and d(y) in
    size, x and y differ in d(x) + d(y) - 2 s shingles. So a link needs a certain s,
    and a pair whose first common shingle comes too late in either difference can't
    reach it. Differences are ordered by how many followers share a shingle, rarest
    first, and those that no other follower has need no comparison. One of the two, here y, is not linked with the leader, which sets
    how far x's difference has to be looked through whatever y is.
    """
    low, high = 100 - percent, 100 + percent
    followers = compared.join(groups.toDF("b", "component"), "b", "left").withColumn("component", F.coalesce("component", "b"))
    mixed = followers.groupBy("a").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("a")
    followers = followers.join(mixed, "a", "left_semi").withColumn("d", F.size("delta").cast("bigint")) \
        .withColumn("far", ~_alike(F.col("m"), F.col("n"), F.col("d"), percent))
    followers = stage(followers, "mixed-followers")

    shingles = followers.select("a", "b", F.explode("delta").alias("shingle"))
    shared = shingles.groupBy("a", "shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    ordered = shingles.join(shared, ["a", "shingle"]).groupBy("a", "b").agg(
        F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("common"))
    ordered = stage(followers.drop("delta").join(ordered, ["a", "b"]), "shared-shingles")

    def looked_through(rows: DataFrame, needed: Column) -> DataFrame:
        first = F.slice("common", F.lit(1), F.greatest(F.lit(0), F.size("common") - needed + 1).cast("int"))
        return rows.select("a", "b", "n", "d", "far", "component", F.size("common").alias("size"), F.posexplode(first).alias("at", "item")) \
            .withColumn("left", F.col("size") - F.col("at")).withColumn("shingle", F.col("item.shingle")).drop("item", "size", "at")

    # The least s for x beside any y that is far from the leader, and for such a y beside any x.
    beside_far = F.floor((high * F.col("d") + low * (F.col("m") - F.col("n"))) / (2 * high)) + 1
    beside_any = F.greatest(F.lit(1), F.floor((high * F.col("d") - low * (F.col("m") + F.col("n"))) / (2 * high)))
    x = looked_through(ordered, beside_far).alias("x")
    y = looked_through(ordered.where("far"), beside_any).alias("y")
    needed = high * (F.col("x.d") + F.col("y.d")) - low * (F.col("x.n") + F.col("y.n"))
    left = F.least("x.left", "y.left")
    pairs = x.join(y, (F.col("x.a") == F.col("y.a")) & (F.col("x.shingle") == F.col("y.shingle"))
                   & (F.col("x.component") != F.col("y.component")) & (~F.col("x.far") | (F.col("x.b") < F.col("y.b")))
                   & (2 * high * left >= needed))
    pairs = pairs.groupBy(F.col("x.b").alias("b"), F.col("y.b").alias("c")).agg(F.min("x.a").alias("a"))
    own = followers.select("a", "b", "n", "delta")
    both = pairs.join(own, ["a", "b"]).join(own.toDF("a", "c", "k", "other"), ["a", "c"])
    differing = F.size("delta") + F.size("other") - 2 * F.size(F.array_intersect("delta", "other"))
    return both.where(_alike(F.col("n"), F.col("k"), differing, percent)).select(F.col("b").alias("a"), F.col("c").alias("b"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """key, n_shingles, component_id (the group's smallest key) and kept (whether the row is the one that stays of its group)."""
    own_keys = common.unique(docs, key)
    rows = docs.withColumn(common.ROW, F.col(key).cast("bigint")) if own_keys else \
        common.in_order(docs.select(key, text), F.col(key).asc_nulls_last())
    signed = stage(signatures(rows, common.ROW, text, words), "signatures")
    filled = signed.where("n > 0")
    folded = filled.groupBy("n", "same1", "same2").agg(F.min("id").alias("first"))
    # Only the first of equal sets goes on; its bands are those of all of them.
    firsts = filled.join(folded.select(F.col("first").alias("id")), "id", "left_semi")
    banded = stage(firsts.select("id", F.explode("bands").alias("band")), "bands")
    leaders = banded.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("size")).where("size > 1")
    pairs = stage(banded.join(leaders, "band").where("a != id").select("a", F.col("id").alias("b")).distinct(), "candidate-pairs")
    texts = rows.select(F.col(common.ROW).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    compared = stage(differences(pairs, texts, words), "differences")
    links = compared.where(_alike(F.col("m"), F.col("n"), F.size("delta"), percent)).select("a", "b")
    groups = connected_components(links)
    more = stage(links_beside_leaders(compared, groups, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionAll(more))

    own = folded.join(groups.toDF("first", "component"), "first", "left").select(
        "n", "same1", "same2", F.coalesce("component", "first").alias("component"))
    found = signed.join(own, ["n", "same1", "same2"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
    if own_keys:
        found = found.withColumns({key: F.col("id"), "component_id": F.col("component")})
    else:
        keys = rows.select(F.col(common.ROW).alias("id"), F.col(key).cast("bigint").alias(key))
        found = found.join(keys, "id").join(keys.toDF("component", "component_id"), "component")
    return found.select(key, "n_shingles", "component_id", (F.col("component") == F.col("id")).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, by shingles of two words."""
    return near_duplicate_groups(common.table(spark, data_dir, "documents"), words=2)
