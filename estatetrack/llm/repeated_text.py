"""Removal of long byte strings that stand earlier in the corpus.

A byte goes if some string of 100 bytes covers it that also starts earlier: in a
document with a smaller key, or further up in the same one. Suffix arrays find these
strings, but only where text can repeat at all:

1. Of each 100-byte window the 32-byte string with the smallest hash is its anchor.
   Equal windows have equal anchors, and neighbouring windows mostly share one; the
   bytes of all windows around one anchor form a segment. Each slice of documents
   sends one entry for each different segment to the part that its anchor's hash
   names. Repeats of a whole segment are settled by that.
2. Only where one anchor has different segments is their text looked at. Every part
   sorts the segments' suffixes: first by 8 bytes, then Larsson and Sadakane's way,
   doubling the length within groups that are still equal. Kasai's walk gives the
   common prefixes, and runs of at least 100 common bytes are equal windows.
3. A part with much text has several suffix arrays, in order of the documents. One
   takes over the different windows of those before it as sorted hashes, in which a
   binary search finds what had been seen.

Strings are compared by 64-bit hashes where their text isn't at hand. Null texts
count as empty, and documents of fewer than 100 bytes stay whole. Where keys are
null or repeat, every row is still a document of its own: rows without a key come
last, and of a row stored twice one copy keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatetrack.llm import common
from estatetrack.session import stage

LENGTH, GRAM = 100, 32
SHARD_BYTES = 500_000  # text under one suffix array
PART_BYTES = 25_000_000  # text whose anchors go to one part
_VALUE = common.mix(np.arange(1001, 1257, dtype=np.uint64))
_RUNS = "id bigint, first bigint, last bigint"


def _prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any substring follows, and the factors for its start."""
    power, inverse = common.powers(len(data) + 1)
    return np.concatenate([[np.uint64(0)], np.cumsum(_VALUE[data] * power[: len(data)], dtype=np.uint64)]), inverse


def segments(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """All segments of the texts: anchor's hash, segment's hash, text, first and last window start (in data)."""
    none = tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    if len(data) < LENGTH:
        return none
    sums, inverse = _prefix_hashes(data)
    gram = common.mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1])
    least = gram & ~np.uint64(127)  # the low bits count how far the smallest lies ahead; ties go to the left
    span, windows = 1, LENGTH - GRAM + 1
    while 2 * span <= windows:
        least = np.minimum(least[:-span], least[span:] + np.uint64(span))
        span *= 2
    step = windows - span
    least = np.minimum(least[: len(least) - step], least[step:] + np.uint64(step))
    anchor = np.arange(len(least)) + (least & np.uint64(127)).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(least)]
    inside = np.arange(len(least)) + LENGTH <= at[1:][text]
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    if not len(first):
        return none
    end = inside.copy()
    end[:-1] &= new[1:] | ~inside[1:]
    last = np.flatnonzero(end)
    content = common.mix((sums[last + LENGTH] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
    return gram[anchor[first]], content, text[first], first, last


def suffix_array(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order; a suffix ends where its piece does.

    end has, for every byte, where its piece ends. Equal suffixes are in order of their
    pieces from the last to the first.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    word = np.zeros(len(data), np.uint64)
    left = end - np.arange(len(data))
    for i in range(8):
        word = (word << np.uint64(8)) | np.where(i < left, padded[i : i + len(data)], np.uint64(0))
    order = np.argsort(word)
    rank = np.empty(len(data), np.int64)
    new = np.append(True, word[order][1:] != word[order][:-1])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    length = 8
    while True:
        # A group has its first place in the order as rank; groups of one are settled.
        group = rank[order]
        open_ = np.flatnonzero(np.append(group[1:] == group[:-1], False) | np.append(False, group[1:] == group[:-1]))
        if not len(open_):
            return order
        suffix = order[open_]
        ahead = np.where(suffix + length < end[suffix], rank[np.minimum(suffix + length, len(data) - 1)], -end[suffix])
        by = np.argsort((group[open_] << 32) + ahead + len(data))  # one number sorts faster than two
        suffix, ahead, group = suffix[by], ahead[by], group[open_][by]
        order[open_] = suffix
        new = np.append(True, (ahead[1:] != ahead[:-1]) | (group[1:] != group[:-1]))
        rank[suffix] = np.maximum.accumulate(np.where(new, open_, 0))
        length *= 2


def common_prefixes(data: np.ndarray, end: np.ndarray, order: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How many bytes, up to LENGTH, each suffix of order shares with the one before it.

    order holds the first count suffixes of every segment that begins at start. Kasai's
    walk goes through all segments side by side: moving one byte on loses one byte
    of the common prefix at most, as long as the neighbour can move on too.
    """
    before = np.full(len(data) + 1, -1)
    before[order[1:]] = order[:-1]
    valid = np.zeros(len(data) + 1, bool)
    valid[order] = True
    shared = np.zeros(len(data), np.int64)
    length, live = np.zeros(len(start), np.int64), np.arange(len(start))
    neighbour = np.full(len(start), -1)
    for step in range(int(count.max(initial=0))):
        live = live[count[live] > step]
        here = start[live] + step
        moved = (neighbour[live] >= 0) & valid[neighbour[live] + 1]
        length[live] = np.where(moved, np.maximum(length[live] - 1, 0), 0)
        neighbour[live] = before[here]
        going, at, other = live[neighbour[live] >= 0], here[neighbour[live] >= 0], before[here][neighbour[live] >= 0]
        while len(going):
            a, b = at + length[going], other + length[going]
            more = (length[going] < LENGTH) & (a < end[at]) & (b < end[other])
            more &= data[np.minimum(a, len(data) - 1)] == data[np.minimum(b, len(data) - 1)]
            going, at, other = going[more], at[more], other[more]
            length[going] += 1
        shared[here] = length[live]
    return shared[order]


def repeated_windows(pieces: list[bytes], shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each piece, which of its windows also start in an earlier piece or further up in it."""
    out, seen, i = [], np.zeros(0, np.uint64), 0
    while i < len(pieces):
        j, size = i, 0
        while j < len(pieces) and (j == i or size + len(pieces[j]) <= shard_bytes):
            size += len(pieces[j])
            j += 1
        data = np.frombuffer(b"".join(pieces[i:j]), np.uint8)
        sizes = np.array([len(p) for p in pieces[i:j]])
        start, count = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
        valid = np.arange(len(data)) - np.repeat(start, sizes) < np.repeat(count, sizes)
        end = np.repeat(start + sizes, sizes)
        order = suffix_array(data, end)
        order = order[valid[order]]
        group = np.cumsum(common_prefixes(data, end, order, start, count) < LENGTH) - 1
        first = np.full(int(group[-1]) + 1, len(data))
        np.minimum.at(first, group, order)
        sums, inverse = _prefix_hashes(data)
        names = common.mix((sums[first + LENGTH] - sums[first]) * inverse[first])
        place = np.searchsorted(seen, names)
        old = seen[np.minimum(place, len(seen) - 1)] == names if len(seen) else np.zeros(len(names), bool)
        repeated = np.zeros(len(data), bool)
        repeated[order] = (first[group] != order) | old[group]
        if j < len(pieces):
            seen = np.sort(np.concatenate([seen, names[~old]]))
        out += [repeated[s : s + c] for s, c in zip(start, count)]
        i = j
    return out


def packed(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on: the upper bytes of small numbers take no room when compressed."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """id, first and last: runs of window starts, in bytes, whose windows also start earlier; keys must be unique integers."""
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(16, -(-total // PART_BYTES))
    fields = ["part", "id", "first", "last", "anchor", "content"]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed entries for each part; part -1 has what repeats within the slice."""
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                ids = batch.column(0).slice(i, 512).to_numpy()
                found = []
                for j in range(0, len(ids), 32):  # arrays of few texts stay in the processor's cache
                    data, at = common.text_bytes(batch.column(1).slice(i + j, min(32, len(ids) - j)))
                    anchor, content, owner, first, last = segments(data, at)
                    found.append([ids[j + owner], first - at[owner], last - at[owner], anchor, content])
                columns = [np.concatenate(c) for c in zip(*found)]
                order = np.lexsort((columns[1], columns[0], columns[4], columns[3]))
                columns = [c[order] for c in columns]
                old = np.append(False, (columns[3][1:] == columns[3][:-1]) & (columns[4][1:] == columns[4][:-1]))[: len(order)]
                part = np.where(old, -1, (columns[3] % np.uint64(parts)).astype(np.int64))
                columns[1:3] = columns[1].astype(np.int32), (columns[2] - columns[1]).astype(np.uint8)
                for p in np.unique(part).tolist():
                    yield pa.RecordBatch.from_arrays([pa.array([p]), *(pa.array([packed(c[part == p])]) for c in columns)], fields)

    noted = stage(texts.mapInArrow(entries, "part bigint, id binary, first binary, last binary, anchor binary, content binary"), "segments")

    def unpack(rows: list[dict]) -> list[np.ndarray]:
        kinds = (np.int64, np.int32, np.uint8, np.uint64, np.uint64)  # last is packed as its distance from first
        ids, first, more, anchor, content = (np.concatenate([unpacked(r[f], kind) for r in rows]) for f, kind in zip(fields[1:], kinds))
        first = first.astype(np.int64)
        return [ids, first, first + more, anchor, content]

    def runs(columns: list[np.ndarray], open_: np.ndarray) -> pa.RecordBatch:
        """Runs, those that are open with the part that compares all segments of their anchor."""
        part = pa.array((columns[3] % np.uint64(parts)).astype(np.int64), mask=~open_)
        return pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns[:3]), part], ["id", "first", "last", "part"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments that repeat as a whole, and (open) those that share their anchor with different ones."""
        columns = unpack([row for batch in batches for row in batch.to_pylist()])
        order = np.lexsort((columns[1], columns[0], columns[4], columns[3]))
        columns = [c[order] for c in columns]
        same = np.append(False, columns[3][1:] == columns[3][:-1])
        old = same & np.append(False, columns[4][1:] == columns[4][:-1])
        new_anchor = np.flatnonzero(~same)
        kinds = np.add.reduceat(~old, new_anchor)
        open_ = ~old & (np.repeat(kinds, np.diff(np.append(new_anchor, len(old)))) > 1)
        keep = old | open_
        yield runs([c[keep] for c in columns], open_[keep])

    def local(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = unpack(batch.to_pylist())
        return runs(columns, np.zeros(len(columns[0]), bool))

    kinds = f"{_RUNS}, part bigint"
    settled = stage(noted.where("part >= 0").groupBy("part").applyInArrow(settle, kinds)
                    .unionAll(common.map_batches(noted.where("part < 0"), local, kinds)), "settled-segments")

    wanted = settled.where("part is not null").groupBy("id").agg(F.collect_list(F.struct("part", "first", "last")).alias("wanted"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(w["part"], i, w["first"], data[w["first"] : w["last"] + LENGTH])
                for i, value, wanted_ in zip(*(c.to_pylist() for c in batch.columns)) for data in [value.encode()] for w in wanted_]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["part", "id", "first", "piece"])

    pieces = common.map_batches(texts.join(wanted, "id"), cut, "part bigint, id bigint, first bigint, piece binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by([("id", "ascending"), ("first", "ascending")])
        ids, first = table["id"].to_numpy(), table["first"].to_numpy()
        found = repeated_windows(table["piece"].to_pylist())
        size = np.array([len(x) for x in found])
        edge = np.cumsum(size) - size
        flags = np.concatenate(found)
        begins, ends = flags.copy(), flags.copy()
        begins[1:] &= ~flags[:-1]
        begins[edge] = flags[edge]
        ends[:-1] &= ~flags[1:]
        ends[edge + size - 1] = flags[edge + size - 1]
        a, b = np.flatnonzero(begins), np.flatnonzero(ends)
        of = np.searchsorted(edge, a, side="right") - 1
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[of], first[of] + a - edge[of], first[of] + b - edge[of])], ["id", "first", "last"])

    return settled.where("part is null").select("id", "first", "last").unionAll(pieces.groupBy("part").applyInArrow(compare, _RUNS))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with the bytes that stay (kept) and the removed ones' places (removed: start and end, end exclusive)."""
    rows = common.numbered(docs, key)
    runs = repeated_runs(rows, common.ROW, text).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("_runs"))
    both = rows.join(runs.withColumnRenamed("id", common.ROW), common.ROW, "left").select(*docs.columns, "_runs")
    names, place = docs.columns, docs.columns.index(text)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, removed = [], []
        for value, found in zip(batch.column(place).to_pylist(), batch.column(len(names)).to_pylist()):
            data, spans = (value or "").encode(), []
            for first, last in sorted((r["first"], r["last"] + LENGTH) for r in found or ()):
                if spans and first <= spans[-1]["end"]:
                    spans[-1]["end"] = max(last, spans[-1]["end"])
                else:
                    spans.append({"start": first, "end": last})
            edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(spans)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(kept, pa.binary()), pa.array(removed, kind)], [*names, "kept", "removed"])

    more = T.StructType.fromDDL("kept binary, removed array<struct<start:bigint,end:bigint>>").fields
    return common.map_batches(both, cut, T.StructType([*docs.schema.fields, *more]))


def as_text(kept: str) -> Column:
    """The text of a column of kept bytes, without characters that lost some of theirs."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([None if x is None else x.decode(errors="ignore") for x in rows.to_pylist()], pa.string())

    return decode(kept)


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    docs = common.table(spark, data_dir, "documents").select("doc_id", "text")
    spans = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), spans.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
