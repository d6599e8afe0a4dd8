"""Vectors in blocks, the form in which vector searches move through Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: str, zero: bool) -> Column:
    """Whether an array column holds numbers only, all finite; zero: whether all may be 0."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    some = F.lit(True) if zero else F.exists(vector, lambda x: x != 0)
    return F.coalesce(fine & some & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column as float64; shorter rows are filled up with zeros."""
    size = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(size) and (size == size[0]).all():
        return flat.reshape(len(size), -1)
    out = np.zeros((len(size), int(size.max(initial=0))))
    out[np.arange(out.shape[1]) < size[:, None]] = flat
    return out


def in_blocks(df: DataFrame, rows: int) -> DataFrame:
    """df (group, id, vector) as rows of group, ids and vectors with up to that many vectors each.

    ids are 64-bit and vectors 64-bit floating numbers in binary form. Rows keep their
    order, and a block holds one group's consecutive rows of one partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(group: int) -> pa.RecordBatch:
            parts = held.pop(group)
            width = max(p[1].shape[1] for p in parts)
            vectors = np.concatenate([np.pad(p[1], ((0, 0), (0, width - p[1].shape[1]))) for p in parts])
            return pa.RecordBatch.from_arrays(
                [pa.array([group], pa.int64()), pa.array([np.concatenate([p[0] for p in parts]).tobytes()]), pa.array([vectors.tobytes()])],
                ["group", "ids", "vectors"])

        for batch in batches:
            groups, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors = matrix(batch.column(2))
            for group in np.unique(groups).tolist():
                mine = np.flatnonzero(groups == group)
                while len(mine):
                    room = rows - sum(len(p[0]) for p in held.get(group, []))
                    held.setdefault(group, []).append((ids[mine[:room]], vectors[mine[:room]]))
                    if len(mine) >= room:
                        yield block(group)
                    mine = mine[room:]
        for group in list(held):
            yield block(group)

    return df.mapInArrow(run, "group bigint, ids binary, vectors binary")


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A block's ids and its matrix."""
    names = np.frombuffer(ids, np.int64)
    return names, np.frombuffer(vectors, np.float64).reshape(len(names), -1)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest finite scores, ties to the smaller id."""
    at = np.flatnonzero(score > -np.inf)
    if len(at) > k:
        at = at[score[at] >= np.partition(score[at], len(at) - k)[len(at) - k]]
    return at[np.lexsort((ids[at], -score[at]))][:k]


def cut_points(values: DataFrame, columns: list[str], parts: int) -> list[list[float]]:
    """For each column, the parts - 1 values that cut its rows into parts of about equal size."""
    shares = [i / parts for i in range(1, parts)]
    found = values.agg(*[F.percentile_approx(F.expr(c), shares, 10_000).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    return [list(cuts or []) for cuts in found]


def part_of(value: Column, cuts: list[float]) -> Column:
    """How many of the cut points lie at or below value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= value)).cast("bigint") if cuts else F.lit(0).cast("bigint")


def ranked(found: DataFrame, k: int, order: Column) -> DataFrame:
    """The k best rows of each query_id by order, ties to the smaller vec_id, with their rank."""
    window = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
