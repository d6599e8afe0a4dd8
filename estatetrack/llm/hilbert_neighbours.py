"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are rotated at random, and every curve takes a few of the rotated
coordinates, shifts them by an offset of its own and orders all vectors by their
place on a Hilbert curve. Each ordering is cut into ranges of equally many vectors.
A query meets the vectors of its own range and of the ranges beside it, on every
curve, and the nearest of all these by the true distance are the answer.

share is the part of all vectors that a query sees on one curve. Data without
clusters need a large one: with the defaults a query sees most of a table of evenly
spread vectors, and recall stays above 0.9.

Null vectors and such with null, non-finite or only zero components take no part.
A small table has fewer ranges, a very small one only one.
Fewer than k candidates give fewer rows; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatetrack.llm import common, vectors
from estatetrack.session import stage


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each integer point (one a row, coordinates below 2**bits) on the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    n, q = len(x), 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of each level
        for i in range(n):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            out = (out << 1) | ((x[i] >> bit) & 1)
    return out


def curve_keys(points: np.ndarray, curves: int, dims: int, bits: int = 10, seed: int = 7) -> np.ndarray:
    """One row of keys for each vector: its place on every curve. Only a vector's direction counts."""
    random = np.random.default_rng(seed)
    width = points.shape[1]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True) * np.sqrt(width)
    axes = np.concatenate([np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(-(-curves * dims // width))], axis=1)
    places = unit @ axes
    keys = np.empty((len(points), curves), np.int64)
    for c in range(curves):
        moved = (np.take(places, range(c * dims, (c + 1) * dims), axis=1) + random.uniform(0, 2, dims) + 4) / 10
        keys[:, c] = hilbert_index((np.clip(moved, 0, 1 - 1e-9) * (1 << bits)).astype(np.int64), bits)
    return keys


def nearest(queries: DataFrame, table: DataFrame, k: int = 10, curves: int = 8, dims: int = 3, ranges: int = 16, beside: int = 1) -> DataFrame:
    """query_id, rank, vec_id and score (distance) of the k vectors found nearest to every query.

    queries and table have id and vector; a query never finds its own id. A query
    sees 2 * beside + 1 of the ranges of every curve.
    """

    def keyed(df: DataFrame) -> DataFrame:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys = curve_keys(vectors.matrix(batch.column(1)), curves, dims)
            return pa.RecordBatch.from_arrays(
                [*batch.columns, common.list_array(keys.reshape(-1), [curves] * len(keys), pa.int64())], ["id", "vector", "keys"])

        clean = df.where(vectors.usable("vector", zero=False)).select(F.col("id").cast("bigint"), F.col("vector").cast("array<double>"))
        return common.map_batches(clean, work, "id bigint, vector array<double>, keys array<bigint>", rows=4096)

    placed, asked = stage(keyed(table), "curve-keys"), keyed(queries)
    ranges = max(1, min(ranges, placed.count() // (10 * k)))  # a range must hold enough to choose from
    cuts = vectors.cut_points(placed, [f"keys[{c}]" for c in range(curves)], ranges)

    def spread(df: DataFrame, around: int) -> DataFrame:
        """One row for each curve and range that a vector belongs to or looks at."""
        groups = []
        for c in range(curves):
            part = vectors.part_of(F.col("keys")[c], cuts[c])
            groups.append(F.sequence(F.greatest(F.lit(0), part - around) + c * ranges, F.least(F.lit(ranges - 1), part + around) + c * ranges))
        return df.select(F.explode(F.flatten(F.array(*groups))).alias("group"), "id", "vector")

    # Ranging by id too splits a range that one much-repeated vector fills.
    blocks = vectors.in_blocks(spread(placed, 0).repartitionByRange("group", "id"), 4096)
    asking = vectors.in_blocks(spread(asked, beside).repartitionByRange("group", "id"), 512).toDF("group", "query_ids", "query_vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, there = vectors.unpack(row["ids"], row["vectors"])
                names, here = vectors.unpack(row["query_ids"], row["query_vectors"])
                here, there = vectors.same_width(here, there)
                rough = (here**2).sum(1)[:, None] + (there**2).sum(1) - 2 * here @ there.T
                rough[names[:, None] == ids] = np.inf
                out = []
                for name, vector, line in zip(names, here, rough):
                    last = np.partition(line, min(k, len(line)) - 1)[min(k, len(line)) - 1]
                    near = np.flatnonzero(line <= last + 1e-9 * (1 + abs(last))) if np.isfinite(last) else np.flatnonzero(np.isfinite(line))
                    exact = np.sqrt(((there[near] - vector) ** 2).sum(1))
                    top = vectors.best(-exact, ids[near], k)
                    out.append((np.full(len(top), name), ids[near][top], exact[top]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])

    found = asking.join(blocks, "group").select("query_ids", "query_vectors", "ids", "vectors").mapInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    return vectors.ranked(found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), k, F.col("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings found for every hundredth one."""
    table = common.table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(table.where("id % 100 = 0"), table)
