"""Exact search for the largest inner products, pruned by vector length.

The longest vectors (head_rows of them, a fixed number) are searched first: they
give every query a score that its k-th best result reaches at least. They also give
a rotation, by singular value decomposition, that moves most of a vector's length
into its first coordinates. The other vectors come in blocks of falling length. By
Cauchy and Schwarz a product is at most the one over the first coordinates plus the
product of the remaining lengths; only where this bound reaches the query's score
is the whole product worked out, on the original numbers. So no result is missed.

Null vectors and such with null or non-finite components take no part; vectors of
zeros do. Fewer than k candidates give fewer rows; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatetrack.llm import common, vectors
from estatetrack.session import stage


def largest_products(queries: DataFrame, table: DataFrame, k: int = 20, head_rows: int = 4096, leading: int = 16, parts: int = 16) -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors with the largest inner product with every query.

    queries and table have id and vector; a query never finds its own id. Products
    are exact for components that are whole numbers.
    """

    def clean(df: DataFrame) -> DataFrame:
        return df.where(vectors.usable("vector", zero=True)).select(F.col("id").cast("bigint"), F.col("vector").cast("array<double>"))

    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sized = stage(clean(table).withColumn("length", F.sqrt(squares)), "vector-lengths")
    longest = sized.orderBy(F.desc("length"), "id").limit(head_rows).select("id", "vector").toPandas()
    width = max(map(len, longest["vector"]), default=1)
    head_ids = longest["id"].to_numpy(np.int64)
    head = np.array([np.pad(v, (0, width - len(v))) for v in longest["vector"]]).reshape(-1, width)
    rotation = np.linalg.svd(head.T @ head)[0]
    first = sized.sparkSession.sparkContext.broadcast((head_ids, head, rotation))

    cuts = vectors.cut_points(sized, ["length"], parts)[0]
    part = vectors.part_of(F.col("length"), cuts)
    blocks = vectors.in_blocks(
        sized.select(part.alias("group"), "id", "vector", "length").repartitionByRange("group", F.desc("length"), "id")
        .sortWithinPartitions("group", F.desc("length"), "id").select("group", "id", "vector"), 4096)
    asking = vectors.in_blocks(clean(queries).select(F.lit(0).cast("bigint"), "id", "vector"), 1024)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add to each block of queries the score that k of the longest vectors reach."""
        ids, vectors_, _ = first.value
        for batch in batches:
            least = []
            for row in batch.to_pylist():
                names, here = vectors.unpack(row["ids"], row["vectors"])
                here, there = vectors.same_width(here, vectors_)
                scores = np.where(names[:, None] == ids, -np.inf, here @ there.T)
                reached = np.partition(scores, -k)[:, -k] if len(ids) >= k else np.full(len(names), -np.inf)
                least.append(reached.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(least)], ["query_ids", "query_vectors", "least"])

    bounded = asking.mapInArrow(bound, "query_ids binary, query_vectors binary, least binary")
    everywhere = bounded.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("group", F.col("group").cast("bigint"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = first.value[2]
        for batch in batches:
            for row in batch.to_pylist():
                ids, there = vectors.unpack(row["ids"], row["vectors"])
                names, here = vectors.unpack(row["query_ids"], row["query_vectors"])
                least = np.frombuffer(row["least"])
                here, there = vectors.same_width(here, there)
                axes = np.eye(here.shape[1])
                axes[: len(turn), : len(turn)] = turn
                q, v = here @ axes, there @ axes
                rest = np.linalg.norm(q[:, leading:], axis=1)[:, None] * np.linalg.norm(v[:, leading:], axis=1)
                most = q[:, :leading] @ v[:, :leading].T + rest
                open_ = most >= (least - 1e-6 * (1 + np.abs(least)))[:, None]
                wanted = np.flatnonzero(open_.any(axis=0))
                scores = np.where(open_[:, wanted] & (names[:, None] != ids[wanted]), here @ there[wanted].T, -np.inf)
                scores[scores < least[:, None]] = -np.inf
                tops = [vectors.best(line, ids[wanted], k) for line in scores]
                at = np.concatenate(tops)
                of = np.repeat(np.arange(len(names)), [len(t) for t in tops])
                yield pa.RecordBatch.from_arrays([pa.array(names[of]), pa.array(ids[wanted][at]), pa.array(scores[of, at])],
                                                 ["query_id", "vec_id", "score"])

    found = everywhere.join(blocks, "group").select("query_ids", "query_vectors", "least", "ids", "vectors").mapInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    return vectors.ranked(found, k, F.desc("score"))


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding, components in whole 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    numbers = F.when(vectors.usable("embedding", zero=True), whole)
    table = common.table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), numbers.alias("vector"))
    return largest_products(table.where("id % 20 = 0"), table).withColumn("score", F.col("score").cast("bigint"))
