"""Byte-level BPE encoding and decoding of whole texts.

A text of more than chunk_chars characters is cut into chunks that overlap.
Every chunk is split into pre-tokens on its own, in any task. Two neighbours see
the same characters in their overlap, and the split pattern never looks back, so
from the first boundary that both have found their pre-tokens are the same: there
they are stitched. The pieces between such points are encoded, again in any task,
and a text's ids are those of its pieces in order. Where an overlap holds no
common boundary (one run of letters longer than the overlap), the rest of that
text is encoded as one piece. Shorter texts are their own only piece and are
never shuffled.

Null texts count as empty; an empty text has no ids. Rows that repeat give
repeated rows, so keys must be unique where a text is longer than a chunk.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatetrack.llm import common

RANKS = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pre-token's end depends on at most this many characters after it.
LOOKAHEAD = 3


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@functools.lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes one after another, and where each id's begin and how many they are."""
    table = {int(b): base64.b64decode(a) for a, b in map(bytes.split, ranks.splitlines())}
    tokens = [table.get(i, b"") for i in range(max(table) + 1)]
    lengths = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def _encode_column(df: DataFrame, text: str, ranks) -> DataFrame:
    """df with the ids of its text column in place of that column."""
    rest = df.drop(text)
    names = rest.columns

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding = _encoding(ranks.value)
        found = [encoding.encode_to_numpy(t) for t in batch.column(text).to_pylist()]
        ids = common.list_array(np.concatenate(found).astype(np.int32), [len(x) for x in found], pa.int32())
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), ids], [*names, "ids"])

    return common.map_batches(df, work, T.StructType([*rest.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def _chunks(df: DataFrame, key: str, text: str, chunk: int, overlap: int) -> DataFrame:
    """One row per chunk: k, its characters, and the boundaries found near either end."""
    kind = df.schema[key].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for k, start in enumerate(range(0, len(value), chunk)):
                    last = start + chunk >= len(value)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name], batch.column(0).type), pa.array([k], pa.int64()),
                         pa.array([value[start : start + chunk + overlap]]), pa.array([last])],
                        ["key", "k", "part", "last"])

    @F.arrow_udf("struct<head:array<bigint>,tail:array<bigint>>")
    def boundaries(parts: pa.Array, ks: pa.Array, lasts: pa.Array) -> pa.Array:
        rows = []
        for part, k, last in zip(parts.to_pylist(), ks.to_pylist(), lasts.to_pylist()):
            sure = len(part) if last else len(part) - LOOKAHEAD
            found = [m.start() for m in regex.finditer(PATTERN, part) if m.start() < sure]
            rows.append({"head": [k * chunk + b for b in found if b < overlap],
                         "tail": [k * chunk + b for b in found if b >= chunk]})
        return pa.array(rows, pa.struct([("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))]))

    cut_rows = df.select(key, text).mapInArrow(cut, f"key {kind}, k bigint, part string, last boolean")
    spread = cut_rows.repartition("key", "k")
    return spread.withColumn("found", boundaries("part", "k", "last")).select("key", "k", "part", "last", "found.*")


def _pieces(chunks: DataFrame, chunk: int) -> DataFrame:
    """Texts between the points where neighbouring chunks agree, in order of k."""
    order = Window.partitionBy("key").orderBy("k")
    meet = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    start = F.col("k") * chunk
    marked = (
        chunks.withColumn("meet", F.when(F.col("k") == 0, F.lit(0).cast("bigint")).otherwise(meet))
        # Behind a chunk that never met its neighbour, later boundaries prove nothing.
        .withColumn("met", F.min(F.col("meet").isNotNull()).over(order))
        .withColumn("from", F.when(F.col("met"), F.col("meet")).otherwise(start))
        .withColumn("to", F.when(F.col("last"), start + F.char_length("part"))
                    .otherwise(F.coalesce(F.lead("from").over(order), start + chunk)))
        .withColumn("piece", F.max(F.when(F.col("met"), F.col("k"))).over(order))
        .withColumn("part", F.substring("part", (F.col("from") - start + 1).cast("int"), (F.col("to") - F.col("from")).cast("int")))
    )
    return marked.groupBy("key", "piece").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", "part"))), lambda x: x["part"]), "").alias("text"))


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", ranks_file: str = RANKS,
           tokenizer_dir: str | None = None, chunk_chars: int = 1 << 15, overlap: int = 1 << 10) -> DataFrame:
    """key and ids (array of int) of every text, as the whole text would be encoded."""
    if not LOOKAHEAD < overlap < chunk_chars:
        raise ValueError("overlap must lie between the pattern's lookahead and chunk_chars")
    ranks = docs.sparkSession.sparkContext.broadcast(common.tokenizer_file(ranks_file, tokenizer_dir))
    texts = common.keyed_texts(docs, key, text)
    long = F.char_length(text) > chunk_chars
    short = _encode_column(texts.where(~long), text, ranks)
    pieces = _encode_column(_pieces(_chunks(texts.where(long), key, text, chunk_chars, overlap), chunk_chars), "text", ranks)
    joined = pieces.groupBy("key").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda x: x["ids"])).alias("ids"))
    return short.unionAll(joined.select(F.col("key").alias(key), "ids"))


def decode(encoded: DataFrame, ids: str = "ids", into: str = "decoded", ranks_file: str = RANKS,
           tokenizer_dir: str | None = None) -> DataFrame:
    """Add the bytes that ids stand for, joined; null ids decode to null."""
    ranks = encoded.sparkSession.sparkContext.broadcast(common.tokenizer_file(ranks_file, tokenizer_dir))
    names = encoded.columns

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, begin, length = _token_bytes(ranks.value)
        out = []
        for row in batch.column(ids):
            if row.values is None:
                out.append(None)
                continue
            tokens = row.values.to_numpy()
            n = length[tokens]
            ends = np.cumsum(n)
            total = int(ends[-1]) if len(ends) else 0
            out.append(data[np.repeat(begin[tokens] - (ends - n), n) + np.arange(total)].tobytes())
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*names, into])

    return common.map_batches(encoded, work, T.StructType([*encoded.schema.fields, T.StructField(into, T.BinaryType())]))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    both = decode(encode(common.table(spark, data_dir, "documents")))
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
