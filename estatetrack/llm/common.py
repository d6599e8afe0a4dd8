"""Shared helpers: table reading, Arrow batches and vectorised word hashing."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatetrack.session import stage

ROW = "_row"  # column of the rows' own numbers

# Bytes of text that one vectorised step hashes at once.
BLOCK_BYTES = 1 << 16


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of data_dir, by whatever file system Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keyed_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only key and text of docs, a null text read as the empty one."""
    return docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text))


def unique(rows: DataFrame, key: str) -> bool:
    """Whether key is filled in every row and never repeats."""
    return rows.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty()


def in_order(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """rows sorted by keys and stored with ROW, which rises in that order; a key that repeats much is spread like others."""
    found = rows.withColumn(ROW, F.monotonically_increasing_id()).sort(*keys, ROW)
    return stage(found.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """rows with a number of their own (ROW) in order of an integer key, nulls last; the key itself if that is unique."""
    return rows.withColumn(ROW, F.col(key).cast("bigint")) if unique(rows, key) else in_order(rows, F.col(key).asc_nulls_last())


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in folder, by default the one that TOKENIZER_DIR names.

    A vocabulary has a fixed size of a few MB, so jobs send its bytes to the
    executors, which need no folder of their own.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | T.StructType,
                rows: int = 256) -> DataFrame:
    """Apply work to df's Arrow batches, a few hundred rows at a time to keep memory small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                if (out := work(batch.slice(i, rows))) is not None:
                    yield out

    return df.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and where each row begins and ends in them."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    at = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (splitmix64's finaliser); one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 1 << 64))
        more = min(done, n - done)
        out[done : done + more] = out[:more] * step
        done += more
    return out


_BASE = 0x9E3779B97F4A7C15


@functools.cache
def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least the first n factors of the rolling hash, and their inverses; a task keeps the large tables only if it needs them."""
    for size in (2 * BLOCK_BYTES, 32 * BLOCK_BYTES):
        if n <= size:
            return _tables(size)
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# A number for each byte: 0 for white space, one for both cases of A to Z.
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_VALUE[65:91] = _VALUE[97:123]
_VALUE[_SPACE] = 0


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and how many words come before each row's first.

    Words are runs of bytes other than space, tab, line feed, vertical tab, form
    feed and carriage return; A to Z count as a to z. Row i has the hashes from
    before[i] to before[i + 1].
    """
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = at[:-1][at[:-1] < at[1:]]
    begins[edges] = word[edges]
    start = np.flatnonzero(begins)
    before = np.searchsorted(start, at)
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + BLOCK_BYTES)))
        end = int(start[j]) if j < len(start) else len(data)
        span = end - int(start[i])
        power, inverse = powers(span)
        sums = np.add.reduceat(_VALUE[data[start[i] : end]] * power[:span], start[i:j] - start[i])
        out[i:j] = sums * inverse[start[i:j] - start[i]]
        i = j
    return mix(out), before


def list_array(values: np.ndarray, counts: np.ndarray | list[int], kind: pa.DataType) -> pa.ListArray:
    """Rows of lists from all their values in order and each row's count."""
    ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on in the fewest bytes each that hold them all, after one byte with that width."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The numbers that pack_numbers stored."""
    return np.frombuffer(packed, f"u{packed[0]}", offset=1).astype(np.int64)
