"""Packing of tokenised documents into sequences of a fixed number of tokens.

Documents become pieces of at most one sequence; only longer ones are cut. The
pieces are dealt by hash to groups of a few thousand, and each group is packed on
its own: first every piece, longest first, into the fullest bin with room for it,
then by a local search that empties bins. The search takes the emptiest bin and
moves one of its pieces, or exchanges one or two of them for a smaller piece of a
fuller bin. Each such step raises the sum of squared fills, so it ends, and it
stops early once no packing can have fewer bins. A group costs less than one bin
in excess, whatever the size of the table.

A null text counts as empty: its document is the end token alone. Repeated rows
are packed as separate pieces. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatetrack.llm import common
from estatetrack.session import stage

VOCABULARY = "word_bpe_49k.json"
# Words whose ids a worker remembers before it starts anew.
REMEMBERED = 1_500_000
# A character with a token of its own, put between words that are encoded together.
DIVIDER = "\x01"


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    os.environ["RAYON_NUM_THREADS"] = "1"  # Spark gives each task one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer, {"": b""}


def _learn(words: list[str], tokenizer, known: dict[str, bytes]) -> None:
    """Add the ids of words to known.

    The vocabulary lower-cases, and splits letters from other marks. So a word of
    ASCII letters, but for a full stop or comma at its end, goes straight to the
    model; the others are encoded twenty at a time with a divider between them.
    """
    model, other = tokenizer.model, []
    marks = {m: array("I", tokenizer.encode(m, add_special_tokens=False).ids).tobytes() for m in ("", ".", ",")}
    for word in words:
        letters = word[:-1] if word[-1] in ".," else word
        if letters.isascii() and letters.isalpha():
            known[word] = array("I", [t.id for t in model.tokenize(letters.lower())]).tobytes() + marks[word[len(letters) :]]
        elif DIVIDER in word:
            known[word] = array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            other.append(word)
    divider = tokenizer.encode(DIVIDER, add_special_tokens=False).ids[0]
    lines = [other[i : i + 20] for i in range(0, len(other), 20)]
    texts = [f" {DIVIDER} ".join(line) for line in lines]
    for line, got in zip(lines, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
        packed, at = array("I", got.ids).tobytes(), 0
        for word, end in zip(line, [*(4 * i for i, t in enumerate(got.ids) if t == divider), len(packed)]):
            known[word] = packed[at:end]
            at = end + 4


def token_ids(texts: list[str], definition: bytes) -> list[bytes]:
    """Ids of every text, packed as little-endian unsigned 32-bit numbers.

    This vocabulary's tokens never span white space, so the ids of a text are
    those of its words in order, and a word is only encoded when it is new.
    """
    tokenizer, known = _tokenizer(definition)
    if len(known) > REMEMBERED:
        known.clear()
        known[""] = b""
    out = []
    for i in range(0, len(texts), 100):  # few texts at once keep the word lists in the cache
        words = [t.replace("\n", " ").split(" ") for t in texts[i : i + 100]]
        new = set().union(*words).difference(known)
        if new:
            _learn(list(new), tokenizer, known)
        out += [b"".join(map(known.__getitem__, row)) for row in words]
    return out


def token_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0,
                 vocabulary: str = VOCABULARY, tokenizer_dir: str | None = None) -> DataFrame:
    """key, piece, start, length and ids of every document's pieces, its end token included.

    ids holds the token ids as little-endian unsigned 32-bit numbers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(common.tokenizer_file(vocabulary, tokenizer_dir))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, piece, start, ids = [], [], [], []
        for i, found in enumerate(token_ids(batch.column(1).to_pylist(), definition.value)):
            found += end
            for k, at in enumerate(range(0, len(found) // 4, capacity)):
                rows.append(i)
                piece.append(k)
                start.append(at)
                ids.append(found[4 * at : 4 * (at + capacity)])
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
            [key, "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return common.map_batches(common.keyed_texts(docs, key, text), cut,
                              f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in lengths: longest first, each to the fullest bin that has room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fits = rooms >> lengths[i]
        if fits:
            room = lengths[i] + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        with_room[room - lengths[i]].append(b)
        rooms |= 1 << (room - lengths[i])
    return bins


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Raise the sum of squared fills by moves and exchanges until no bin can be emptied further."""
    least = -(-sum(lengths) // capacity)
    size = np.array(lengths, np.int64)
    fill = np.array([size[b].sum() for b in bins], np.int64)
    left = int((fill > 0).sum())
    open_bins = fill < capacity
    inside = np.array([i for b in np.flatnonzero(open_bins) for i in bins[b]], np.int64)
    home = np.empty(len(size), np.int64)
    for b, items in enumerate(bins):
        home[items] = b
    stuck = ~open_bins
    while left > least and not stuck.all():
        source = int(np.where(stuck, capacity + 1, fill).argmin())
        room = np.where(open_bins & (fill > 0), capacity - fill, -1)
        room[source] = -1
        items = bins[source]
        offers = {int(size[i]): (i,) for i in items}
        for n, i in enumerate(items):
            for j in items[n + 1 :]:
                offers.setdefault(int(size[i] + size[j]), (i, j))
        best = (0, None, -1, -1)
        there = room[home[inside]]
        for amount, given in offers.items():
            if len(given) == 1 and (room >= amount).any() and amount > best[0]:
                best = (amount, given, int(np.where(room >= amount, room, capacity + 1).argmin()), -1)
            gain = amount - size[inside]
            gain[gain > there] = 0
            if len(gain) and gain.max() > best[0]:
                taken = int(inside[gain.argmax()])
                best = (int(gain.max()), given, int(home[taken]), taken)
        gain, given, target, taken = best
        if not gain:
            stuck[source] = True
            continue
        for i in given:
            items.remove(i)
            bins[target].append(i)
            home[i] = target
        if taken >= 0:
            bins[target].remove(taken)
            items.append(taken)
            home[taken] = source
        fill[target] += gain
        fill[source] -= gain
        if not items:
            left -= 1
            stuck[source] = True
            open_bins[source] = False
        if fill[target] == capacity:
            stuck[target] = True
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int = 2048, group_rows: int = 4096) -> DataFrame:
    """Add sequence_id and offset to pieces, a stored table with a length of 1 to capacity in each row."""
    groups = max(1, -(-pieces.count() // group_rows))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    names = pieces.columns

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", *names[:2]], ascending=False, ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        for n, items in enumerate(empty_bins(best_fit(lengths, capacity), lengths, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = (int(key[0]) << 32) + n, at
                at += lengths[i]
        return rows[names].assign(sequence_id=sequence, offset=offset)

    return pieces.groupBy(F.pmod(F.xxhash64(*names[:2]), F.lit(groups)).alias("packing_group")).applyInPandas(place, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie when all documents are packed into sequences of 2048."""
    return pack_documents(common.table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack docs; the result holds each piece's place and a checksum of its ids."""
    pieces = token_pieces(docs, capacity=capacity)
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stage(light, "token-pieces"), capacity)
