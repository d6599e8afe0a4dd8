"""Where the tokens of two tokenizers meet in the same text, and which ids go together.

Every text, with a space before it, is cut into tokens by a byte-level vocabulary (A)
and by a SentencePiece one (B). A token is an interval of the text's bytes. All
intervals are sorted by where they start; a group ends where the next start reaches
the highest end so far, which is where tokens of both sides end. Tokens of one group
are linked, each of A's with each of B's, and an id pair's count is the number of
texts that hold such a link.

1. Texts are taken in slices. Neither vocabulary has a token that runs on from a
   visible character into a space, so texts are cut there and each distinct piece of a
   slice is encoded and aligned once.
2. Spark sums the slices' distinct id pairs, and finds each A id's highest count.
3. Every slice meets the counts of its pairs and adds them up per text.

Null and empty texts have no tokens, nor has a text which the joined bytes of either
side's tokens don't give back. Such texts count nothing and get zeros and an empty
digest. Keys may be null or repeat: every row is a text of its own.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatetrack.llm import common
from estatetrack.session import stage

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SLICE_BYTES = 2 << 20
ENCODED_AT_ONCE = 4096  # pieces; their encodings take much more memory than their ids
B_BITS = 20  # an id pair is A's id above this many bits of B's

FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def _visible_ends(data: np.ndarray) -> np.ndarray:
    """Whether a byte certainly ends a visible character: ASCII, or of two bytes from U+00C0 on."""
    sure = (data > 0x20) & (data < 0x7F)
    sure[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    return sure


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct pieces of the texts, each piece's place among them, and how many pieces come before each text."""
    data, at = common.text_bytes(texts)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 0x20) & _visible_ends(data)[:-1]
    cut[at[1:] - 1] = False  # a text's last space stays with the word before: alone it would encode to nothing
    cut[at] = True
    edges = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    found = pieces.dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), np.searchsorted(edges, at)


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Side:
    """One tokenizer: how it encodes pieces, and its tokens' bytes."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode = encode
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def tokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and how many each piece has."""
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in range(0, len(pieces), ENCODED_AT_ONCE):
            found = self.encode(pieces[i : i + ENCODED_AT_ONCE])
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.int64, counts[-1].sum()))
        return np.concatenate(ids), np.concatenate(counts)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens, one after another."""
        n = self.length[ids]
        ends = np.cumsum(n)
        return self.data[np.repeat(self.begin[ids] - (ends - n), n) + np.arange(n.sum())]


@functools.lru_cache(maxsize=2)
def byte_side(vocabulary: bytes) -> Side:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
    tokenizer = tokenizers.Tokenizer.from_str(vocabulary.decode())
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    alphabet = _byte_alphabet()
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return Side(lambda pieces: [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)],
                [bytes(alphabet.get(c, 0x3F) for c in name) for name in names])


@functools.lru_cache(maxsize=2)
def piece_side(model: bytes) -> Side:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    tokens = [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    # The space before each piece is the one that the encoder adds by itself.
    return Side(lambda pieces: processor.encode([p[1:] for p in pieces], num_threads=1), tokens)


def groups(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each of A's and of each of B's tokens, where both sides' tokens cover the same bytes without gaps."""
    end = np.concatenate([np.cumsum(a_lengths), np.cumsum(b_lengths)])
    start = end - np.concatenate([a_lengths, b_lengths])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.append(False, start[order][1:] >= reach[:-1]))[: len(order)]
    return group[: len(a_lengths)], group[len(a_lengths):]


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group in order of groups: their groups, ids and counts."""
    keys, counts = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs or what its weights add up to."""
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    sums = np.diff(np.append(first, len(keys))) if weights is None else np.add.reduceat(weights, first) if len(first) else weights
    return keys[first], sums


def _linked(a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's distinct id pairs: group, pair, and how many links it stands for.

    Equal ids are counted before they are paired, so that a long run in which the
    tokenizers never meet gives few rows.
    """
    (ag, a, na), (bg, b, nb) = _counted(a_group, a), _counted(b_group, b)
    first, partners = np.searchsorted(bg, ag), np.bincount(bg, minlength=int(ag[-1]) + 1 if len(ag) else 0)[ag]
    ends = np.cumsum(partners)
    other = np.repeat(first - (ends - partners), partners) + np.arange(partners.sum())
    return np.repeat(ag, partners), np.repeat(a << B_BITS, partners) | b[other], np.repeat(na, partners) * nb[other]


def _joined(values: pa.Array, edges: np.ndarray, mark: str) -> pa.Array:
    """Runs of texts between edges, each joined by mark."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), values), pa.scalar(mark, pa.large_string()))


def _written(first: np.ndarray, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> pa.Array:
    """Each piece's groups written as text; first names the first group of every piece and ends with the number of groups."""
    every = np.arange(first[-1] + 1)
    sides = [_joined(pa.array(ids).cast(pa.large_string()), np.searchsorted(group, every), ",") for ids, group in ((a, a_group), (b, b_group))]
    return _joined(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), first, ";")


def _align(keys: pa.Array, texts: pa.Array, left: Side, right: Side) -> dict[str, pa.Array]:
    """A slice of texts: what is known of each text, and the distinct id pairs with the number of texts that hold them."""
    filled = pc.fill_null(texts, "")
    empty = pc.equal(pc.binary_length(filled), 0).to_numpy(zero_copy_only=False)
    spaced = pc.binary_join_element_wise(pa.scalar(" ", filled.type), filled, pa.scalar("", filled.type))
    pieces, place, before = _pieces(spaced)
    names = pieces.to_pylist()
    (a, n_a), (b, n_b) = left.tokens(names), right.tokens(names)
    data, at = common.text_bytes(pieces)

    # A piece is sound if both sides' tokens give its bytes back.
    def same(side: Side, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        length = np.bincount(np.repeat(np.arange(len(names)), counts), side.length[ids], len(names)).astype(np.int64)
        good = length == np.diff(at)
        joined, mine = side.joined(ids[np.repeat(good, counts)]), data[np.repeat(good, np.diff(at))]
        wrong = np.repeat(np.flatnonzero(good), length[good])[joined != mine]
        good[wrong] = False
        return good

    sound = same(left, a, n_a) & same(right, b, n_b)
    a, b = a[np.repeat(sound, n_a)], b[np.repeat(sound, n_b)]
    n_a, n_b = n_a * sound, n_b * sound
    a_group, b_group = groups(left.length[a], right.length[b])
    n = int(a_group[-1]) + 1 if len(a_group) else 0
    first = np.append(np.append(a_group, n)[np.cumsum(n_a) - n_a], n)  # each piece's first group
    n_groups = np.diff(first)
    written = _written(first, a, a_group, b, b_group)
    group, pair, links = _linked(a_group, a, b_group, b)
    piece = np.repeat(np.arange(len(names)), n_groups)[group]
    n_links = np.bincount(piece, links, len(names)).astype(np.int64)

    text = np.repeat(np.arange(len(keys)), np.diff(before))
    whole = ~((np.bincount(text, ~sound[place], len(keys)) > 0) | empty)
    kept = whole[text]
    text, place = text[kept], place[kept]
    sums = [np.bincount(text, x[place], len(keys)).astype(np.int64) for x in (n_a, n_b, n_groups, n_links)]
    lines = _joined(written.take(pa.array(place)), np.searchsorted(text, np.arange(len(keys) + 1)), ";")
    digests = [hashlib.sha256(line.as_buffer()).hexdigest() if ok else "" for line, ok in zip(lines, whole.tolist())]

    # Each text's distinct pairs, through its distinct pieces, with the number of links.
    used, times = _tally(text * len(names) + place)
    used_text, used_piece = np.divmod(used, max(len(names), 1))
    at_piece = np.searchsorted(piece, np.arange(len(names) + 1))
    size = np.diff(at_piece)[used_piece]
    ends = np.cumsum(size)
    link = np.repeat(at_piece[used_piece] - (ends - size), size) + np.arange(size.sum())
    pairs, which = np.unique(pair, return_inverse=True)
    held, n_held = _tally(np.repeat(used_text, size) * len(pairs) + which[link], np.repeat(times, size) * links[link])
    held_text, held_pair = np.divmod(held, max(len(pairs), 1))
    seen = np.bincount(held_pair, minlength=len(pairs))
    in_use = np.flatnonzero(seen)  # pairs only of texts without tokens are left out
    row = {"keys": keys, **dict(zip(FIGURES, map(pa.array, sums))), "digests": pa.array(digests, pa.string()),
           "pairs": pa.array(pairs[in_use]), "seen": pa.array(seen[in_use].astype(np.int64))}
    packed = {"n_pairs": np.bincount(held_text, minlength=len(keys)), "held": (np.cumsum(seen > 0) - 1)[held_pair], "n_held": n_held}
    return {**{k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in row.items()},
            **{k: pa.array([common.pack_numbers(v)]) for k, v in packed.items()}}


PACKED = ["n_pairs", "held", "n_held"]


def _slices(texts: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    """One stored row for each slice of about SLICE_BYTES of texts."""
    files = texts.sparkSession.sparkContext.broadcast(
        [common.tokenizer_file(name, tokenizer_dir) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)])
    kind = texts.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = byte_side(files.value[0]), piece_side(files.value[1])
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            edges = np.flatnonzero(np.diff(size // SLICE_BYTES, prepend=0, append=-1))
            for i, j in zip([0, *edges[:-1]], edges):
                if i < j:
                    found = _align(batch.column(0)[i:j], batch.column(1)[i:j], left, right)
                    yield pa.RecordBatch.from_arrays(list(found.values()), list(found))

    lists = {"keys": kind, **dict.fromkeys(FIGURES, "bigint"), "digests": "string", "pairs": "bigint", "seen": "bigint"}
    schema = ", ".join([*(f"{c} array<{t}>" for c, t in lists.items()), *(f"{c} binary" for c in PACKED)])
    return stage(texts.mapInArrow(run, schema).withColumn("slice", F.monotonically_increasing_id()), "aligned-slices")


def pair_counts(slices: DataFrame) -> DataFrame:
    """pair, count and best: how many texts hold each id pair, and whether that is its A id's highest count."""
    pairs = slices.select(F.explode(F.arrays_zip("pairs", "seen")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.seen").alias("count"))
    pairs = stage(pairs, "pair-counts")
    a = F.shiftright("pair", B_BITS)
    highest = pairs.groupBy(a.alias("a")).agg(F.max("count").alias("highest"))  # at most one row for each id of A's vocabulary
    return pairs.join(F.broadcast(highest), a == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """key, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of every text.

    n_best counts the links whose id pair has its A id's highest count; count_sum adds
    up the counts of all links. The digest is that of the groups in order, written like
    a1,a2|b1;a3|b2,b3.
    """
    slices = _slices(docs.select(F.col(key), F.col(text)), tokenizer_dir)
    asked = slices.select("slice", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(pair_counts(slices), "pair").groupBy("slice").agg(F.collect_list(F.struct("place", "count", "best")).alias("answers"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                n_pairs, held, n_held = (common.unpack_numbers(row[c].as_py()) for c in PACKED)
                found = row["answers"].values
                place, count, best = ([] if found is None else found.field(c).to_numpy(zero_copy_only=False) for c in ("place", "count", "best"))
                text = np.repeat(np.arange(len(n_pairs)), n_pairs)
                sums = []
                for answer in (best, count):
                    value, total = np.zeros(len(place), np.int64), np.zeros(len(n_pairs), np.int64)
                    value[place] = answer
                    np.add.at(total, text, n_held * value[held])
                    sums.append(pa.array(total))
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, *(row[c].values for c in FIGURES), *sums, row["digests"].values],
                    [key, *FIGURES, "n_best", "count_sum", "groups_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    columns = slices.select("slice", "keys", *FIGURES, "digests", *PACKED).join(answers, "slice", "left").drop("slice")
    return columns.mapInArrow(add_up, ", ".join([f"`{key}` {kind}", *(f"{c} bigint" for c in [*FIGURES, "n_best", "count_sum"]), "groups_sha256 string"]))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers meet in every document."""
    return align_texts(common.table(spark, data_dir, "documents"))
