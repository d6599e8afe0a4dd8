"""Phrases of two and three words that occur together more often than their parts suggest.

A phrase's score is the number of its occurrences squared over those of its two parts,
for the cut that gives the least. All counts are exact and kept apart by language:

1. Texts are taken in slices. Each slice sorts its word sequences and stores them as an
   acyclic automaton: arcs for first words, for the second words after each, and for the
   third words after each pair, weighted with how often the path occurs.
2. Spark gathers the automata by ranges of their first arcs. Their union adds the weights
   of equal paths and keeps those that occur often enough. A frequent phrase has only
   frequent parts, so nothing else is needed later. If the ranges would be too large,
   the slices' automata are first united in groups and dealt to narrower ranges, so a
   slice always stores at most FAN_OUT of them.
3. The weight along a phrase's path is that of its first words; what remains of it is
   looked up among the other phrases and words.

Words are told apart by 64-bit hashes until step 3. Null and empty texts hold no words, a
null language counts as "und". Every row counts, also if it repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatetrack.llm import common
from estatetrack.session import stage

SLICE_BYTES = 8 << 20
PART_WORDS = 3_000_000  # words whose paths one task unites, to bound what it holds
FAN_OUT = 64
SPREAD = np.uint64(7)  # a first word's arcs go to this many ranges and one more, as some words are everywhere

_GAP = np.zeros(256, bool)
_GAP[[0x20, 0x09]] = True
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, each word's place among them, and whether the next word belongs to the same piece of text."""
    data, at = common.text_bytes(texts)
    inside = ~(_GAP | _BREAK)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < at[1:]]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    ends = np.append(np.cumsum(inside)[start] - 1, inside.sum())  # in the text without what lies between words
    words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(_LOWER[data[inside]])])
    piece = np.cumsum(_BREAK[data])[start] + np.searchsorted(at, start, side="right")  # both only grow
    found = words.dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64), np.append(piece[1:] == piece[:-1], False)[: len(start)]


def _sums(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, each key's place among them, and how often it occurs or what its weights add up to."""
    names, where = np.unique(keys, return_inverse=True)
    return names, where, np.bincount(where, weights, len(names)).astype(np.int64)


class Paths:
    """Weighted paths of two and three words: pairs in order of x and y, and what follows them in order of pair and z."""

    def __init__(self, x, y, pair_count, pair, z, count):
        self.x, self.y, self.pair_count, self.pair, self.z, self.count = x, y, pair_count, pair, z, count

    def ranges(self, level: int) -> np.ndarray:
        """The range of each pair, of FAN_OUT at every level."""
        spread = common.mix(self.x + (common.mix(self.y) & SPREAD))
        return (spread >> np.uint64(58 - 6 * level)) % np.uint64(FAN_OUT)

    def stored(self, level: int) -> Iterator[tuple[int, list[bytes]]]:
        """Each range with paths and its automaton: its words, and by depth the arcs' numbers, weights and labels."""
        where = self.ranges(level)
        order = np.argsort(where, kind="stable")
        renamed = np.empty(len(order), np.int64)
        renamed[order] = np.arange(len(order))
        arcs = np.argsort(renamed[self.pair], kind="stable")
        follow = np.bincount(renamed[self.pair], minlength=len(order))
        x, y, seen, z, count = self.x[order], self.y[order], self.pair_count[order], self.z[arcs], self.count[arcs]
        edges, after = np.flatnonzero(np.diff(where[order].astype(np.int64), prepend=-1, append=-1)), np.append(0, np.cumsum(follow))
        for i, j in zip(edges[:-1], edges[1:]):
            first = np.flatnonzero(np.append(True, x[i + 1 : j] != x[i : j - 1]))
            a, b = after[i], after[j]
            # Labels are places in the range's own list of words: most words label many arcs.
            words, label = np.unique(np.concatenate([x[i:j][first], y[i:j], z[a:b]]), return_inverse=True)
            columns = np.diff(np.append(first, j - i)), seen[i:j], follow[i:j], count[a:b], *np.split(label, [len(first), len(first) + j - i])
            yield int(where[order[i]]), [words.tobytes(), *map(common.pack_numbers, columns)]


def united(automata: list[list[bytes]]) -> Paths:
    """The union of stored automata; weights of equal paths add up."""
    x, y, seen, pair, z, count, before = [], [], [], [], [], [], 0
    for labels, *columns in automata:
        words = np.frombuffer(labels, np.uint64)
        n_second, weight, n_third, last_weight, first, second, third = map(common.unpack_numbers, columns)
        x.append(np.repeat(words[first], n_second))
        y.append(words[second])
        seen.append(weight)
        pair.append(before + np.repeat(np.arange(len(second)), n_third))
        z.append(words[third])
        count.append(last_weight)
        before += len(y[-1])
    return counted(*map(np.concatenate, (x, y, seen, pair, z, count)))


def counted(x: np.ndarray, y: np.ndarray, seen: np.ndarray, pair: np.ndarray, z: np.ndarray, count: np.ndarray) -> Paths:
    """Paths from pairs x, y that may repeat, and from the words z after them."""
    firsts, seconds, thirds = (np.unique(c, return_inverse=True) for c in (x, y, z))
    pairs, place, pair_count = _sums(firsts[1] * len(seconds[0]) + seconds[1], seen)
    triples, _, total = _sums(place[pair] * len(thirds[0]) + thirds[1], count)
    of_x, of_y = np.divmod(pairs, max(len(seconds[0]), 1))
    of_pair, of_z = np.divmod(triples, max(len(thirds[0]), 1))
    return Paths(firsts[0][of_x], seconds[0][of_y], pair_count, of_pair, thirds[0][of_z], total)


STORED = ["labels", "n_second", "weight", "n_third", "last_weight", "first", "second", "third"]
_AUTOMATON = "lang string, range bigint, " + ", ".join(f"{c} binary" for c in STORED)


def _rows(lang: str, paths: Paths, level: int, above: int) -> pa.RecordBatch:
    found = [(lang, above * FAN_OUT + r, *columns) for r, columns in paths.stored(level)]
    kinds = [pa.string(), pa.int64(), *[pa.binary()] * len(STORED)]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)], ["lang", "range", *STORED])


def _by_slice(texts: DataFrame, work: Callable[[str, pa.Array, np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply work to each language of every slice: its distinct words, the words in order, and which are followed by another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64))
            edges = np.flatnonzero(np.diff(size // SLICE_BYTES, prepend=0, append=-1))
            for i, j in zip([0, *edges[:-1]], edges):
                part = batch.slice(i, j - i)
                for lang in part.column("lang").unique().to_pylist():
                    words, word, joined = _words(part.filter(pc.equal(part.column("lang"), lang)).column("text"))
                    if len(word):
                        yield work(lang, words, word, joined)

    return texts.mapInArrow(run, schema)


def _count_words(lang: str, words: pa.Array, word: np.ndarray, joined: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang]).take(pa.array(np.zeros(len(words), np.int8))), words.cast(pa.string()),
               pa.array(common.word_hashes(*common.text_bytes(words))[0].view(np.int64)), pa.array(np.bincount(word, minlength=len(words)))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "word", "hash", "f"])


def _build(lang: str, words: pa.Array, word: np.ndarray, joined: np.ndarray) -> pa.RecordBatch:
    """A slice's automata of all ranges."""
    hashes = common.word_hashes(*common.text_bytes(words))[0]
    pair, triple = np.flatnonzero(joined), np.flatnonzero(joined[:-1] & joined[1:])
    # Sorting by places among the slice's own words is quicker than by hashes.
    found = counted(word[pair], word[pair + 1], np.ones(len(pair), np.int64), np.searchsorted(pair, triple), word[triple + 2], np.ones(len(triple), np.int64))
    found.x, found.y, found.z = hashes[found.x], hashes[found.y], hashes[found.z]
    return _rows(lang, found, 0, 0)


def _dealer(level: int) -> Callable:
    """A function that unites the automata of one range and deals them to its narrower ranges."""

    def deal(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [row for batch in rows for row in batch.select(["lang", "range", *STORED]).to_pylist()]
        yield _rows(found[0]["lang"], united([[row[c] for c in STORED] for row in found]), level, found[0]["range"])

    return deal


def _frequent(automata: DataFrame, total: int, least: int, part_words: int) -> DataFrame:
    """lang, x, y, z, a, head and tail of all phrases with at least that many occurrences; z is null in pairs.

    head is how often a triple's first two words occur; longest is a pair's most frequent triple that begins with it.
    """
    level = 1
    while total > part_words * FAN_OUT**level:
        groups = -(-total // (part_words * FAN_OUT**level))
        automata = stage(automata.withColumn("batch", F.monotonically_increasing_id() % groups).groupBy("lang", "range", "batch").applyInArrow(_dealer(level), _AUTOMATON), "narrower-automata")
        level += 1

    def unite(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, stored = None, []
        for batch in rows:
            lang = batch.column("lang")[0].as_py()
            stored += zip(*(batch.column(c).to_pylist() for c in STORED))
        paths = united(stored)
        triple, pair = np.flatnonzero(paths.count >= least), np.flatnonzero(paths.pair_count >= least)
        longest = np.zeros(len(paths.x), np.int64)
        np.maximum.at(longest, paths.pair[triple], paths.count[triple])
        of = np.concatenate([pair, paths.pair[triple]])
        z = pa.concat_arrays([pa.nulls(len(pair), pa.int64()), pa.array(paths.z[triple].view(np.int64))])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(of), pa.string()), pa.array(paths.x[of].view(np.int64)), pa.array(paths.y[of].view(np.int64)), z,
             pa.array(np.concatenate([paths.pair_count[pair], paths.count[triple]])), pa.array(paths.pair_count[of]), pa.array(longest[of])],
            ["lang", "x", "y", "z", "a", "head", "longest"])

    return stage(automata.groupBy("lang", "range").applyInArrow(unite, "lang string, x bigint, y bigint, z bigint, a bigint, head bigint, longest bigint"), "frequent-phrases")


def _score(left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)), exact for counts of up to 15 digits."""
    a, parts = (F.col(x).cast("decimal(15,0)") * F.col(y).cast("decimal(15,0)") for x, y in (("a", "a"), (left, right)))
    return F.call_function("div", a * F.lit(1_000_000).cast("decimal(7,0)"), parts)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, first: int = 2000, absorbed: int = 50,
                 part_words: int = PART_WORDS) -> DataFrame:
    """The first phrases of each language: lang, rank, phrase, a, l, r, n and score.

    a, l and r count the phrase and the parts of its deciding cut, n all words of the
    language. A pair is left out if a frequent triple around it has at least absorbed
    percent of its occurrences.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    every = stage(_by_slice(texts, _count_words, "lang string, word string, hash bigint, f bigint").groupBy("lang", "word", "hash").agg(F.sum("f").alias("f")), "words")
    sizes, words = stage(every.groupBy("lang").agg(F.sum("f").alias("n")), "language-sizes"), every.where(F.col("f") >= least)
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    phrases = _frequent(_by_slice(texts, _build, _AUTOMATON), total, least, part_words)

    def word(name: str) -> DataFrame:
        return words.select("lang", F.col("hash").alias(name), F.col("word").alias(f"word_{name}"), F.col("f").alias(f"f_{name}"))

    triples, pairs = phrases.where("z is not null"), phrases.where("z is null")
    tails = pairs.select("lang", F.col("x").alias("y"), F.col("y").alias("z"), F.col("a").alias("tail"))
    around = triples.groupBy("lang", F.col("y").alias("x"), F.col("z").alias("y")).agg(F.max("a").alias("before"))
    kept = pairs.join(around, ["lang", "x", "y"], "left").where(100 * F.greatest("longest", F.coalesce("before", F.lit(0))) < absorbed * F.col("a"))
    two = kept.join(word("x"), ["lang", "x"]).join(word("y"), ["lang", "y"]).select(
        "lang", F.concat_ws(" ", "word_x", "word_y").alias("phrase"), "a", F.col("f_x").alias("l"), F.col("f_y").alias("r"), _score("f_x", "f_y").alias("score"))
    cuts = [F.struct(_score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r")) for k, l, r in ((1, "f_x", "tail"), (2, "head", "f_z"))]
    three = triples.join(tails, ["lang", "y", "z"]).join(word("x"), ["lang", "x"]).join(word("y"), ["lang", "y"]).join(word("z"), ["lang", "z"]).select(
        "lang", F.concat_ws(" ", "word_x", "word_y", "word_z").alias("phrase"), "a", F.least(*cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the stored documents."""
    return collocations(common.table(spark, data_dir, "documents"))
