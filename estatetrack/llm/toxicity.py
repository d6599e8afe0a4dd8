"""Toxicity of texts by a weighted finite-state grammar over clauses.

Five small transducers rewrite a clause's words as symbols: insult, threat, target,
negation and reported speech. Their composition is an automaton that reads the
symbols of a clause and puts out what the clause does: it insults, insults someone,
denies or reports an insult, or threatens someone. A text's score is the logistic
value of the weights of the clauses it holds, so a word alone never decides.

The insult transducer's words and word beginnings, and the weights of the clauses,
come from a bounded sample of labelled texts (sample_rows), whose words Spark counts.
A word only enters if it follows many different words: so the words of a passage that
was copied into many toxic texts don't count as insults. Without any toxic label the
insult transducer is empty, and only threats count.

Null and empty texts score as texts without a matching clause. Repeated rows stay.
A document without an id has no label to learn from, and its held_out is null.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatetrack.llm import common
from estatetrack.session import stage

# What the fixed transducers accept, in English, German, French and Spanish.
THREAT = "kill killing hurt destroy strangle stab shoot töten umbringen schlagen erschießen tuer frapper tuerai matar matarte golpear".split()
TARGET = "you your u yourself he she they him her them du dich dir ihr euch sie tu toi te vous ils elles tú te ti usted ustedes ellos".split()
NEGATION = "not no never isn't aren't wasn't don't nicht kein keine nie ne pas jamais nunca ningún jamás".split()
REPORTED = "said says say told wrote called calls claimed quoted sagte sagt nannte schrieb dit écrit appelé dijo dice llamó escribió".split()

# Automaton: from a state by a symbol to the next state; a clause begins in "plain".
STEPS = {("plain", "negation"): "denied", ("plain", "reported"): "reported", ("denied", "reported"): "reported"}
EVENTS = ("insult", "aimed_insult", "denied_insult", "reported_insult", "threat")
# Weights before any label is seen: of a text as such, then of having clauses of each event.
PRIOR_WEIGHTS = np.array([-3.0, 3.0, 5.0, 1.0, 1.0, 5.0])

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE_END = re.compile(r"[.!?;\n]")
_PREFIXES = (4, 5, 6, 7, 8)
MANY = 60  # different words before a form that always suffice


@functools.lru_cache(maxsize=4)
def _machine(insults: tuple[str, ...]):
    """Finder of words that may matter, and the transducers' joint table. A trailing * accepts any ending."""
    finder = ahocorasick.Automaton()
    for word in {*insults, *THREAT}:
        finder.add_word(word.rstrip("*"), len(word.rstrip("*")))
    finder.make_automaton()
    table = {w: s for s, words in (("reported", REPORTED), ("negation", NEGATION), ("target", TARGET), ("threat", THREAT)) for w in words}
    table |= {w: "insult" for w in insults if w[-1] != "*"}
    return finder, table, frozenset(w[:-1] for w in insults if w[-1] == "*")


def _symbols(clause: str, table: dict[str, str], stems: frozenset[str]) -> list[str]:
    found = []
    for word in _WORD.findall(clause):
        symbol = table.get(word) or next(("insult" for n in _PREFIXES if word[:n] in stems), None)
        if symbol:
            found.append(symbol)
    return found


def clause_events(symbols: Iterable[str]) -> set[str]:
    """What a clause does, from its symbols in order."""
    symbols = list(symbols)
    aimed, state, events = "target" in symbols, "plain", set()
    for symbol in symbols:
        if symbol == "insult":
            events.add({"plain": "aimed_insult" if aimed else "insult"}.get(state, f"{state}_insult"))
        elif symbol == "threat" and aimed and state == "plain":
            events.add("threat")
        state = STEPS.get((state, symbol), state)
    return events


def text_events(text: str, insults: tuple[str, ...]) -> list[int]:
    """How many clauses of the text show each of EVENTS."""
    finder, table, stems = _machine(insults)
    text, counts, done = text.lower(), Counter(), 0
    for last, length in finder.iter(text):
        start = last - length + 1
        if start < done or start and text[start - 1].isalnum():
            continue
        begin = max(done, *(text.rfind(mark, done, start) + 1 for mark in ".!?;\n"))
        end = _CLAUSE_END.search(text, last)
        done = end.end() if end else len(text)
        counts.update(clause_events(_symbols(text[begin:done], table, stems)))
    return [counts[e] for e in EVENTS]


def _forms(word: str) -> list[str]:
    """A word as such, and its beginnings with a *."""
    return [word, *(word[:n] + "*" for n in _PREFIXES if len(word) > n)]


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each form, how many toxic and clean texts of a task hold it, and up to MANY words before it in toxic ones."""
    inside, clean, behind = Counter(), Counter(), defaultdict(set)
    for batch in batches:
        for text, bad in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = _WORD.findall(text.lower())
            (inside if bad else clean).update({form for word in set(words) for form in _forms(word)})
            if bad:
                for before, word in set(zip(["", *words], words)):
                    for form in _forms(word):
                        if len(behind[form]) < MANY:
                            behind[form].add(before)
    forms = list(inside.keys() | clean.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(forms, pa.string()), pa.array([inside[f] for f in forms], pa.int64()), pa.array([clean[f] for f in forms], pa.int64()),
         pa.array([list(behind.get(f, ())) for f in forms], pa.list_(pa.string()))], ["form", "inside", "clean", "behind"])


def learn_insults(texts: DataFrame, least: int = 8, precision: float = 0.95) -> tuple[str, ...]:
    """Words and beginnings of words (with *) that mark toxic texts, from text and toxic (0 or 1).

    least: how many different words must stand before one of them in toxic texts; up to
    MANY for a form that many of them hold.
    """
    bad, good = texts.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count(F.when(F.col("toxic") == 0, 1))).first()
    weight = bad / max(1, good)  # of a clean text, as toxic ones may be fewer or more
    inside, clean = F.col("inside"), F.col("clean")
    forms = texts.select("text", "toxic").mapInArrow(_count_forms, "form string, inside bigint, clean bigint, behind array<string>").groupBy("form").agg(
        F.sum("inside").alias("inside"), F.sum("clean").alias("clean"), F.size(F.array_distinct(F.flatten(F.collect_list("behind")))).alias("behind"))
    marks = forms.where((F.col("behind") >= F.greatest(F.lit(least), F.least(F.lit(MANY), 0.5 * inside)))
                        & (inside >= precision * (inside + weight * clean)) & (clean <= 0.02 * inside + 1))
    found = {r["form"] for r in marks.select("form").collect()}
    return tuple(sorted(w for w in found if not any(w != w[:n] + "*" and w[:n] + "*" in found for n in _PREFIXES)))


def learn_weights(events: np.ndarray, toxic: np.ndarray, spread: float = 2.0) -> np.ndarray:
    """Logistic regression on which clauses a text has, drawn to PRIOR_WEIGHTS; Newton's method."""
    x = np.column_stack([np.ones(len(events)), events > 0])
    w, ridge = PRIOR_WEIGHTS.copy(), np.eye(x.shape[1]) / spread**2
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ (w - PRIOR_WEIGHTS))
        w += np.clip(step, -2, 2)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> tuple[tuple[str, ...], np.ndarray]:
    """Insults and weights from at most sample_rows labelled texts, half of them toxic if there are as many.

    labels has doc_id and toxic (0 or 1); rows with a null in either don't count.
    """
    some = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic"))
    chosen = some.where("toxic = 1").limit(sample_rows // 2).unionAll(some.where("toxic = 0").limit(sample_rows // 2))
    texts = stage(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")), "labelled-texts")
    insults = learn_insults(texts)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        events = [[n > 0 for n in text_events(t, insults)] for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(events, pa.list_(pa.bool_())), batch.column("toxic")], ["events", "toxic"])

    # At most one row for each set of events and label.
    seen = common.map_batches(texts, find, "events array<boolean>, toxic int").groupBy("events", "toxic").count().orderBy("events", "toxic").collect()
    events = np.array([r["events"] for r in seen], float).reshape(-1, len(EVENTS))
    return insults, learn_weights(*(np.repeat(x, [r["count"] for r in seen], axis=0) for x in (events, np.array([r["toxic"] for r in seen], float))))


def score(docs: DataFrame, insults: tuple[str, ...], weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """docs with the probability that the text is toxic."""
    names, place = docs.columns, docs.columns.index(text)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        events = np.array([text_events(t or "", insults) for t in batch.column(place).to_pylist()], float)
        value = 1 / (1 + np.exp(-np.clip(weights[0] + (events > 0) @ weights[1:], -30, 30)))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], [*names, into])

    return common.map_batches(docs, work, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's labels are kept from learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs = common.table(spark, data_dir, "documents")
    insults, weights = fit(docs, common.table(spark, data_dir, "labels").where(~held_out()))
    scored = score(common.keyed_texts(docs), insults, weights)
    return scored.select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
