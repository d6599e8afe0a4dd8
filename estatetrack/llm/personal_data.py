"""Personal data in texts: fixed rules, and further spans by weak supervision.

The fixed rules find e-mail addresses, IP addresses, payment cards and phone
numbers; what they find always counts. Other tokens that hold a digit or an @ are
candidates. Labelers that know little each (a format, a list of known prefixes, the
words before the token) vote for a kind or abstain. Expectation-maximisation over
how often each combination of votes occurs estimates how reliable every labeler
is and what each combination means. With these estimates as soft labels a naive
Bayes classifier of a token's looks is trained, and candidates that it is sure of
become spans too. Votes and looks take a fixed number of values, so what reaches
Spark's driver is a small table of counts whatever the number of texts.

Null texts count as empty, and texts without findings keep their row with zeros.
Offsets count code points; a span's end is exclusive. Repeated rows stay.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatetrack.llm import common
from estatetrack.session import stage

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
CLASSES = (*KINDS, "none")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TOKEN = re.compile(r"[0-9@]")
_EDGE = "\"'`.,;:()[]{}<>"
_PREFIXES = {"AKIA": "secret", "ghp_": "secret", "sk-": "secret", "sk_": "secret", "xox": "secret", "00": "phone"}
_CONTEXT = {
    "email": ("mail", "e-mail", "email", "contact"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "card": ("card", "visa", "iban"),
    "ip": ("ip", "host", "addr"),
    "secret": ("key", "token", "secret", "password", "passwd", "pwd", "id"),
    "none": ("version", "page", "no", "chapter", "vol"),
}
_CUES = {word: kind for kind, words in _CONTEXT.items() for word in words}
_LAST_WORD = re.compile(r"([A-Za-z-]+)[\s\"'`=:(_]*$")


def luhn(digits: str) -> bool:
    """Whether the last digit is the payment card check digit of the others."""
    odd = sum(int(d) for d in digits[-1::-2])
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses: the longest run of local characters before each @ with a domain behind it."""
    found, free = [], 0
    match = _DOMAIN.search(text)
    while match:
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            free = match.end()
            found.append((start, free))
            match = _DOMAIN.search(text, free)
        else:
            match = _DOMAIN.search(text, match.start() + 1)
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """What the fixed rules find: start, number of the kind and end, in order."""
    spans = [(s, 0, e) for s, e in _emails(text)] if "@" in text else []
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _votes(token: str, before: str) -> str:
    """One letter for each labeler: the number of the class it votes for, or - to abstain."""
    digits = sum(c.isdigit() for c in token)
    letters = sum(c.isalpha() for c in token)
    if "@" in token:
        form = "email" if re.search(r"\w@\w.*\.\w", token) else "none"
    elif len(token) >= 16 and digits >= 4 and letters >= 4:
        form = "secret"
    elif letters == 0 and re.fullmatch(r"[0-9]{3}[-.][0-9]{3}[-.][0-9]{4}", token):
        form = "phone"
    else:
        form = "none"
    rich = "secret" if len(token) >= 16 and len(set(token)) >= 10 and letters else "none" if len(token) < 8 else None
    known = next((kind for prefix, kind in _PREFIXES.items() if token.startswith(prefix)), None)
    cue = (m := _LAST_WORD.search(before)) and _CUES.get(m[1].lower())
    return "".join("-" if x is None else str(CLASSES.index(x)) for x in (form, rich, known, cue))


def _looks(token: str, before: str) -> str:
    """Features of a token, one letter each: length, digits, letters, an @, a separator, what stands before it."""
    size = min(9, len(token) // 4)
    digits = round(4 * sum(c.isdigit() for c in token) / len(token))
    letters = round(4 * sum(c.isalpha() for c in token) / len(token))
    sep = "-" if "-" in token else "." if "." in token else "0"
    lead = before.rstrip("\"' ")[-1:]
    return f"{size}{digits}{letters}{int('@' in token)}{sep}{'=' if lead in ('=', ':') else '0'}"


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str]]:
    """Tokens with a digit or an @ that no span in taken touches: start, end, votes and looks."""
    out, at, spans = [], 0, iter([*taken, (len(text) + 1, 0, len(text) + 2)])
    span = next(spans)
    while match := _TOKEN.search(text, at):
        start = match.start()
        while start > at and not text[start - 1].isspace() and text[start - 1] not in "=:":
            start -= 1
        end = match.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        at = end
        while span[2] <= start:
            span = next(spans)
        if span[0] < end:
            at = max(end, span[2])
            continue
        token = text[start:end]
        start += len(token) - len(token.lstrip(_EDGE))
        token = token.strip(_EDGE)
        if token:
            before = text[max(0, start - 24) : start]
            out.append((start, start + len(token), _votes(token, before), _looks(token, before)))
    return out


def estimate(counts: dict[tuple[str, str], int], rounds: int = 50) -> dict[str, list[float]]:
    """Log-probabilities for every look and class, from the counts of votes and looks.

    Expectation-maximisation with one reliability for each labeler: it names the
    true class with that probability and any other with the rest.
    """
    patterns: dict[str, int] = defaultdict(int)
    for (votes, _), n in counts.items():
        patterns[votes] += n
    labelers = len(next(iter(patterns), ""))
    reliable, prior = [0.8] * labelers, [1 / len(CLASSES)] * len(CLASSES)

    def posterior(votes: str) -> list[float]:
        p = list(prior)
        for labeler, vote in enumerate(votes):
            if vote != "-":
                miss = (1 - reliable[labeler]) / (len(CLASSES) - 1)
                p = [x * (reliable[labeler] if c == int(vote) else miss) for c, x in enumerate(p)]
        return [x / sum(p) for x in p]

    for _ in range(rounds):
        right, cast, mass = [1.6] * labelers, [2.0] * labelers, [0.5] * len(CLASSES)
        for votes, n in patterns.items():
            p = posterior(votes)
            mass = [a + n * b for a, b in zip(mass, p)]
            for labeler, vote in enumerate(votes):
                if vote != "-":
                    right[labeler] += n * p[int(vote)]
                    cast[labeler] += n
        reliable = [min(0.99, a / b) for a, b in zip(right, cast)]
        prior = [x / sum(mass) for x in mass]

    mass, seen = [1.0] * len(CLASSES), defaultdict(lambda: [0.1] * len(CLASSES))
    for (votes, looks), n in counts.items():
        for c, p in enumerate(posterior(votes)):
            mass[c] += n * p
            for place, value in enumerate(looks):
                seen[f"{place}{value}"][c] += n * p
    model = {feature: [math.log(x / (m + 1)) for x, m in zip(row, mass)] for feature, row in seen.items()}
    return model | {"prior": [math.log(m / sum(mass)) for m in mass]}


def classify(looks: str, model: dict[str, list[float]], sure: float = 0.95) -> int | None:
    """The kind that a token of such looks has with a probability of at least sure."""
    score = list(model["prior"])
    for place, value in enumerate(looks):
        score = [a + b for a, b in zip(score, model.get(f"{place}{value}", [0.0] * len(CLASSES)))]
    best = max(range(len(CLASSES)), key=score.__getitem__)
    share = 1 / sum(math.exp(x - score[best]) for x in score)
    return best if best < len(KINDS) and share >= sure else None


_CANDIDATES = ("base array<struct<start:int,kind:int,end:int>>,"
               "more array<struct<start:int,end:int,votes:string,looks:string>>")


def labelled(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, the fixed rules' spans (base) and the candidates with their votes (more) of every text."""
    schema = T.StructType([docs.schema[key], *T.StructType.fromDDL(_CANDIDATES).fields])
    kinds = [pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])),
             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("votes", pa.string()), ("looks", pa.string())]))]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).to_pylist()
        base = [base_spans(t) for t in texts]
        more = [candidates(t, b) for t, b in zip(texts, base)]
        columns = [pa.array([[dict(zip(kind.value_type.names, x)) for x in row] for row in rows], kind)
                   for kind, rows in zip(kinds, (base, more))]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], [key, "base", "more"])

    return common.map_batches(common.keyed_texts(docs, key, text), work, schema)


def fit(found: DataFrame) -> dict[str, list[float]]:
    """The classifier for the candidates of labelled()."""
    each = found.select(F.explode("more").alias("c")).groupBy("c.votes", "c.looks").count()
    return estimate({(r["votes"], r["looks"]): r["count"] for r in each.collect()})


def all_spans(base: list[tuple[int, int, int]], more: list[tuple[int, int, str, str]], model: dict) -> list[tuple[int, int, int]]:
    """Base spans and the candidates that the classifier is sure of, in order."""
    extra = [(s, kind, e) for s, e, _, looks in more if (kind := classify(looks, model)) is not None]
    return sorted([*base, *extra])


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with every span of text replaced by its kind in brackets; null texts stay null."""
    model = fit(labelled(docs, key, text))
    names, place = docs.columns, docs.columns.index(text)

    def clean(value: str | None) -> str | None:
        if not value:
            return value
        base, out, at = base_spans(value), [], 0
        for start, kind, end in all_spans(base, candidates(value, base), model):
            if end > at:
                out += [value[at:start], f"[{KINDS[kind].upper()}]"] if start >= at else []
                at = end
        return "".join([*out, value[at:]])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = list(batch.columns)
        columns[place] = pa.array([clean(t) for t in columns[place].to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays(columns, names)

    return common.map_batches(docs, work, docs.schema)


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = stage(labelled(common.table(spark, data_dir, "documents")), "personal-data")
    model = fit(found)
    looks = {r["looks"] for r in found.select(F.explode("more.looks").alias("looks")).distinct().collect()}
    kind_of = {"": None} | {x: classify(x, model) for x in sorted(looks)}
    kinds = F.create_map(*[F.lit(x) for look, kind in kind_of.items() for x in (look, -1 if kind is None else kind)])
    names = F.array(*map(F.lit, KINDS))

    def written(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")

    def number_of(k: int):
        return F.size(F.filter("base", lambda x: x["kind"] == k)).cast("bigint")

    extra = F.transform("more", lambda x: F.struct(x["start"].alias("start"), kinds[x["looks"]].alias("kind"), x["end"].alias("end")))
    counts = [number_of(k).alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.concat("base", F.filter(extra, lambda x: x["kind"] >= 0))).alias("spans"))
