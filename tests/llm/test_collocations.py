"""Collocations against plain counting, on made-up texts."""

import random
import re
from collections import Counter

from estatetrack.llm.collocations import collocations


def _plain(rows, least, first):
    """Count every phrase of one to three words, language by language."""
    out = set()
    for lang in {r[0] or "und" for r in rows}:
        seen = Counter()
        for text in (t for l, t in rows if (l or "und") == lang and t):
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                seen.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
        n, found = sum(c for p, c in seen.items() if len(p) == 1), []
        longer = {p: c for p, c in seen.items() if len(p) == 3 and c >= least}
        for p, a in seen.items():
            if len(p) > 1 and a >= least and not (len(p) == 2 and any(p in (q[:2], q[1:]) and 100 * c >= 50 * a for q, c in longer.items())):
                score, _, l, r = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:first])}
    return out


def _texts(seed, n):
    pick = random.Random(seed)
    words = ["the", "The", "of", "a", "é", "Ä", "x", "漢字", "new", "york", "city", "\xa0", "in-law"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]
    return ["".join(w for _ in range(pick.randrange(30)) for w in (pick.choice(words[: pick.randrange(2, 14)]), pick.choice(marks))) for _ in range(n)]


def test_phrases_equal_plain_counting(spark):
    rows = [(("en", "de", None, "und")[i % 4], t) for i, t in enumerate([None, "", " .,", "new york city " * 2000, "a a a a a a a a a a a a a", *_texts(1, 300)])]
    docs = spark.createDataFrame([(l, t, "z") for l, t in rows], "lang string, text string, n string").repartition(5)
    for least, first, part in ((3, 1000, 3_000_000), (10, 7, 3_000_000), (3, 1000, 5)):  # the last deals automata to narrower ranges
        found = collocations(docs, least=least, first=first, part_words=part).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == _plain(rows, least, first)


def test_no_words(spark):
    docs = spark.createDataFrame([(None, None), ("en", " \n")], "lang string, text string")
    assert collocations(docs).isEmpty() and collocations(docs.where("false")).isEmpty()
