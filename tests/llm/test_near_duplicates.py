"""Groups of near-copies where leaders don't join all of them. All texts are made up."""

import random

from estatetrack.llm import near_duplicates


def _components(sets, percent):
    """Smallest index reachable over all similar pairs."""
    found = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b) and found[i] != found[j]:
                low, high = sorted((found[i], found[j]))
                found = [low if c == high else c for c in found]
    return found


def test_variants_just_below_the_limit_keep_all_their_links(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for family in range(12):
        own = base.copy()
        for i in rng.sample(range(120), 14):  # about 79 % like the base text
            own[i] = f"f{family}x{i}"
        for _ in range(12):
            copy = own.copy()
            for i in rng.sample(range(120), rng.randrange(9)):
                copy[i] = base[i] if rng.random() < 0.5 else f"r{rng.randrange(10**6)}"
            texts.append(copy)
    texts.insert(0, base)
    rows = near_duplicates.near_duplicate_groups(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), words=2).collect()
    want = _components([set(zip(t, t[1:])) for t in texts], 80)
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(want))
    assert 1 < len(set(want)) < len(want)


def test_rows_with_repeated_or_no_keys_are_documents_of_their_own(spark):
    one, two = "a b c d e f g h", "p q r s t u v w"
    docs = spark.createDataFrame([(1, one), (1, two), (2, two), (None, one), (None, "x y z"), (3, None)], "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(docs, words=2).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in rows) == [
        (0, 2, 0, True), (0, 7, 1, False), (1, 7, 1, True), (1, 7, 1, True), (2, 7, 1, False), (3, 0, 3, True)]
