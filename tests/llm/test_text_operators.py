"""Text operators against plain Python versions, on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from estatetrack.llm import (
    byte_bpe, common, near_duplicates, packing, personal_data, repeated_text, toxicity, warc_fixity,
)

ODD = [None, "", " \n\t", "a", "x" * 3000, "é漢 " * 40, "it's we'll  'd\n\n  y", "x" * 3000]


def _docs(spark, texts):
    """Made-up documents with an extra column whose name other tables use too."""
    return spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(3)


def test_encoding_in_chunks_equals_whole_texts(spark):
    encoding = byte_bpe._encoding(common.tokenizer_file(byte_bpe.RANKS))
    for chunk, overlap in ((16, 8), (64, 33), (1 << 15, 1 << 10)):
        rows = byte_bpe.decode(byte_bpe.encode(_docs(spark, ODD), chunk_chars=chunk, overlap=overlap)).collect()
        assert len(rows) == len(ODD)
        for r in rows:
            assert list(r.ids) == encoding.encode_ordinary(ODD[r.doc_id] or "")
            assert bytes(r.decoded) == (ODD[r.doc_id] or "").encode()


def test_packing_is_gapless_and_keeps_all_tokens(spark):
    rows = packing.pack_documents(_docs(spark, ODD + ["some words, here. " * n for n in range(1, 60)]), capacity=64).toPandas()
    tokenizer, _ = packing._tokenizer(common.tokenizer_file(packing.VOCABULARY))
    assert rows.length.sum() == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
                                    for t in ODD + ["some words, here. " * n for n in range(1, 60)])
    for _, bin_ in rows.sort_values("offset").groupby("sequence_id"):
        assert (bin_.length.cumsum() - bin_.length == bin_.offset).all() and bin_.length.sum() <= 64


def test_local_search_empties_a_bin():
    lengths = [5, 4, 4, 3, 2, 2]  # 20 in all: two bins of 10 suffice
    bins = packing.empty_bins([[0], [1, 2], [3, 4, 5]], lengths, 10)
    assert len(bins) == 2 and sorted(i for b in bins for i in b) == list(range(6))
    assert all(sum(lengths[i] for i in b) == 10 for b in bins)


def test_fixed_rules_equal_plain_patterns():
    rules = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def plain(text):
        found = []
        for kind, rule in enumerate(rules):
            for m in re.finditer(rule, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                    found.append((m.start(), kind, m.end()))
        return sorted(found)

    made_up = random.Random(3)
    for _ in range(20_000):
        text = "".join(made_up.choice("a1.@+- 4(x0") for _ in range(made_up.randrange(30)))
        assert personal_data.base_spans(text) == plain(text)


def test_redaction_keeps_clean_texts(spark):
    # Invented address and number.
    rows = {r.doc_id: r.text for r in personal_data.redact(_docs(spark, [*ODD, "write a@b.example.com or +1 (555) 555-0100 now"])).collect()}
    assert [rows[i] for i in range(len(ODD))] == ODD
    assert rows[len(ODD)] == "write [EMAIL] or [PHONE] now"


def test_near_duplicates_equal_all_pairs(spark):
    made_up = random.Random(1)
    base = [[made_up.choice("abcdefghij") * 2 for _ in range(60)] for _ in range(8)]
    texts = [" ".join(w if made_up.random() > 0.03 else "Q" for w in made_up.choice(base)) for _ in range(80)] + ODD
    sets = [{tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if (w := re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())) else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(_docs(spark, texts), words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_repeated_text_equals_a_set_of_all_windows(spark):
    made_up = random.Random(5)
    parts = ["".join(made_up.choice("ab é") for _ in range(150)) for _ in range(6)] + ["ab" * 200]
    texts = ["".join(made_up.choice(parts)[made_up.randrange(40) :][: made_up.randrange(60, 400)] for _ in range(made_up.randrange(5)))
             for _ in range(80)] + ODD
    seen, kept = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        kept[i] = bytes(x for x, g in zip(data, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeated_text.without_repeats(_docs(spark, texts)).collect()} == kept
    pieces = [t.encode() for t in texts if t and len(t.encode()) >= 100]
    whole = repeated_text.repeated_windows(pieces)
    assert all((a == b).all() for a, b in zip(whole, repeated_text.repeated_windows(pieces, 700)))


def test_a_row_stored_twice_keeps_one_text(spark):
    made_up = random.Random(6)
    texts = [" ".join(made_up.choice("abcdefgh") * 3 for _ in range(80)) for _ in range(3)]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[1]), (2, texts[2]), (3, ""), (3, "")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int").repartition(3)
    cut = sorted((r.doc_id, bytes(r.kept).decode()) for r in repeated_text.without_repeats(docs).collect())
    assert cut == sorted([(1, texts[0]), (2, texts[1]), (2, ""), (2, texts[2]), (3, ""), (3, "")])
    kept = corpus_pipeline.cut_repeats(spark, corpus_pipeline.drop_near_copies(spark, docs, ""), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted(set(rows))


def test_clauses_decide_toxicity():
    assert toxicity.clause_events(["target", "insult"]) == {"aimed_insult"}
    assert toxicity.clause_events(["negation", "insult"]) == {"denied_insult"}
    assert toxicity.clause_events(["reported", "insult", "target"]) == {"reported_insult"}
    assert toxicity.clause_events(["threat"]) == set()


def test_audit_finds_changed_lost_and_added_records(spark):
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", f"<p>{i}</p>") for i in range(3000)], "page_id long, url string, html string")
    good = warc_fixity.archive(pages)
    # Deliberately damaged copy.
    bad = good.where("not (file = 1 and position = 7)").withColumn("record", warc_fixity.F.expr(
        "case when file = 0 and position = 3 then X'00' else record end"))
    found = {(r.file, r.position, r.damage) for r in warc_fixity.audit(good, bad).collect()}
    assert found == {(1, 7, "lost"), (0, 3, "changed")}
    assert warc_fixity.audit(good, good).count() == 0


def test_archive_places_every_row_once(spark):
    keys = [None] * 5 + [7] * 2500 + list(range(1000, 1600))
    pages = spark.createDataFrame([(k, "u", f"<p>{i}</p>") for i, k in enumerate(keys)], "page_id long, url string, html string").repartition(5)
    good = warc_fixity.archive(pages)
    rows = sorted((r.file, r.position, r.offset, bytes(r.record)) for r in good.collect())
    assert [(r[0], r[1]) for r in rows] == [divmod(i, 1024) for i in range(len(keys))]
    assert all(b[2] == (a[2] + len(a[3]) if b[1] else 0) for a, b in zip(rows, rows[1:]))
    assert all(b"page:>" in r[3] for r in rows[-5:])
    # Deliberately damaged copy.
    bad = good.where("not (file = 1 and position = 7)").withColumn("record", warc_fixity.F.expr(
        "case when file = 0 and position in (3, 4) then X'00' else record end"))
    found = {(r.file, r.position, r.damage) for r in warc_fixity.audit(good, bad).collect()}
    assert found == {(1, 7, "lost"), (0, 3, "changed"), (0, 4, "changed")}


def test_held_out_texts_of_made_up_insults(spark):
    made_up = random.Random(2)
    plain = [a + b for a in ("tree", "walk", "blue", "sky", "stone", "rain", "far", "green") for b in ("", "s", "er", "ing", "ish", "ly", "o", "um")]
    rows = [[made_up.choice(plain) for _ in range(40)] for _ in range(300)]
    for row in rows[::3]:
        for _ in range(3):
            row[made_up.randrange(40)] = made_up.choice(["zorgling", "blatherer"])  # insults invented for the test
    docs = _docs(spark, [" ".join(r) for r in rows] + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    insults, weights = toxicity.fit(docs, labels)
    scored = {r.doc_id: r.score for r in toxicity.score(docs, insults, weights).collect()}
    assert all((scored[i] >= 0.7) == (i % 3 == 0) for i in range(200, 300))
    assert all(scored[i] < 0.7 for i in range(300, 300 + len(ODD)))


def test_packed_numbers_come_back_and_compress():
    ids = np.random.default_rng(1).integers(0, 1 << 20, 5000)
    assert (repeated_text.unpacked(repeated_text.packed(ids), np.int64) == ids).all()
    assert len(pa.compress(repeated_text.packed(ids), "lz4")) < 0.7 * len(pa.compress(ids.tobytes(), "lz4"))


def test_word_hashes_keep_small_tables_and_do_not_depend_on_blocks(monkeypatch):
    data, at = common.text_bytes(pa.array(["some words " * 40_000, "", "other Words"]))  # made up for the test
    assert sum(table.nbytes for table in common.powers(1000)) < 4_000_000
    hashes, before = common.word_hashes(data, at)
    monkeypatch.setattr(common, "BLOCK_BYTES", 1 << 20)
    whole, same = common.word_hashes(data, at)
    assert np.array_equal(hashes, whole) and np.array_equal(before, same) and hashes[1] == hashes[-1]
