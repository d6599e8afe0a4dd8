"""Alignment of two tokenizers against a plain walk over whole texts, on small made-up texts."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from estatetrack.llm import token_alignment as ta

TEXTS = [
    None, "", " ", "one word", "one word", "two  spaces,\n and\n\n lines \t here ", "é漢字 naïve façade　x \xa0 y", "<|endoftext|> and <s> </s> <0x41>",
    "a ▁ mark that reads as a space", "=" * 5000, "x" * 999 + " " + "-" * 777, "nul\x00 and \x85 next", "it's we'll 'd 12345 😀😀",
]


def _plain(docs):
    """Encode whole texts and walk over both sides' tokens byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = tokenizers.Tokenizer.from_file(f"{folder}/{ta.BYTE_VOCABULARY}")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{ta.PIECE_VOCABULARY}")
    letters, aligned, texts = ta._byte_alphabet(), [], Counter()
    for key, text in docs:
        found = []
        if text:
            encoded = a_side.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
            b = [(i, bytes([int(t[3:5], 16)]) if b_side.is_byte(i) else t.replace("▁", " ").encode()) for i in b_side.encode(text) for t in [b_side.id_to_piece(i)]]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                left, right, x, y = [], [], 0, 0
                while a or b:
                    if x <= y:
                        i, t = a.pop(0)
                        left.append(i)
                        x += len(t)
                    else:
                        i, t = b.pop(0)
                        right.append(i)
                        y += len(t)
                    if x == y:
                        found.append((left, right))
                        left, right = [], []
        links = [(i, j) for left, right in found for i in left for j in right]
        aligned.append((key, found, links))
        texts.update(set(links))
    best = defaultdict(int)
    for (i, _), n in texts.items():
        best[i] = max(best[i], n)
    return sorted((
        key, sum(len(x) for x, _ in found), sum(len(x) for _, x in found), len(found), len(links),
        sum(texts[x] == best[x[0]] for x in links), sum(texts[x] for x in links),
        hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found).encode()).hexdigest() if found else "",
    ) for key, found, links in aligned)


def test_alignment_equals_walking_over_whole_texts(spark):
    docs = list(enumerate(TEXTS)) + [(3, "one word")]  # a row stored twice
    table = spark.createDataFrame([(k, t, "z") for k, t in docs], "doc_id long, text string, slice string").repartition(3)
    assert sorted(map(tuple, ta.align_texts(table).collect())) == _plain(docs)


def test_empty_table_and_keys_without_value(spark):
    table = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert ta.align_texts(table.where("false")).isEmpty()
    assert sorted(r.n_a for r in ta.align_texts(table).collect()) == [0, 2]


def test_groups_end_where_both_sides_end():
    a, b = ta.groups(np.array([2, 1, 3, 1]), np.array([1, 2, 1, 1, 2]))
    assert a.tolist() == [0, 0, 1, 1] and b.tolist() == [0, 0, 1, 1, 1]
