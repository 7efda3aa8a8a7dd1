"""Word tokens, the plan of combined lengths and windows without padding."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tillflow.llm import window_filling
from tillflow.llm.word_tokens import word_encoder

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_ids_are_those_of_the_library():
    rng, encoder = random.Random(1), word_encoder(VOCABULARY)
    alphabets = ["etaoinshrdlu", "ABCxyz'sS", "äéÀßİı", "0123", "!?.,#$|<>", "…€“\x85\xa0\x1c\n\t", "中文АбΣσ😀́"]
    texts = ["", " ", "a<|endoftext|>b", "x" * 5000, " " * 2_000_000, "it'S 'Tis 'll"]
    for _ in range(4000):
        own = rng.sample(alphabets, rng.randint(1, 3))
        texts.append("".join(rng.choice(rng.choice(own)) + " " * (rng.random() < 0.2) for _ in range(rng.randint(1, 40))))
    for text in texts:
        assert encoder.encode(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_least_squares_solution_is_optimal():
    rng = np.random.default_rng(2)
    for rows, columns in ((3, 5), (8, 30), (12, 6)):
        a, b = rng.integers(0, 3, (rows, columns)).astype(float), rng.integers(0, 50, rows).astype(float)
        x = window_filling.non_negative_least_squares(a, b)
        pull = a.T @ (b - a @ x)  # no direction may improve the fit
        assert x.min() >= 0 and pull.max() < 1e-6 and np.abs(pull[x > 0]).max(initial=0) < 1e-6


def test_plan_lays_every_piece_once():
    rng = random.Random(3)
    for many in (1, 40, 3000):
        counts = Counter(rng.choice([rng.randint(1, 64), rng.randint(1, 12)]) for _ in range(many))
        runs, windows = window_filling.plan(counts)
        ranks, filled, slots = Counter(), Counter(), Counter()
        for r in runs:
            for k in range(r.pieces):
                ranks[r.step, r.first_rank + k] += 1
                filled[r.first_window + k // r.each] += r.step
                slots[r.first_window + k // r.each, r.slot + k % r.each] += 1
        assert set(ranks) == {(n, k) for n, c in counts.items() for k in range(c)}
        assert set(ranks.values()) == set(slots.values()) == {1}
        assert max(filled.values()) <= 64 and len(filled) == windows
        assert windows <= 1.2 * sum(filled.values()) / 64 + 1


@pytest.mark.parametrize("window", [64, 1024])
def test_windows_hold_every_token_once_without_padding(odd, corpus, window):
    rng = random.Random(4)
    docs = odd.unionByName(corpus([(100 + i, " ".join(rng.choices(["red", "Blue!", "x9"], k=rng.randint(0, 90))), "s") for i in range(300)]))
    found = window_filling.filled_windows(docs, VOCABULARY, window, 2).collect()
    texts = {}
    for r in found:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        texts.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, bytes(r.ids)))
    encoder = word_encoder(VOCABULARY)
    for r in docs.filter("doc_id >= 7").collect():
        ids = encoder.encode(r.text).tolist() + [2]
        pieces = sorted(texts[r.doc_id, len(ids)])
        assert b"".join(p for _, p in pieces) == np.array(ids, "<u4").tobytes()
        assert [s for s, _ in pieces] == [sum(len(p) for _, p in pieces[:k]) // 4 for k in range(len(pieces))]
    assert sum(r.length for r in found) == sum(len(encoder.encode(r.text or "")) + 1 for r in docs.collect())
    windows = {}
    for r in found:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for laid in windows.values():
        laid.sort()
        assert [o for o, _ in laid] == [sum(n for _, n in laid[:k]) for k in range(len(laid))]
        total = sum(n for _, n in laid)
        assert total <= window and total & (total - 1) == 0


def test_small_corpora(corpus):
    assert window_filling.filled_windows(corpus([]), VOCABULARY).count() == 0
    one = window_filling.filled_windows(corpus([(1, None, None)]), VOCABULARY).collect()
    assert [(r.doc_id, r.start, r.length, r.doc_tokens, r.offset) for r in one] == [(1, 0, 1, 1, 0)]
