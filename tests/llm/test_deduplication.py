"""Both repeat removers against plain searches, and near duplicates against all pairs."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from tillflow.llm import near_duplicates, suffix_order, suffix_trees
from tillflow.llm.arrays import SortedArrays, _mapped
from tillflow.llm.common import WordHashes


def made_up_texts(seed, many=60):
    """Random texts that share passages, with copies and periodic stretches."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 90))) for _ in range(6)]
    texts = []
    for i in range(many):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passages))
        texts.append(rng.choice(texts) if texts and i % 7 == 0 else " ".join(parts))
    return texts + ["x " * 200, "x " * 90, "ab" * 100, "ab" * 60]


def removed_by(sequences, ids, length, repeated):
    """Positions of each sequence that a repeated window covers."""
    out = []
    for i, s in zip(ids, sequences):
        gone = np.zeros(len(s), bool)
        for k in range(len(s) - length + 1):
            if repeated(i, tuple(s[k:k + length])):
                gone[k:k + length] = True
        out.append(gone)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_strings_of_earlier_documents_go(corpus, seed):
    texts = made_up_texts(seed)
    ids = random.Random(seed).sample(range(1000), len(texts))
    data, first = [t.encode() for t in texts], {}
    for i, t in zip(ids, data):
        for k in range(len(t) - 49):
            s = tuple(t[k:k + 50])
            first[s] = min(first.get(s, i), i)
    gone = removed_by(data, ids, 50, lambda i, s: first[s] < i)
    expected = {i: (len(t), int(g.sum()), int((np.diff(g.astype(int), prepend=0) == 1).sum()),
                    bytes(b for b, x in zip(t, g) if not x)) for i, t, g in zip(ids, data, gone)}
    found = suffix_order.without_earlier_strings(corpus([(i, t, "s") for i, t in zip(ids, texts)])).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert any(e[1] for e in expected.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_word_sequences_go(corpus, seed):
    words = [t.split() for t in made_up_texts(seed)]
    many = Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    gone = removed_by(words, range(len(words)), 35, lambda i, s: many[s] > 1)
    expected = {i: (len(w), int(g.sum()), " ".join(x for x, y in zip(w, g) if not y))
                for i, (w, g) in enumerate(zip(words, gone))}
    found = suffix_trees.without_repeated_sequences(corpus([(i, " ".join(w), "s") for i, w in enumerate(words)])).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_suffix_order_and_subtrees():
    text = np.frombuffer(("mississippi " * 9 + "banana bandana " * 7).encode() * 2, np.uint8)
    starts = np.arange(len(text) - 50)
    ordered, group = suffix_order.order_suffixes(text, starts, 50)
    strings = [text[p:p + 50].tobytes() for p in ordered]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == (np.diff(group) == 0).tolist()
    units = text.astype(np.uint64)
    trees = [suffix_trees.subtree(units, g, 50, d) for g, d in suffix_trees.prefix_groups(units, starts, 50, most=9)]
    assert all(len({text[p:p + d].tobytes() for p in g}) == 1 or len(g) <= 9
               for g, d in suffix_trees.prefix_groups(units, starts, 50, most=9))
    assert sum(int(new.sum()) for _, new in trees) == len(set(strings))


def test_near_duplicates_match_all_pairs(corpus):
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(60, 300))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):  # copies with a few words changed or added
            copy = list(words)
            for _ in range(rng.randint(0, len(words) // 60)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    order = list(range(len(texts)))
    rng.shuffle(order)
    texts = [texts[i] for i in order]
    hashes, ones = WordHashes(), np.ones(near_duplicates.COUNTERS, np.float32)
    sets = [near_duplicates.shingles(t, hashes) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_duplicates.similarity(sets[i], sets[j], ones) >= 0.8:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    docs = corpus([(i, t, "s") for i, t in enumerate(texts)])
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == dict(enumerate(root))
    assert near_duplicates.one_of_each(docs).count() == len(set(root))


@pytest.mark.parametrize("exact", [True, False])
def test_large_groups_of_copies_keep_their_near_copies(corpus, exact):
    """Made-up texts: a third of the rows are copies of one text, equal or with a word changed in each."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]

    def changed(*places):
        return " ".join("new%d" % rng.randrange(10**9) if i in places else w for i, w in enumerate(words))

    texts = [changed() if exact else changed(rng.randrange(300)) for _ in range(100)]
    texts += [changed(*range(10, 10 + 6 * n, 6)) for n in (5, 5, 5, 5)]  # similar by 0.84 to the unchanged text
    texts += [" ".join(f"v{rng.randrange(10**6)}" for _ in range(100)) for _ in range(200)]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(corpus([(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert {found[i] for i in range(104)} == {0}
    assert all(found[i] == i for i in range(104, 304))


def test_weighted_sampling_follows_similarity():
    rng = np.random.default_rng(1)
    ids = np.unique(rng.integers(0, 2**63, 400, np.uint64))
    a, b = rng.uniform(0.5, 3, len(ids)), rng.uniform(0.5, 3, len(ids))
    same = []
    for salt in range(150):
        x = near_duplicates.mix(ids + np.uint64(salt))
        same.append((near_duplicates.band_keys(x, a) == near_duplicates.band_keys(x, b)).mean())
    expected = (np.minimum(a, b).sum() / np.maximum(a, b).sum()) ** near_duplicates.ROWS
    assert abs(np.mean(same) - expected) < 0.05


def test_odd_rows(odd, corpus):
    assert near_duplicates.duplicate_classes(odd).count() == odd.count()
    assert near_duplicates.one_of_each(odd).columns == odd.columns
    classes = {(r.doc_id, r.class_id) for r in near_duplicates.duplicate_classes(odd).collect()}
    assert {(2, 2), (3, 2), (None, 2), (1, 1)} <= classes
    kept = suffix_order.without_earlier_strings(odd).collect()
    assert len(kept) == odd.count() and sum(r.n_removed for r in kept) == 0
    rest = suffix_trees.without_repeated_sequences(odd).collect()
    assert sorted(r.n_removed for r in rest if r.doc_id == 1) == [0, 90, 90]
    none = corpus([])
    assert near_duplicates.duplicate_classes(none).count() == 0
    assert suffix_order.without_earlier_strings(none).count() == 0
    assert suffix_trees.without_repeated_sequences(none).count() == 0


def test_chains_of_small_changes_stay_together(corpus, monkeypatch):
    """Made-up texts, each close to the one before only, so most share keys with texts they aren't similar to."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4000)
    words = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(80):
        words[(i * 7) % 100] = f"new{i}"
        texts.append(" ".join(words))
    found = near_duplicates.duplicate_classes(corpus([(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert {r.class_id for r in found} == {0}


def test_bridges_connect_classes_once():
    ones = np.ones(near_duplicates.COUNTERS, np.float32)
    ids = np.arange(100, dtype=np.uint64)
    sets = [(ids[a:a + 60], np.ones(60, np.int64)) for a in (0, 1, 2, 3, 40)]
    pairs = near_duplicates.bridges(sets, [5, 5, 7, 8, 9], ones, 0.8)
    assert len(pairs) == 2 and {i for p in pairs for i in p} <= {0, 1, 2, 3}


def test_key_ranges_stay_mapped_without_open_files(tmp_path):
    arrays = SortedArrays(str(tmp_path), 700)
    keys = np.arange(700, dtype=np.uint64) << np.uint64(32)
    for part in range(700):
        arrays.save("cell", part, keys[part:part + 1], first=np.array([part]))
    before = len(os.listdir("/proc/self/fd"))
    there, first = arrays.find("cell", keys, np.arange(700), "first")
    assert there.all() and first.tolist() == list(range(700))
    assert len(os.listdir("/proc/self/fd")) <= before + 1
    misses = _mapped.cache_info().misses
    arrays.find("cell", keys, np.arange(700), "first")
    assert _mapped.cache_info().misses == misses

