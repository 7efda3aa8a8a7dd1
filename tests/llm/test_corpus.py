"""Source mixing, the language model and the whole pipeline."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillflow.llm import jobs, language_model, mixing


def test_targets_stop_at_twice_the_source():
    goal = mixing.targets([100, 1000, 1000, 0], [3, 1, 2, 3], 1.5, 2.0)
    assert goal == [200.0, pytest.approx(2950 / 3), pytest.approx(5900 / 3), 0.0]
    assert mixing.targets([10, 1000], [3, 1], 1.5, 2.0) == [20.0, 1495.0]


def test_permutation_reaches_every_block_once():
    for size in (1, 2, 3, 17, 1000):
        out = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9, np.uint64))
        assert sorted(out) == list(range(size))


def test_mix_meets_targets(spark, data_dir):
    docs = jobs.documents(spark, f"{data_dir}/sf0.001")
    found, pieces = mixing.mixed(docs, block=16)
    rows = found.collect()
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source.setdefault(r.source, []).append(r)
    for own in by_source.values():
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 32
    again = mixing.mixed(docs.repartition(5), block=16)[0]
    assert Counter((r.doc_id, r.taken) for r in rows) == Counter((r.doc_id, r.taken) for r in again.collect())
    assert pieces.agg(F.sum("words")).first()[0] == sum(r.taken for r in rows)


def test_mixed_texts_of_odd_rows(odd, corpus):
    texts = mixing.mixed_texts(odd)
    assert texts.columns == odd.columns
    sizes = {r.doc_id: r.taken for r in mixing.mixed(odd)[0].filter("doc_id in (7, 9)").collect()}
    words = Counter()
    for r in texts.filter("doc_id in (7, 9)").collect():
        words[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert words == sizes
    assert mixing.mixed(corpus([]))[0].count() == 0
    assert mixing.words_at("a b  c\nd e", [(0, 1), (1, 2), (4, 1)]) == "a b  c\ne"


def test_model_probabilities_add_up(corpus):
    texts = ["the cat sat on the mat", "the dog sat on the log", "a cat and a dog", "The end", "the cat ran"]
    model = language_model.train(corpus([(i, t, "s") for i, t in enumerate(texts)]))
    vocabulary = sorted({w for t in texts for w in t.lower().split()})
    hashes = language_model.WordHashes()
    for before in ("the", "cat", "neverseen", "a"):
        total = 0.0
        for word in [*vocabulary, None, "unknown"]:
            tokens, starts = language_model.tokens_of([f"{before} {word or ''}"], hashes)
            total += 10 ** model.log10(tokens, starts)[1]
        assert total == pytest.approx(1)


def test_base_scores_and_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: (r.text or "").encode().lower().split() for r in jobs.documents(spark, folder).collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, ws in texts.items() if i not in held for w in [*ws, None])
    total = sum(counts.values())
    rows = jobs.language_model_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*texts[r.doc_id], None]
        known = [counts[w] for w in tokens]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(tokens), total)
        assert r.n_known == sum(c > 0 for c in known)
        assert r.base_score == pytest.approx(sum(np.log10((c + 1) / (total + len(counts) + 1)) for c in known))
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_model_of_odd_rows(odd, corpus):
    model = language_model.train(odd)
    assert language_model.scores(odd, model).count() == odd.count()
    none = language_model.train(corpus([]))
    row = language_model.scores(corpus([(1, "a b", "s")]), none).first()
    assert (row.n_known, row.score, row.base_score) == (0, 0.0, 0.0)


def test_stages_keep_the_columns(spark, odd, corpus):
    for docs in (odd, corpus([])):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            out = jobs.scratch(spark).put("stage", stage(spark, docs, ""))
            assert out.columns == docs.columns or number == len(corpus_pipeline.STAGES) - 1
            docs = out
