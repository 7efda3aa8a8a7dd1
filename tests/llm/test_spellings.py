"""Spelling variants against a search over all pairs of words."""

import random
import re
import zlib
from collections import Counter

from tillflow.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(docs):
    counts = Counter()
    for i, text, _ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            draw = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            counts[run if draw % 199 else run[:draw % len(run)] + run[draw % len(run) + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [u for u in words if one_edit(w, u)] for w in words}
    form = {w: min(us, key=lambda u: (-words[u], u)) for w, us in near.items() if us}
    form = {w: f for w, f in form.items() if words[f] >= 5 * words[w]}
    result = {}
    for w in words:
        root = w
        while root in form:
            root = form[root]
        result[w] = (form.get(w), root, words[w], len(near[w]), words.get(form.get(w)))
    return result


def test_variants_match_a_search_over_all_pairs(corpus, odd):
    rng = random.Random(1)
    # Made-up words that share beginnings, ends and runs of one letter, some extremely long.
    seeds = ["aaaaaa", "aaabbb", "interest", "internet", "Éclairé", "ÀÀàÿÿÿÿ", "x" * 3000, "abcabcabc"]
    vocabulary = set(seeds)
    for _ in range(500):
        w = list(rng.choice(sorted(vocabulary)))
        at = rng.randrange(len(w))
        w[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "t", "É", "à"])
        vocabulary.add("".join(w))
    docs = []
    for k in range(60):
        words = [w for w in rng.sample(sorted(vocabulary), 150) for _ in range((1, 1, 1, 7, 50)[zlib.crc32(w.encode()) % 5])]
        docs.append((rng.choice([None, k]), rng.choice([" ", ", ", "1", "\n"]).join(words), "s"))
    docs += docs[:5] + [(r.doc_id, r.text, r.source) for r in odd.collect()]
    found = {r.word: tuple(r)[1:] for r in spellings.spelling_variants(corpus(docs)).collect()}
    assert found == expected(docs)
    assert sum(r[0] is not None for r in found.values()) > 20 and any(r[1] != r[0] for w, r in found.items() if r[0])


def test_empty_vocabulary(corpus):
    assert spellings.spelling_variants(corpus([])).count() == 0
    assert spellings.spelling_variants(corpus([(1, None, None), (2, "short words only", "s")])).count() == 0


def test_chains_lead_to_their_last_word(spark):
    from tillflow.llm.common import scratch

    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)] + [("v", "w3")], "word string, root string")
    assert {r.root for r in spellings.last_of_chains(links, scratch(spark)).collect()} == {"w11"}
