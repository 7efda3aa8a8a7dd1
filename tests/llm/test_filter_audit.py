"""The filter audit against a plain simulation of every order."""

import random
import re
from collections import Counter
from itertools import permutations

from tillflow.llm import filter_audit

DOCS = "doc_id long, text string, lang string, docs string, part string, key string"
LABELS = "doc_id long, quality int, toxic int"


def failed(text, doc_id, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             bool(re.search(r"[#$%&*|]", text)), doc_id is not None and first[text] < doc_id]
    return {"ABCDE"[i] for i, r in enumerate(rules) if r}


def simulated(docs, labels):
    first = {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    parts = {}
    for i, text, lang, *_ in docs:
        parts.setdefault(lang or "", []).append((i, failed(text or "", i, first)))
    result, shares = {}, Counter()
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                out = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shares[part, f] += len(out)
                result[part, order, step] = [
                    len(left), len(out), sum(f in r[1] for r in rows) - len(out), sum(r[1] == {f} for r in rows),
                    sum(r[0] in good for r in out), sum(r[0] in toxic for r in out)]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_audit_matches_a_simulation_of_every_order(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "é" * 30, "ABC def " * 60, "a b " * 5000 + "#"]
    for _ in range(60):
        words = [rng.choice(["w", "W", "Z$", " ", "x|"]) + str(rng.randint(0, 300)) for _ in range(rng.choice([20, 99, 100, 150]))]
        texts.append(rng.choice([" ", "\n", "\x0b"]).join(words))
    # Copies, repeated rows, repeated and missing ids and labels, all made up.
    docs = [(rng.choice([None, *range(90)]), rng.choice(texts), rng.choice(["en", "de", "", None]), "x", "y", "z") for _ in range(250)]
    docs += docs[:20]
    labels = [(rng.choice([None, *range(90)]), rng.choice([0, 1, None]), rng.choice([0, 1, None])) for _ in range(70)]
    found = filter_audit.filter_audit(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == simulated(docs, labels)
    assert len(found) == 3 * 600


def test_empty_tables(spark):
    nothing, no_labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert filter_audit.filter_audit(nothing, no_labels).count() == 0
    one = spark.createDataFrame([(1, "a", "en", "", "", "")], DOCS)
    assert filter_audit.filter_audit(one, no_labels).count() == 600
