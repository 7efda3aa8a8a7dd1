"""Finding secrets in texts: credentials by their form, and strings that look random.

Three patterns find what has a known form. Beyond them, long runs of key-like characters are
candidates: a window slides over each, its character counts are updated by the one that enters and
the one that leaves, and where the Shannon entropy exceeds the class's threshold the window is part
of a secret. Each alphabet has its own threshold, as random strings of few different characters reach
less. What is found but only looks random (allow-list) is left out; the patterns' finds stay.

Defined results: a null or empty text has no secrets. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Where any class can have a candidate.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Character class, window length, and the entropy in bits from which a window counts. At 16 characters
#: 99.5 % of random strings of the class reach it.
CLASSES = ((re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 24, 4.0), (re.compile(r"[A-Za-z0-9+/_-]{24,}"), 24, 4.0),
           (re.compile(r"[0-9A-F]{24,}"), 24, 3.0), (re.compile(r"[A-Za-z0-9]{16,}"), 16, 3.28),
           (re.compile(r"[a-z0-9]{16,}"), 16, 3.08), (re.compile(r"[A-Z0-9]{16,}"), 16, 3.02),
           (re.compile(r"[0-9a-f]{16,}|[0-9A-F]{16,}"), 16, 2.61))
#: Identifiers and placeholders that are no secrets.
ALLOWED = re.compile(r"\d+|.*(example|placeholder|xxxx|https?).*", re.IGNORECASE)
UUID = re.compile(r"(?<![0-9a-z])[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}(?![0-9a-z])", re.IGNORECASE)
#: Names reach the entropy of keys, but can be spoken: they have no eight consonants in a row, no capital
#: between a small letter and another capital, and more vowels than chance gives to keys.
UNSPEAKABLE = re.compile(r"(?i:[b-df-hj-np-tv-xz]{8})|[a-z][A-Z](?=[A-Z0-9])|[A-Z]{2}[a-z][A-Z]")
NUMBER, SEPARATOR, VOWEL, LETTER = (re.compile(p) for p in (r"\d+", r"[-_/]", "[aeiouAEIOU]", "[A-Za-z]"))
_BITS = [0.0] + [n * math.log2(n) for n in range(1, 65)]


def random_spans(run: str, window: int, threshold: float) -> Iterator[tuple[int, int]]:
    """Merged windows of run whose entropy reaches the threshold."""
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the counts of the window
    span = None
    for i, c in enumerate(run):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _BITS[n + 1] - _BITS[n]
        if i >= window:
            n = counts[run[i - window]]
            counts[run[i - window]] = n - 1
            total += _BITS[n - 1] - _BITS[n]
        if i >= window - 1 and math.log2(window) - total / window >= threshold:
            if span and i - window + 1 <= span[1]:
                span = (span[0], i + 1)
            else:
                if span:
                    yield span
                span = (i - window + 1, i + 1)
    if span:
        yield span


def is_name(span: str) -> bool:
    """Whether a span reads like words with a number, or one between separators, as in file names and identifiers."""
    vowels = len(VOWEL.findall(span)) / max(1, len(LETTER.findall(span)))
    return (vowels >= (0.3 if span.isupper() else 0.2) and len(NUMBER.findall(span)) <= 1 + len(SEPARATOR.findall(span))
            and not UNSPEAKABLE.search(span))


def covered_by(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """Tells whether a stretch lies inside any of the spans, by the farthest end of those that start before it."""
    spans = sorted(spans)
    starts, ends = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))

    def covered(a: int, b: int) -> bool:
        at = bisect_right(starts, a)
        return at > 0 and ends[at - 1] >= b

    return covered


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, number of its kind, end) of every secret, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = covered_by([(a, b) for a, _, b in found])
    random: list[tuple[int, int]] = []
    for candidate in RUN.finditer(text):
        if not any(c.isdigit() for c in candidate[0]):
            continue
        ids = covered_by([m.span() for m in UUID.finditer(text, *candidate.span())])
        for pattern, window, threshold in CLASSES:
            for m in pattern.finditer(text, *candidate.span()):
                for a, b in random_spans(m[0], window, threshold):
                    span = m[0][a:b]
                    a, b = a + m.start(), b + m.start()
                    if (any(c.isdigit() for c in span) and not ALLOWED.fullmatch(span)
                            and not is_name(span) and not known(a, b) and not ids(a, b)):
                        random.append((a, b))
    merged: list[tuple[int, int]] = []
    for a, b in sorted(random):
        if merged and a < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return sorted(found + [(a, 3, b) for a, b in merged])


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """text with each secret replaced by a mark; overlapping ones by one mark."""
    out, done = [], 0
    for a, kind, b in spans:
        if a >= done:
            out += [text[done:a], f"[{KINDS[kind]} removed]"]
        done = max(done, b)
    return "".join(out) + text[done:]


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) of a text column's secrets."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [(KINDS[k], a, b) for a, k, b in find_secrets(t or "")])

    return spans(text)


def redacted(text: Column) -> Column:
    """The text without its secrets; a null text stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t and redact(t, find_secrets(t)))

    return clean(text)


def secret_report(docs: DataFrame) -> DataFrame:
    """doc_id and the spans found in each document."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), secret_spans(F.col("text")).alias("spans"))
