"""Near duplicates by weighted minhash over five-word shingles.

A shingle's weight is how often the text has it, less where a large part of all documents has it too
(TF-IDF). Documents are counted after copies are merged, so copies don't lower the weight of their own
text: equal texts count as one, and a text that draws mostly the same shingles as another isn't counted. Improved consistent weighted sampling draws shingles
so that two texts draw the same one with a probability equal to their weighted Jaccard similarity;
draws in groups (bands) form keys, and texts that share a key are candidates. A link needs a weighted
Jaccard similarity of at least the threshold, computed from the whole texts. Linked texts form classes.

Each text is first compared with one text of each of its keys, which finds most of every class. Where a
key's texts then still belong to several classes, all those of different classes are compared, so no
link between texts that share a key is lost. Texts of a frequent key are dealt out in blocks of bounded
size, and each task compares two blocks. Document frequencies are counted in a table of fixed size: what other
shingles add by chance stays the same small share of all documents at any corpus size.

Defined results: null and empty texts form one class; a text of fewer than five words is one shingle;
a class is named by its smallest doc_id (null only if it has no other); rows stay as they are, repeated or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import SortedArrays, part_of
from tillflow.llm.common import WordHashes, mix, rows, scratch, shuffle_width, words_of
from tillflow.sources.tables import TableStore

SHINGLE = 5
BANDS, ROWS = 8, 3
#: Characters of a key's texts that are compared as one block.
BLOCK = 2 << 20
#: Counters of document frequencies, and the share of documents from which a shingle weighs less.
COUNTERS, COMMON = 1 << 18, 0.1
#: Share of equal draws from which a text counts as a copy when documents are counted.
ALIKE = 0.6
_rng = np.random.default_rng(5)
_DRAWS = BANDS * ROWS
#: Random numbers that shingles look up by parts of their hash: two gamma(2, 1) and one uniform.
_R = _rng.gamma(2, 1, 4096).astype(np.float32)
_C = np.log(_rng.gamma(2, 1, 4096)).astype(np.float32)
_BETA = _rng.random(4096).astype(np.float32)
_FACTORS = (_rng.integers(1, 2**63, _DRAWS, np.uint64) * np.uint64(2) + np.uint64(1))[:, None]


def shingles(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's distinct shingles, and how often it has each."""
    h = hashes.of(words_of(text))
    n = max(1, len(h) - SHINGLE + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(h))):
        out = (out ^ h[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mix(out), return_counts=True)


def weights(ids: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return counts * rarity[(ids >> np.uint64(46)).astype(np.int64)]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], rarity: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    x, y = weights(*a, rarity), weights(*b, rarity)
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(x[i], y[j]).sum()
    return float(shared / (x.sum() + y.sum() - shared))


def draws(ids: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Consistent weighted samples of the shingles."""
    x = ids * _FACTORS
    r, beta = _R[x >> np.uint64(52)], _BETA[(x >> np.uint64(40)) & np.uint64(4095)]
    t = np.floor(np.log(weight).astype(np.float32) / r + beta)
    score = _C[(x >> np.uint64(28)) & np.uint64(4095)] - r * (t - beta + 1)
    at = score.argmin(axis=1)
    return mix(ids[at] + t[np.arange(_DRAWS), at].astype(np.int64).astype(np.uint64) * np.uint64(7919))


def keys_of(drawn: np.ndarray) -> np.ndarray:
    """Keys of the bands, for the draws of one text or (along the last axis) of several."""
    keys = np.zeros((*drawn.shape[:-1], BANDS), np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(31) + drawn[..., k::ROWS])
    return keys


def band_keys(ids: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return keys_of(draws(ids, weight))


def _members(texts: DataFrame, rarity: np.ndarray, store: TableStore, name: str) -> DataFrame:
    """Texts (node) by each key they share, with one text of the key (other) and a byte of each draw of both."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            nodes, seen = batch.column("node").to_pylist(), {}
            for node, text in zip(nodes, batch.column("text").to_pylist()):
                if node not in seen:
                    ids, counts = shingles(text, hashes)
                    seen[node] = draws(ids, weights(ids, counts, rarity))
            drawn = np.array(list(seen.values()), np.uint64).reshape(-1, _DRAWS)
            keys = mix(keys_of(drawn) + np.arange(BANDS, dtype=np.uint64))
            short = [d.tobytes() for d in drawn.astype(np.uint8) for _ in range(BANDS)]
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(np.repeat(list(seen), BANDS) if seen else [], pa.string()),
                "key": pa.array(keys.ravel().view(np.int64)), "drawn": pa.array(short, pa.binary())})

    keys = store.put(f"{name}-keys", texts.mapInArrow(keyed, "node string, key long, drawn binary").distinct())
    shared = keys.groupBy("key").agg(F.count("*").alias("many"), F.min(F.struct("node", "drawn")).alias("lead")).filter("many > 1")
    shared = shared.select("key", F.col("lead.node").alias("other"), F.col("lead.drawn").alias("other_drawn"))
    return store.put(f"{name}-members", keys.join(shared, "key"))


def _standing(rows_: DataFrame, members: DataFrame, store: TableStore) -> tuple[SortedArrays, int]:
    """How many rows share the count of one document, 0 for near copies of another text; and the number of documents.

    The arrays leave out texts that stand for themselves.
    """

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, _DRAWS) for x in (a, b))
        return pd.Series((left == right).mean(axis=1))

    near = (members.filter("node != other").filter(alike("drawn", "other_drawn") >= ALIKE)
            .select("node", F.lit(0).cast("long").alias("near")).distinct())
    counted = store.put("standing", rows_.groupBy("node").agg(F.count("*").alias("many")).join(near, "node", "left")
                        .select("node", F.coalesce("near", "many").alias("many")))
    parts = shuffle_width(rows_.sparkSession)
    arrays = SortedArrays.within(store, parts)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, many = [], []
        for batch in batches:
            nodes.append(_numbers(batch.column("node").to_pylist()))
            many.append(batch.column("many").to_numpy())
        if nodes:
            keys, many = np.concatenate(nodes), np.concatenate(many)
            part, order = part_of(keys, parts), np.argsort(keys)
            for p in np.unique(part).tolist():
                own = order[part[order] == p]
                arrays.save("text", p, keys[own], many=many[own])
            yield pa.RecordBatch.from_pydict({"texts": [len(keys)]})

    part = F.shiftright(F.conv(F.substring("node", 1, 8), 16, 10).cast("long") * parts, 32).cast("int")
    store.put("saved", counted.filter("many != 1").repartitionById(parts, part).mapInArrow(save, "texts long"))
    return arrays, counted.filter("many > 0").count()


def _numbers(nodes: list[str]) -> np.ndarray:
    return np.fromiter((int(n[:16], 16) for n in nodes), np.uint64, len(nodes))


def _rarity(texts: DataFrame, standing: SortedArrays, total: int) -> np.ndarray:
    """Weight of a shingle by its counter: 1, or less if more than a COMMON share of documents has it."""
    slices = 16
    width = COUNTERS // slices

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), np.zeros(COUNTERS)
        for batch in batches:
            nodes = _numbers(batch.column("node").to_pylist())
            there, many = standing.find("text", nodes, part_of(nodes, standing.parts), "many")
            many[~there] = 1
            for i in np.flatnonzero(many).tolist():
                np.add.at(seen, (shingles(batch.column("text")[i].as_py(), hashes)[0] >> np.uint64(46)).astype(np.int64), 1 / many[i])
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(slices), pa.int32()),
                                          "counts": [seen[i * width:(i + 1) * width].tobytes() for i in range(slices)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(list(sums), pa.int32()),
                                          "counts": pa.array([v.tobytes() for v in sums.values()], pa.binary())})

    ddl = "slice int, counts binary"
    found = texts.mapInArrow(count, ddl).repartitionById(slices, F.col("slice")).mapInArrow(add, ddl)
    frequency = np.zeros(COUNTERS)
    for i, counts in found.collect():  # one table of fixed size
        frequency[i * width:(i + 1) * width] = np.frombuffer(counts)
    idf = np.log1p(total / np.maximum(frequency, 1)) / np.log1p(1 / COMMON)
    return np.minimum(idf, 1).astype(np.float32)


def _verified(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """The pairs whose whole texts are similar enough."""

    @F.pandas_udf("double")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for left, right in batches:
            yield pd.Series([similarity(shingles(a, hashes), shingles(b, hashes), rarity) for a, b in zip(left, right)],
                            dtype="float64")

    left = texts.select("node", F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("other"), F.col("text").alias("right"))
    return (pairs.join(left, "node").join(right, "other")
            .select("node", "other", similar("left", "right").alias("similarity")).filter(F.col("similarity") >= threshold))


def bridges(sets: list[tuple[np.ndarray, np.ndarray]], classes: list[int], rarity: np.ndarray,
            threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that connect different classes: no more than it takes to connect them."""
    weight = np.concatenate([weights(*s, rarity) for s in sets])
    found, code = np.unique(np.concatenate([s[0] for s in sets]), return_inverse=True)
    starts = np.cumsum([0, *(len(s[0]) for s in sets)])
    total = np.add.reduceat(weight, starts[:-1])
    _, label, many = np.unique(classes, return_inverse=True, return_counts=True)
    own, out = np.zeros(len(found), weight.dtype), []
    for i in np.flatnonzero(label != many.argmax()).tolist():  # others meet the largest class this way too
        a, b = starts[i], starts[i + 1]
        own[code[a:b]] = weight[a:b]
        both = np.add.reduceat(np.minimum(own[code], weight), starts[:-1])
        own[code[a:b]] = 0
        for j in np.flatnonzero(both >= threshold * (total[i] + total - both)).tolist():
            if label[j] != label[i]:
                out.append((i, j))
                label[label == label[j]] = label[i]
    return out


def _links_across(members: DataFrame, roots: DataFrame, texts: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """Links (node, other) between texts that share a key, but not yet a class."""
    placed = (members.select("key", "node").join(roots, "node", "left").join(texts.select("node", "size"), "node")
              .select("key", "node", "size", F.xxhash64(F.coalesce("root", "node")).alias("root")))
    # Two texts of a key have been compared already.
    several = (placed.groupBy("key").agg(F.count("*").alias("many"), F.min("root").alias("low"), F.max("root").alias("high"),
                                         F.ceil(F.sum("size") / BLOCK).alias("blocks"))
               .filter("many > 2 and low != high").select("key", F.greatest("blocks", F.lit(1)).alias("blocks")))
    dealt = placed.join(several, "key").withColumn("own", F.expr("pmod(xxhash64(node), blocks)")).withColumn(
        "with", F.explode(F.expr("filter(sequence(0L, blocks - 1), b -> b != own or blocks = 1)")))
    dealt = dealt.select("key", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "node", "root")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for _, group in groupby(rows(batches, "key", "a", "b", "node", "root", "text"), itemgetter(0, 1, 2)):
            nodes, classes, sets = zip(*((r[3], r[4], shingles(r[5], hashes)) for r in group))
            pairs = bridges(sets, classes, rarity, threshold)
            yield pa.RecordBatch.from_pydict({"node": pa.array([nodes[i] for i, _ in pairs], pa.string()),
                                              "other": pa.array([nodes[j] for _, j in pairs], pa.string())})

    return (dealt.join(texts.select("node", "text"), "node").repartition("key", "a", "b")
            .sortWithinPartitions("key", "a", "b").mapInArrow(compare, "node string, other string"))


def components(links: DataFrame, store: TableStore) -> DataFrame:
    """node and the smallest node it is connected to, for every node of links (node, other)."""
    edges = store.put("links-0", links.select(F.greatest("node", "other").alias("u"), F.least("node", "other").alias("v"))
                      .filter("u != v").distinct())
    before, turn = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Larger neighbours of each node go to its smallest neighbour, then smaller ones do.
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = store.put(f"large-{turn}", large)
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = store.put(f"links-{turn}", small.select("e.*").filter("u != v").distinct())


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, node (digest of the text), root (one node of the class), class_id and class_size of every row."""
    spark = docs.sparkSession
    store = scratch(spark)
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = named.withColumn("node", F.md5("text"))
    rows_ = store.put("rows", named.select("doc_id", "node"))
    texts = named.select("node", "text")
    plain = np.ones(COUNTERS, np.float32)
    members = _members(texts, plain, store, "plain")
    rarity = _rarity(texts, *_standing(rows_, members, store))
    if (rarity != plain).any():  # otherwise all keys would be the same again
        members = _members(texts, rarity, store, "weighted")
    read = texts.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    read = store.put("texts", read.withColumn("size", F.length("text").cast("long")))
    first = members.filter("node != other").select("node", "other").distinct()
    links = store.put("leading", _verified(first, read, rarity, threshold).select("node", "other"))
    roots = components(links, store)
    across = store.put("across", _links_across(members, roots, read, rarity, threshold))
    roots = components(roots.withColumnRenamed("root", "other").union(across), scratch(spark))
    placed = rows_.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(classes, "root").select("doc_id", "node", "root", "class_id", "class_size")


def one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """docs with one row of each class of near duplicates: the one with the smallest doc_id."""
    classes = scratch(docs.sparkSession).put("classes", duplicate_classes(docs, threshold))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    kept = classes.groupBy("root").agg(F.min(order).alias("kept")).select(F.col("kept.doc_id").alias("_id"),
                                                                          F.col("kept.node").alias("_node"))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("long").alias("_doc_id"),
                        F.md5(F.coalesce("text", F.lit(""))).alias("_text"))
    chosen = keyed.join(kept, (keyed["_text"] == kept["_node"]) & keyed["_doc_id"].eqNullSafe(kept["_id"]), "left_semi")
    return chosen.groupBy("_text").agg(F.first("doc").alias("doc")).select("doc.*")
