"""Similarity join on word n-grams with signature trees.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold. Documents with equal sets count as one. The others are
dealt into groves by MinHash keys: a pair at the threshold shares no grove
with a probability below ``MISSED``, and pairs above it even more rarely.

The documents of a grove hang in a signature tree. A leaf holds a document's
bitmap of hashed n-grams and its size; each node above holds the OR of its
children's bitmaps, the range of their sizes and the most n-grams that share
a bit. Two trees (or one with itself) are walked from the top: the bits that
two nodes have in common bound the overlap of any pair below them, and node
pairs that can't reach the threshold are dropped. Pairs of leaves that
remain are compared by their full sets, unless links found so far connect
them already. Every link between two components is found this way, and the
links returned never outnumber the documents of a grove.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import unused_name
from basketlens.llm.components import smallest_reachable
from basketlens.llm.words import hash_words, mix, pieces, split_words, texts_of
from basketlens.sources.stages import cut_lineage

MISSED = 1e-9
KEY_HASHES = 3
BITS = 1024
FANOUT = 8
# Documents of one tree. A larger grove becomes several trees, and each pair of them is walked by a task of its own.
TREE_DOCUMENTS = 4096


def grove_keys(threshold: float) -> int:
    """How many keys of ``KEY_HASHES`` MinHashes make a pair at the threshold meet but for ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - threshold ** KEY_HASHES))


def gram_sets(texts: pa.Array, words_per_gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit n-gram hashes of each text, after each other, with their offsets.

    A text with fewer words than ``words_per_gram`` has one n-gram of all its words; one without words has none.
    """
    words = split_words(texts)
    hashes = hash_words(words.vocabulary)[words.codes]
    counts = np.diff(words.offsets)
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(words_per_gram):
        ahead = hashes[k:]
        grams[:len(ahead)] = mix(grams[:len(ahead)] * np.uint64(3) + ahead)
    sets = []
    for start, count in zip(words.offsets[:-1].tolist(), counts.tolist()):
        if count >= words_per_gram:
            sets.append(np.unique(grams[start:start + count - words_per_gram + 1]))
        else:
            whole = np.zeros(min(count, 1), np.uint64)
            for value in hashes[start:start + count]:
                whole = mix(whole * np.uint64(5) + value)
            sets.append(whole)
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)


def signatures(docs: DataFrame, words_per_gram: int, keys: int) -> DataFrame:
    """``id, size, whole`` (a hash of the set) and ``keys`` (MinHash keys) of every document."""
    seeds = mix(np.arange(1, keys * KEY_HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            grams, offsets = gram_sets(texts_of(piece, "text"), words_per_gram)
            sizes = np.diff(offsets)
            filled = np.flatnonzero(sizes)
            found = np.zeros((len(piece), keys), np.uint64)
            whole = np.zeros((2, len(piece)), np.uint64)
            if len(filled):
                starts = offsets[:-1][filled]
                whole[0, filled] = np.add.reduceat(mix(grams), starts)
                whole[1, filled] = np.add.reduceat(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), starts)
                for k, seed in enumerate(seeds):
                    least = np.minimum.reduceat((grams ^ seed) * np.uint64(0x9E3779B97F4A7C15), starts)
                    found[filled, k // KEY_HASHES] = mix(found[filled, k // KEY_HASHES] + least)
            names = [f"{a:016x}{b:016x}" for a, b in whole.T.tolist()]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(piece) + 1) * keys, pa.int32()),
                                             pa.array(found.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(sizes), pa.array(names), lists],
                                             ["id", "size", "whole", "keys"])

    return docs.select("id", "text").mapInArrow(sign, "id bigint, size bigint, whole string, keys array<bigint>")


class Tree:
    """A signature tree over documents in their given order: ``levels[0]`` are the leaves, the last level is the root."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], np.int64)
        bits = np.zeros((len(sets), BITS), bool)
        owner = np.repeat(np.arange(len(sets)), sizes)
        bits[owner, (np.concatenate(sets) % np.uint64(BITS)).astype(np.int64)] = True
        shared = sizes - bits.sum(axis=1)
        self.levels = [(np.packbits(bits, axis=1).view(np.uint64), sizes, sizes, shared)]
        while len(self.levels[-1][1]) > 1:
            maps, least, most, shared = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts), np.maximum.reduceat(shared, starts)))


def possible(one: tuple, a: np.ndarray, other: tuple, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which node pairs may have a linked pair of documents below them.

    Common n-grams lie on common bits; at most ``shared`` of a document's
    n-grams lie on a bit that another of its n-grams has taken.
    """
    common = np.bitwise_count(one[0][a] & other[0][b]).sum(axis=1, dtype=np.int64) + np.minimum(one[3][a], other[3][b])
    overlap = np.minimum(common, np.minimum(one[2][a], other[2][b]))
    needed = threshold / (1 + threshold) * (one[1][a] + other[1][b])
    sizes_fit = (one[2][a] >= threshold * other[1][b] - 1e-6) & (other[2][b] >= threshold * one[1][a] - 1e-6)
    return sizes_fit & (overlap >= needed - 1e-6)


def leaf_pairs(one: Tree, other: Tree, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Walk two trees (or one twice) from their roots down to the pairs of documents that may link."""
    depth = max(len(one.levels), len(other.levels))
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for level in range(depth - 1, -1, -1):
        left, right = (tree.levels[min(level, len(tree.levels) - 1)] for tree in (one, other))
        if level < depth - 1:
            for tree, first in ((one, True), (other, False)):
                if level < len(tree.levels) - 1:
                    nodes = a if first else b
                    below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    rest = np.repeat(b if first else a, FANOUT)
                    real = below < len(tree.levels[level][1])
                    a, b = (below[real], rest[real]) if first else (rest[real], below[real])
        if one is other:
            a, b = a[a <= b], b[a <= b]
        kept = np.concatenate([possible(left, a[k:k + 65536], right, b[k:k + 65536], threshold)
                               for k in range(0, len(a), 65536)]) if len(a) else np.zeros(0, bool)
        a, b = a[kept], b[kept]
    return (a[a != b], b[a != b]) if one is other else (a, b)


def linked(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= ``percent`` * union, for sorted sets."""
    at = np.searchsorted(one, other)
    both = int((one[np.minimum(at, len(one) - 1)] == other).sum())
    return 100 * both >= percent * (len(one) + len(other) - both)


def grove_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever documents of a grove are connected, at most one fewer than documents.

    ``side`` tells the two trees of a pair apart; with one side only, the tree is joined with itself.
    """
    order = np.lexsort((ids, [int(s[0]) for s in sets], [len(s) for s in sets], side))
    root = list(range(len(ids)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    parts = [order[side[order] == k] for k in np.unique(side)]
    trees = [Tree([sets[k] for k in part]) for part in parts]
    links = []
    a, b = leaf_pairs(trees[0], trees[-1], percent / 100)
    for x, y in zip(parts[0][a].tolist(), parts[-1][b].tolist()):
        p, q = find(x), find(y)
        if p != q and linked(sets[x], sets[y], percent):
            root[max(p, q)] = min(p, q)
            links.append((int(ids[x]), int(ids[y])))
    return links


def join_groves(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of all groves of a task; rows come sorted by grove."""
    grove, rows = None, []

    def close() -> list[tuple[int, int]]:
        if len(rows) < 2:
            return []
        ids, side, grams = zip(*rows)
        return grove_links(np.array(ids), [np.frombuffer(g, np.uint64) for g in grams], np.array(side), percent)

    for batch in batches:
        links = []
        for start in range(0, len(batch), 256):
            for row in batch.slice(start, 256).to_pylist():
                if row["grove"] != grove:
                    links += close()
                    grove, rows = row["grove"], []
                rows.append((row["id"], row["side"], row["grams"]))
        if links:
            yield pa.RecordBatch.from_pydict({"a": [x for x, _ in links], "b": [y for _, y in links]})
    if links := close():
        yield pa.RecordBatch.from_pydict({"a": [x for x, _ in links], "b": [y for _, y in links]})


def deal_groves(classes: DataFrame) -> DataFrame:
    """``id, groves`` for every class that shares a MinHash key with another.

    Groves with the same members are one. A grove of more than
    ``TREE_DOCUMENTS`` is cut into parts, and every pair of parts becomes a
    grove with two sides.
    """
    rows = classes.select("id", F.posexplode("keys").alias("place", "key"))
    shared = (rows.groupBy("place", "key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"),
                                               F.bit_xor(F.xxhash64("id")).alias("members"))
              .where(F.col("n") > 1))
    once = shared.groupBy("members", "n", "first").agg(F.min(F.struct("place", "key")).alias("of"))
    once = once.select("of.place", "of.key", F.ceil(F.col("n") / TREE_DOCUMENTS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")

    def pair(other: Column) -> Column:
        low, high = F.least(other, F.col("part")), F.greatest(other, F.col("part"))
        return F.struct(F.xxhash64("place", "key", low, high).alias("grove"), (F.col("part") == high).cast("int").alias("side"))

    return (rows.join(once, ["place", "key"]).withColumn("part", part)
            .withColumn("groves", F.transform(F.sequence(F.lit(0), F.col("parts") - 1), pair))
            .groupBy("id").agg(F.flatten(F.collect_list("groves")).alias("groves")))


def similar_documents(docs: DataFrame, percent: int = 80, words_per_gram: int = 5, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``id, n_grams, component`` for every document; ``component`` is the smallest id it reaches by links.

    Two documents link when 100 * intersection >= ``percent`` * union of
    their n-gram sets. A document without words links with nothing, and
    neither does one without an id. Rows that repeat an id get a row each.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signed = cut_lineage(signatures(docs, words_per_gram, grove_keys(percent / 100)))
    real = signed.where((F.col("size") > 0) & F.col("id").isNotNull())
    classes = real.groupBy("whole").agg(F.min("id").alias("id"), F.first("keys").alias("keys"))
    groves = cut_lineage(deal_groves(classes))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 1 << 20):
            grams, offsets = gram_sets(texts_of(piece, "text"), words_per_gram)
            for k, (name, places) in enumerate(zip(piece.column("id").to_pylist(), piece.column("groves").to_pylist())):
                data = grams[offsets[k]:offsets[k + 1]].tobytes()
                for start in range(0, len(places), 64):
                    some = places[start:start + 64]
                    yield pa.RecordBatch.from_pydict({
                        "grove": pa.array([p["grove"] for p in some], pa.int64()), "side": pa.array([p["side"] for p in some], pa.int32()),
                        "id": pa.array([name] * len(some), pa.int64()), "grams": pa.array([data] * len(some), pa.binary())})

    members = docs.join(groves, "id").mapInArrow(dealt, "grove bigint, side int, id bigint, grams binary")
    links = (members.repartition("grove").sortWithinPartitions("grove")
             .mapInArrow(lambda batches: join_groves(batches, percent), "a bigint, b bigint"))
    reached = smallest_reachable(links)
    labels = (classes.select("whole", "id").join(reached, F.col("id") == F.col("node"))
              .select("whole", "component"))
    least = classes.select("whole", F.col("id").alias("own"))
    named = least.join(labels, "whole", "left").select("whole", F.coalesce("component", "own").alias("component"))
    return (signed.join(named, (signed["whole"] == named["whole"]) & (F.col("size") > 0) & F.col("id").isNotNull(), "left")
            .select("id", F.col("size").alias("n_grams"), F.coalesce("component", "id").alias("component")))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of linked ones, the one with the smallest id.

    Columns are unchanged. Rows that repeat an id go only if all of them are copies of another document.
    """
    copy = unused_name(docs, "copy")
    copies = (similar_documents(docs, id_column=id_column, text_column=text_column).where(F.col("id").isNotNull())
              .groupBy("id").agg(F.min(F.col("component") != F.col("id")).alias("all")).where(F.col("all"))
              .select(F.col("id").alias(copy)))
    return docs.join(copies, F.col(f"`{id_column}`") == F.col(copy), "left_anti")
