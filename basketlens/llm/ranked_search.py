"""Ranked search for words: the best documents for each query, with exact scores.

Documents are indexed in blocks. A block is a grid of terms and documents
whose filled cells hold the term's impact on the document's score. It is
stored as a quadtree: each node stands for a square of the grid, keeps the
largest impact inside, and has children for those of its quarters that hold
anything; a square with a single impact isn't divided further.

A query walks the paths of all its terms down the tree together, most
promising ranges of documents first. The largest impacts of a range bound the
score of its documents, so ranges that can't reach the best documents found so
far are never opened. At single documents the bound is the exact score.

Terms are runs of letters and digits, where every character outside ASCII counts
as a letter. Only A-Z are lower-cased. Scores follow BM25 in whole numbers:
a term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and its impact
``10^9 * tf div (1000 * tf + 12 * m)``, where ``m`` is a document's length in
per cent of the average, drawn towards 100 (``75 + 25 * n * N div L``).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.shared_files import new_folder
from basketlens.llm.words import Words, pieces, split_words, texts_of
from basketlens.sources.stages import write_and_reload

# Text bytes indexed together. A block is built and searched within one task.
BLOCK_BYTES = 4 << 20
# Terms lie 2^ROW_SPACING rows apart, so that ranges of so many documents have squares for each term alone.
ROW_SPACING = 6
# Ranges opened at once. It changes only the speed.
RANGES_AT_ONCE = 64
# Queries searched in one pass over the index; they are sent to all tasks.
QUERIES_AT_ONCE = 10_000

TREE = ("nodes", "levels", "quarters", "peaks", "cell")

# What each byte of a text becomes: letters and digits stay, A-Z are lower-cased, the rest separates terms.
TERM_BYTES = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)
TERM_BYTES[0x41:0x5B] += 0x20
# Children of a node are stored one after another: which one a quarter is, given the set of quarters that exist.
CHILD_RANK = np.array([[bin(mask & ((1 << quarter) - 1)).count("1") for quarter in range(4)] for mask in range(16)])


class Quadtree(NamedTuple):
    """Nodes from the root on, level by level; the last one stands for empty squares.

    ``quarters`` has a bit for each child, none where a single impact is left;
    then ``cell`` tells its place in the square. ``first`` is the first child.
    Where ``quarters`` has a bit, ``cell`` means nothing and isn't stored.
    """

    levels: int
    quarters: np.ndarray
    peaks: np.ndarray
    cell: np.ndarray
    first: np.ndarray


def split_terms(texts: pa.Array) -> Words:
    """Terms of every text."""
    _, offsets, data = texts.buffers()
    if data is not None and data.size:
        data = pa.py_buffer(TERM_BYTES[np.frombuffer(data, np.uint8)])
    return split_words(pa.LargeStringArray.from_buffers(len(texts), offsets, data), lower=False)


def spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit before each bit of 32-bit numbers."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | (values << np.uint64(shift))) & np.uint64(mask)
    return values


def build_tree(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """``levels, quarters, peaks, cell`` of the quadtree over the given cells of a grid."""
    levels = max(int(rows.max()), int(columns.max()), 1).bit_length()
    codes = (spread(rows) << np.uint64(1)) | spread(columns)
    order = np.argsort(codes)
    codes, impacts = codes[order], impacts[order]
    quarters, peaks, cells = [], [], []
    for level in range(levels, -1, -1):
        square = codes >> np.uint64(2 * level)
        first = np.flatnonzero(np.append(True, square[1:] != square[:-1]))
        sizes = np.diff(np.append(first, len(codes)))
        peaks.append(np.maximum.reduceat(impacts, first))
        alone = sizes == 1
        cells.append(codes[first[alone]] & np.uint64((1 << (2 * level)) - 1))
        divided = np.repeat(~alone, sizes)
        codes, impacts = codes[divided], impacts[divided]
        exists = np.zeros(len(first), np.uint8)
        if len(codes):
            inner = codes >> np.uint64(2 * level - 2)
            child = np.flatnonzero(np.append(True, inner[1:] != inner[:-1]))
            parent = np.repeat(np.flatnonzero(~alone), sizes[~alone])[child]
            np.bitwise_or.at(exists, parent, np.uint8(1) << (inner[child] & np.uint64(3)).astype(np.uint8))
        quarters.append(exists)
        if not len(codes):
            break
    return levels, np.concatenate(quarters), np.concatenate(peaks), np.concatenate(cells)


def shrink(values: np.ndarray) -> bytes:
    """An array as compressed bytes, a third of its size in memory and on the way between processes."""
    return pa.compress(np.ascontiguousarray(values), codec="zstd", asbytes=True)


def expand(stored: bytes, count: int, kind: type) -> np.ndarray:
    """The ``count`` values of a stored array."""
    return np.frombuffer(pa.decompress(stored, count * np.dtype(kind).itemsize, codec="zstd"), kind)


def load_tree(nodes: int, levels: int, quarters: bytes, peaks: bytes, cell: bytes) -> Quadtree:
    """A stored quadtree, ready to be searched."""
    exists = np.append(expand(quarters, nodes, np.uint8), np.uint8(0))
    children = CHILD_RANK[exists, 3] + (exists >> 3)
    cells, alone = np.zeros(len(exists), np.int64), np.flatnonzero(exists[:-1] == 0)
    cells[alone] = expand(cell, len(alone), np.int64)
    return Quadtree(levels, exists, np.append(expand(peaks, nodes, np.int32), 0).astype(np.int64), cells,
                    np.cumsum(children, dtype=np.int64) - children + 1)


def best_documents(tree: Quadtree, rows: np.ndarray, weights: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and scores of the ``count`` best documents for weighted rows, best first, then by column.

    Documents that score less than ``least`` (1 or more) may be left out.
    """
    nodes, starts = np.zeros((1, len(rows)), np.int64), np.zeros(1, np.int64)
    levels, bounds = np.full(1, tree.levels), np.array([weights.sum() * tree.peaks[0]])
    columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while len(bounds):
        if len(bounds) > RANGES_AT_ONCE:
            order = np.argpartition(-bounds, RANGES_AT_ONCE)
            now, later = order[:RANGES_AT_ONCE], order[RANGES_AT_ONCE:]
        else:
            now, later = np.arange(len(bounds)), np.zeros(0, np.int64)
        level = levels[now][:, None, None] - 1
        quarter = (((rows >> level) & 1) << 1) | np.array([0, 1])[None, :, None]
        parent = nodes[now][:, None, :]
        exists = tree.quarters[parent]
        # A single impact stays where it is for as long as it lies in the quarter.
        inside = np.where(exists == 0, ((tree.cell[parent] >> (2 * level)) & 3) == quarter, (exists >> quarter) & 1)
        child = np.where(exists == 0, parent, tree.first[parent] + CHILD_RANK[exists, quarter])
        child = np.where(inside, child, len(tree.peaks) - 1).reshape(-1, len(rows))
        bound = tree.peaks[child] @ weights
        level = np.repeat(levels[now] - 1, 2)
        start = (starts[now][:, None] + (np.array([0, 1]) << (levels[now][:, None] - 1))).reshape(-1)
        single = (level == 0) & (bound >= least)
        if single.any():
            columns, scores = np.append(columns, start[single]), np.append(scores, bound[single])
            best = np.lexsort((columns, -scores))[:count]
            columns, scores = columns[best], scores[best]
            if len(scores) == count:
                least = max(least, int(scores[-1]))
        opened = (level > 0) & (bound >= least)
        waiting = later[bounds[later] >= least]
        nodes = np.concatenate([nodes[waiting], child[opened]])
        starts, levels = np.append(starts[waiting], start[opened]), np.append(levels[waiting], level[opened])
        bounds = np.append(bounds[waiting], bound[opened])
    return columns, scores


def corpus_size(docs: DataFrame, text_column: str) -> tuple[int, int]:
    """Number of documents that have a term, and of all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = total = 0
        for piece in pieces(batches, "text"):
            sizes = np.diff(split_terms(texts_of(piece, "text")).offsets)
            filled, total = filled + int((sizes > 0).sum()), total + int(sizes.sum())
        yield pa.RecordBatch.from_pydict({"filled": [filled], "total": [total]})

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "filled bigint, total bigint")
    found = counted.agg(F.sum("filled"), F.sum("total")).first()
    return found[0] or 0, found[1] or 0


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Index every document of a table for ``search``; returns the index, written to the session's shared folder.

    A row of the index holds a block of documents: their ids, all their terms with
    how many documents hold each, and the quadtree. Null texts and texts
    without a term are in no block. Repeated rows are documents of their own.
    """
    documents, terms = corpus_size(docs, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", BLOCK_BYTES):
            piece = piece.take(pc.sort_indices(piece.column("id")))  # equal scores go by id, so columns do too
            words = split_terms(texts_of(piece, "text"))
            if not len(words.codes):
                continue
            sizes = np.diff(words.offsets)
            kinds = len(words.vocabulary)
            found, tf = np.unique(np.repeat(np.arange(len(sizes)), sizes) * kinds + words.codes, return_counts=True)
            column, term = found // kinds, found % kinds
            held = np.bincount(term, minlength=kinds)
            order = np.argsort(-held, kind="stable")  # terms that are alike frequent lie together
            row = np.empty(kinds, np.int64)
            row[order] = np.arange(kinds)
            length = 75 + 25 * sizes * documents // terms
            impact = (1_000_000_000 * tf // (1000 * tf + 12 * length[column])).astype(np.int32)
            levels, *tree = build_tree(row[term] << ROW_SPACING, column, impact)
            names = words.vocabulary.take(pa.array(order)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), piece.column("id")),
                 pa.ListArray.from_arrays(pa.array([0, kinds], pa.int32()), names),
                 pa.array([held[order].astype(np.int32).tobytes()]), pa.array([len(tree[0])]), pa.array([levels], pa.int32()),
                 *[pa.array([shrink(part)]) for part in tree], pa.array([documents])],
                ["ids", "terms", "held", "nodes", "levels", "quarters", "peaks", "cell", "documents"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    blocks = rows.mapInArrow(run, f"ids array<{rows.schema['id'].dataType.simpleString()}>, terms array<string>, held binary, "
                                  "nodes bigint, levels int, quarters binary, peaks binary, cell binary, documents bigint")
    return write_and_reload(blocks, new_folder(docs.sparkSession, "search"), "index")


def document_frequencies(index: DataFrame, wanted: list[str]) -> dict[str, int]:
    """How many documents hold each of the wanted terms."""
    values = pa.array(wanted, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(values), np.int64)
        for batch in batches:
            for k in range(batch.num_rows):
                at = pc.index_in(values, value_set=batch.column("terms")[k].values)
                known = pc.is_valid(at).to_numpy(zero_copy_only=False)
                held = np.frombuffer(batch.column("held")[k].as_py(), np.int32)
                total[known] += held[at.drop_null().to_numpy()]
        yield pa.RecordBatch.from_arrays([values, pa.array(total)], ["term", "held"])

    counted = index.select("terms", "held").mapInArrow(run, "term string, held bigint")
    return dict(counted.groupBy("term").agg(F.sum("held")).collect())


def search(index: DataFrame, queries: DataFrame, count: int = 20, id_column: str = "item_id",
           text_column: str = "text") -> DataFrame:
    """The ``count`` best documents of an index for every query: ``query_id, rank, id, score``.

    Only documents with a score above 0 are returned; equal scores go by
    ascending document id. Words that a query repeats count each time. Null texts
    and texts without a known term find nothing; each of several rows with
    the same query id is answered by itself. An empty index finds nothing.
    """
    asked = queries.select(F.col(id_column).alias("query_id"), F.col(text_column).alias("text"))
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    best = None
    lot: list = []
    rows = asked.toLocalIterator()
    while lot := [row for _, row in zip(range(QUERIES_AT_ONCE), rows)]:
        found = _search_lot(index, lot, asked.schema["query_id"].dataType.simpleString(), id_type, count)
        best = found if best is None else best.unionByName(found)
    if best is None:
        kind = asked.schema["query_id"].dataType.simpleString()
        return queries.sparkSession.createDataFrame([], f"query_id {kind}, rank int, id {id_type}, score bigint")
    return best


def _search_lot(index: DataFrame, lot: list, query_type: str, id_type: str, count: int) -> DataFrame:
    words = split_terms(pa.array([row["text"] or "" for row in lot], pa.large_string()))
    vocabulary = words.vocabulary.to_pylist()
    held = document_frequencies(index, vocabulary)
    size = index.select("documents").limit(1).collect()
    documents = size[0][0] if size else 0
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(term, 0) + 1))) for term in vocabulary], np.int64)
    values = pa.array(vocabulary, pa.string())
    asked = []
    for begin, end in zip(words.offsets[:-1], words.offsets[1:]):
        times = Counter(words.codes[begin:end].tolist())
        codes = np.fromiter(times.keys(), np.int64, len(times))
        asked.append((codes, weight[codes] * np.fromiter(times.values(), np.int64, len(times))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(asked), np.int64)  # what a document must reach, given those that this task has seen
        for batch in batches:
            for k in range(batch.num_rows):
                tree = load_tree(*[batch.column(name)[k].as_py() for name in TREE])
                rows = pc.fill_null(pc.index_in(values, value_set=batch.column("terms")[k].values), -1).to_numpy().astype(np.int64)
                query, column, score = [], [], []
                for number, (codes, weights) in enumerate(asked):
                    known = (rows[codes] >= 0) & (weights > 0)
                    if known.any():
                        columns, scores = best_documents(tree, rows[codes[known]] << ROW_SPACING, weights[known], count, int(least[number]))
                        if len(scores) == count:
                            least[number] = max(least[number], int(scores[-1]))
                        query.append(np.full(len(columns), number))
                        column.append(columns)
                        score.append(scores)
                if query:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(query)), batch.column("ids")[k].values.take(pa.array(np.concatenate(column))),
                         pa.array(np.concatenate(score))], ["query", "id", "score"])

    found = (index.select("ids", "terms", *TREE)
             .mapInArrow(run, f"query bigint, id {id_type}, score bigint"))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    names = index.sparkSession.createDataFrame([(k, row["query_id"]) for k, row in enumerate(lot)], f"query bigint, query_id {query_type}")
    return ranked.join(names, "query").select("query_id", "rank", "id", "score")
