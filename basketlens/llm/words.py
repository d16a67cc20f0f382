"""Arrow helpers that split texts into words inside a task, in bounded pieces.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Only A-Z are lower-cased. Splitting and
dictionary encoding run in Arrow's compiled kernels, so whatever is computed
per word (hashes, token ids, features) is computed once per distinct word of
a piece and gathered with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once inside a task. Longer single texts make a piece of their own.
PIECE_BYTES = 4 << 20


class Words(NamedTuple):
    """Words of a list of texts: ``vocabulary[codes[offsets[i]:offsets[i + 1]]]`` are those of text ``i``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def pieces(batches: Iterator[pa.RecordBatch], column: str | int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``limit`` bytes in each (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(int(np.searchsorted(ends, done + limit, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])
    pa.default_memory_pool().release_unused()  # workers live on after a task


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The text column of a batch with nulls as empty strings, copied out of the batch.

    The copy matters: Arrow's case kernels misread a sliced array that was cast to 64-bit offsets.
    """
    rows = pa.array(np.arange(batch.num_rows))
    return pc.fill_null(batch.column(column).take(rows).cast(pa.large_string()), "")


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split every text into words and number the distinct ones."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = lists.offsets.to_numpy()
    words = lists.values.slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    offsets = (offsets - offsets[0]).astype(np.int64)
    filled = pc.greater(pc.binary_length(words), 0)
    kept = np.zeros(len(words) + 1, np.int64)
    np.cumsum(filled.to_numpy(zero_copy_only=False), out=kept[1:])
    if kept[-1] < len(words):  # white space at either end of a text leaves empty pieces
        words, offsets = words.filter(filled), kept[offsets]
    encoded = words.dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False), offsets, encoded.dictionary)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, the same in every task and on every machine."""
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for w in vocabulary.cast(pa.large_binary()).to_pylist()), np.uint64, len(vocabulary))


def mix(values: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads the bits of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
