"""Passages in which a text repeats itself: runs of words with a period.

A run is a stretch of words in which words ``period`` apart are identical, at
least ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words long, and as long as
it can be. Inside a run of period ``q`` at least ``3 * q`` words equal the word
``q`` places on. So some sequence of that many words (a gram) comes again
exactly ``q`` places later, and nowhere in between, or the period would be
shorter. For periods from ``2^j`` up to twice that, the next places of all
grams of ``3 * 2^j`` words are therefore seeds of every run. Seeds are extended
to both sides on their lag, and a table of how far each lag is covered keeps
a run from being extended twice.

Grams are compared by 64-bit hashes and confirmed word by word. A run can only
be missed if another gram of the same text has the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import Words, mix, pieces, split_words, texts_of

LEAST_WORDS = 6
LEAST_PERIODS = 4


def joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of the grams made of a left gram and the right gram that starts ``shift`` words later."""
    size = max(len(right) - shift, 0)
    return mix(left[:size] * np.uint64(0x9E3779B97F4A7C15) + right[shift:])


def gram_levels(codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """``first_period, words, hashes`` of the grams that seed the periods from ``first_period`` up to its double."""
    one = mix(codes.astype(np.uint64) + np.uint64(1))
    two = joined(one, one, 1)
    four = joined(two, two, 2)
    yield 1, 5, joined(four, one, 4)
    period, size, grams = 2, 6, joined(four, two, 4)
    while True:
        yield period, size, grams
        period, size, grams = period * 2, size * 2, joined(grams, grams, size)


def find_seeds(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``lag, position`` of the first of each row of neighbouring seeds, sorted. ``ends``: end of each word's text."""
    lags, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = np.arange(len(codes))
    for period, size, grams in gram_levels(codes):
        at = at[at + size <= ends[at]]
        if not len(at):
            break
        found = grams[at]
        order = np.argsort(found, kind="stable")
        found, sorted_at = found[order], at[order]
        again = (found[1:] == found[:-1]) & (ends[sorted_at[1:]] == ends[sorted_at[:-1]])
        lag = np.diff(sorted_at)
        seed = again & (lag >= period) & (lag < 2 * period)
        lags.append(lag[seed])
        places.append(sorted_at[:-1][seed])
        # A longer gram can only come again where its beginning does.
        at = np.sort(sorted_at[np.append(again, False) | np.append(False, again)])
    lag, place = np.concatenate(lags), np.concatenate(places)
    order = np.lexsort((place, lag))
    lag, place = lag[order], place[order]
    first = np.append(True, (np.diff(lag) != 0) | (np.diff(place) != 1))[:len(lag)]
    return lag[first], place[first]


def equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays agree, looking at ever longer parts."""
    done, step, most = 0, 64, min(len(left), len(right))
    while done < most:
        stop = min(done + step, most)
        differ = np.flatnonzero(left[done:stop] != right[done:stop])
        if len(differ):
            return done + int(differ[0])
        done, step = stop, step * 2
    return most


def find_runs(words: Words) -> np.ndarray:
    """``start, length, period`` of every run of all texts by start, then period; starts count words over all texts."""
    codes, sizes = words.codes, np.diff(words.offsets)
    ends = np.repeat(words.offsets[1:], sizes)
    begins = np.repeat(words.offsets[:-1], sizes)
    covered: dict[int, int] = {}
    runs = []
    for lag, place in zip(*(a.tolist() for a in find_seeds(codes, ends))):
        if place < covered.get(lag, 0):
            continue
        begin, end = begins[place], ends[place]
        stop = place + equal_ahead(codes[place:end - lag], codes[place + lag:end])
        start = place - equal_ahead(codes[begin:place][::-1], codes[begin + lag:place + lag][::-1])
        covered[lag] = stop
        if stop - start + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            runs.append((start, stop - start + lag, lag))
    return np.array(sorted(runs, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def collapse(words: Words, runs: np.ndarray) -> pa.Array:
    """The words of each text joined by blanks, each run cut down to its first period."""
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    offsets = np.append(0, np.cumsum(kept))[words.offsets]
    lists = pa.LargeListArray.from_arrays(pa.array(offsets), words.vocabulary.take(pa.array(words.codes[kept])))
    return pc.binary_join(lists, pa.scalar(" ", words.vocabulary.type))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Runs of every text: ``id, runs, collapsed``, one row per row of ``docs``.

    ``runs`` holds ``start`` (word number from 0), ``length`` and ``period`` by
    start, then period. ``collapsed`` is the text with each run cut down to its
    first period and words joined by one blank. Null, empty and blank texts
    have no runs and collapse to an empty text. Repeated rows are all
    returned, an empty table gives an empty one, and other columns are left out.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(texts_of(piece, "text"), lower=False)
            runs = find_runs(words)
            owner = np.searchsorted(words.offsets, runs[:, 0], side="right") - 1
            columns = [pa.array(runs[:, 0] - words.offsets[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(piece.num_rows + 1)), pa.int32()),
                                             pa.StructArray.from_arrays(columns, fields=list(run_type)))
            yield pa.RecordBatch.from_arrays([piece.column("id"), lists, collapse(words, runs).cast(pa.string())],
                                             ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, "
                                "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
