"""Adaptive context-mixing range coder for token ids.

``encode_block`` codes a stretch of ids into one block that stands alone: it
starts from an empty model, lists the distinct ids it holds and carries a
checksum. The stretch is laid out as lanes of equal length that are coded
side by side, so numpy advances one id in every lane at a time. All lanes of a
block share one model, which therefore learns from thousands of ids per step.

For each id the model mixes three predictions. The last two ids (order 2) and
the last id (order 1) each name the id that mostly followed them so far. How
often they were right lately makes a context more or less sure, and the record
of contexts that were as sure decides which part of the range a name gets. The
rest belongs to order 0, the counts of all ids so far.
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

BLOCK = 1 << 21
LANES = 4096
HEADER = struct.Struct("<IIIII")  # ids, their CRC-32, lanes, distinct ids, bytes of the compressed tables
PAIR_BITS = 18  # the order-2 table has 2 ** PAIR_BITS places
# How a context's confidence in the id it names (0 to 7) changes, by 2 * confidence + whether it was right.
CHANGES = np.array([0, 1, -1, 1, -1, 1, -1, 1, -1, 1, -1, 1, -1, 1, -1, 0], np.int64)
CONTEXTS = 128  # two confidences and whether both contexts name the same id
MIX_BITS = np.uint64(16)
LEAST_REST = 1024  # share of order 0, in 65536ths, that no context can take
RENEW = 4  # steps between updates of the shares of contexts
HALF, LOW_HALF = np.uint64(32), np.uint64((1 << 32) - 1)


class Mixer:
    """The model of one block. Encoder and decoder feed it the same ids, so it predicts the same to both.

    Ids are places in the block's sorted list of distinct ids. The range of an
    id has two parts: one of three outcomes (order 2 was right, else order 1,
    or neither) and, within the last, the id's share in order 0. Right guesses
    take the place ``distinct``, which has all of order 0.
    """

    def __init__(self, distinct: int, lanes: int, decodes: bool = False):
        self.distinct, self.decodes = distinct, decodes
        self.bits = np.uint64(min(distinct.bit_length() + 4, 24))
        self.counts = np.zeros(distinct, np.int64)
        self.recent: list[np.ndarray] = []
        self.step = self.refresh_at = 0
        self.followers = [np.zeros(1 << PAIR_BITS, np.int64), np.zeros(distinct, np.int64)]  # id * 8 + confidence
        self.outcomes = np.tile(np.array([2, 2, 8, 0], np.int64), CONTEXTS)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def divide_order_0(self) -> None:
        """Divide the range of order 0 by the counts so far; every id keeps a share."""
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.distinct)
        self.recent = []
        whole = 1 << int(self.bits)
        weights = np.cumsum(8 * self.counts + 1)
        ends = weights * (whole - self.distinct) // weights[-1] + np.arange(1, self.distinct + 1)
        sizes = np.diff(ends, prepend=0)
        self.starts = np.concatenate([[0], ends[:-1], [0]]).astype(np.uint64)
        self.sizes = np.append(sizes, whole).astype(np.uint64)
        if self.decodes:
            self.owners = np.repeat(np.arange(self.distinct), sizes)
        self.refresh_at = self.step + 1 + self.step // 8

    def divide_outcomes(self) -> None:
        """Divide the whole range of every context by how often its outcomes came."""
        counts = self.outcomes.reshape(-1, 4)
        ends = np.zeros((CONTEXTS, 5), np.int64)
        ends[:, 1:3] = np.cumsum(counts[:, :2], axis=1) * (65534 - LEAST_REST) // counts.sum(axis=1)[:, None] + [1, 2]
        ends[:, 3:] = 65536
        self.outcome_starts, self.outcome_sizes = ends[:, :4].astype(np.uint64).ravel(), np.diff(ends).astype(np.uint64).ravel()

    def predict(self) -> None:
        """Look up what both contexts of every lane name (``two``, ``one``), and where their outcomes lie (``context``)."""
        if self.step == self.refresh_at:
            self.divide_order_0()
        if self.step % RENEW == 0:
            self.divide_outcomes()
        self.at = [(self.before * 40503 + self.last * 30011) & ((1 << PAIR_BITS) - 1), self.last]
        self.entries = [table[at] for table, at in zip(self.followers, self.at)]
        self.sure = [entry & 7 for entry in self.entries]
        self.two, self.one = (entry >> 3 for entry in self.entries)
        self.context = (self.sure[0] << 6) + (self.sure[1] << 3) + ((self.two == self.one) << 2)

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        """Take in the ids that came; ``outcome`` is the context's place plus 0, 1 or 2."""
        self.outcomes += np.bincount(outcome, minlength=4 * CONTEXTS)
        fresh = ids << 3 | 1
        for table, at, entry, sure, named in zip(self.followers, self.at, self.entries, self.sure, (self.two, self.one)):
            change = CHANGES[(sure << 1) + (named == ids)]
            table[at] = np.where(change | sure, entry + change, fresh)
        self.recent.append(ids)
        self.before, self.last = self.last, ids
        self.step += 1


def distinct_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ids, and the place of every id among them."""
    if int(ids.max()) >= 1 << 22:
        return np.unique(ids, return_inverse=True)
    there = np.bincount(ids) > 0
    return np.flatnonzero(there).astype("<u4"), (np.cumsum(there) - 1)[ids]


def encode_block(ids: np.ndarray) -> bytes:
    """Code 1 to ``BLOCK`` ids of up to 32 bits."""
    ids = np.ascontiguousarray(ids, "<u4")
    known, places = distinct_ids(ids)
    lanes = min(2 * math.isqrt(len(ids)), LANES, len(ids))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(steps * lanes, np.int64)
    grid[:len(ids)] = places
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    mixer = Mixer(len(known), lanes)
    # 32-bit words of every lane; a carry is added to the last word and passed on at the end
    words, sizes = np.zeros((steps + 2, lanes), np.uint64), np.zeros(lanes, np.int64)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))

    def add(low: np.ndarray, start: np.ndarray) -> np.ndarray:
        total = low + start
        if len(carried := np.flatnonzero(total < low)):
            words[sizes[carried] - 1, carried] += np.uint64(1)
        return total

    for now in grid:
        mixer.predict()
        missed = now != mixer.two
        outcome = mixer.context + missed + (missed & (now != mixer.one))
        unit = width >> MIX_BITS
        start, width = mixer.outcome_starts[outcome] * unit, mixer.outcome_sizes[outcome] * unit
        place = np.where(outcome & 2, now, mixer.distinct)
        part = width >> mixer.bits
        low, width = add(low, start + mixer.starts[place] * part), mixer.sizes[place] * part
        ready = np.flatnonzero(width <= LOW_HALF)
        out = low[ready]
        words[sizes[ready], ready] = out >> HALF
        sizes[ready] += 1
        low[ready] = out << HALF
        width[ready] <<= HALF
        mixer.learn(now, outcome)
    words[sizes, np.arange(lanes)] = add(low, np.full(lanes, LOW_HALF)) >> HALF
    sizes += 1
    words = words[:sizes.max()]
    for k in range(len(words) - 1, 0, -1):
        words[k - 1] += words[k] >> HALF
    kept = words.astype("<u4").T[np.arange(len(words)) < sizes[:, None]]
    tables = zlib.compress(np.diff(known, prepend=known[:1]).astype("<u4").tobytes() + known[:1].tobytes()
                           + sizes.astype("<u4").tobytes())
    return HEADER.pack(len(ids), zlib.crc32(ids), lanes, len(known), len(tables)) + tables + kept.tobytes()


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a coded block; raises ``ValueError`` if they don't have its checksum."""
    count, checksum, lanes, distinct, length = HEADER.unpack_from(data)
    try:
        tables = np.frombuffer(zlib.decompress(data[HEADER.size:HEADER.size + length]), "<u4")
    except zlib.error as error:
        raise ValueError("a block of token ids is damaged") from error
    known = tables[distinct] + np.cumsum(tables[:distinct], dtype=np.uint32)
    ends = np.cumsum(tables[distinct + 1:], dtype=np.int64)
    words = np.append(np.frombuffer(data, "<u4", offset=HEADER.size + length), 0).astype(np.uint64)
    at = np.append(0, ends[:-1])

    def following(lanes: np.ndarray) -> np.ndarray:
        """The next word of some lanes; zeros follow the last."""
        place = at[lanes]
        at[lanes] += 1
        return words[np.where(place < ends[lanes], place, len(words) - 1)]

    everywhere = np.arange(lanes)
    ahead = following(everywhere) << HALF  # the code minus the lower end of the range
    ahead |= following(everywhere)
    width, mixer = np.full(lanes, ~np.uint64(0)), Mixer(distinct, lanes, decodes=True)
    grid = np.zeros((-(-count // lanes), lanes), np.int64)
    for step in range(len(grid)):
        mixer.predict()
        unit = width >> MIX_BITS
        second = ahead >= mixer.outcome_starts[mixer.context + 1] * unit
        outcome = mixer.context + second + (ahead >= mixer.outcome_starts[mixer.context + 2] * unit)
        ahead -= mixer.outcome_starts[outcome] * unit
        part = (mixer.outcome_sizes[outcome] * unit) >> mixer.bits
        plain = np.flatnonzero(outcome & 2)
        found = mixer.owners.take((ahead[plain] // part[plain]).astype(np.int64), mode="clip")
        now = np.where(second, mixer.one, mixer.two)
        now[plain] = found
        place = np.full(lanes, distinct)
        place[plain] = found
        ahead -= mixer.starts[place] * part
        width = mixer.sizes[place] * part
        ready = np.flatnonzero(width <= LOW_HALF)
        ahead[ready] = (ahead[ready] << HALF) | following(ready)
        width[ready] <<= HALF
        mixer.learn(now, outcome)
        grid[step] = now
    ids = np.ascontiguousarray(known[grid.T.reshape(-1)[:count]], "<u4")
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block of token ids is damaged")
    return ids
