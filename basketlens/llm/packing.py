"""Pack token sequences of one fixed capacity with as little empty room as possible.

Only the length of a document matters for where it fits, and there are no more
lengths than the capacity has tokens. So Spark counts the documents of each
length, the plan is made from these few counts for all documents at once, and
Spark deals every document its place. The plan is the same for a thousand
documents and for a billion, and its size depends on the capacity alone.

Documents above a third of the capacity share a sequence with at most one
other of their kind: from the longest on, each is matched with the longest that
still fits. Smaller ones then fill the gaps, from the longest on, each in the
smallest gap that holds it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketlens.llm.shared_files import new_folder
from basketlens.sources.stages import write_and_reload


class SequencePlan:
    """Where the pieces of each length go, in lots that fill equal gaps of neighbouring sequences.

    A lot ``(length, first, sequence, each, offset)`` takes the pieces of a
    length from number ``first`` on: ``each`` of them go into one sequence at
    ``offset``, the next ones into the following sequence, and so on.
    """

    def __init__(self, counts: np.ndarray, capacity: int) -> None:
        """``counts[n]`` is the number of pieces of ``n`` tokens, for ``n`` up to ``capacity``."""
        self.capacity, self.sequences = capacity, 0
        self.left, self.placed = [int(n) for n in counts], [0] * (capacity + 1)
        self.lots: list[tuple[int, int, int, int, int]] = []
        self.rooms: list[int] = []  # sorted; each has its groups of sequences in self.groups
        self.groups: dict[int, list[tuple[int, int]]] = {}
        self.match_large()
        self.fill_gaps()

    def open(self, count: int) -> int:
        """Number of the first of ``count`` new sequences."""
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, sequence: int, count: int, each: int, room: int) -> int:
        """Put ``each`` pieces into each of ``count`` sequences that have ``room``; returns what room is left."""
        self.lots.append((length, self.placed[length], sequence, each, self.capacity - room))
        self.placed[length] += count * each
        self.left[length] -= count * each
        return room - each * length

    def keep_room(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if not self.groups.get(room):
                insort(self.rooms, room)
            self.groups.setdefault(room, []).append((sequence, count))

    def match_large(self) -> None:
        least = self.capacity // 3 + 1
        for length in range(self.capacity, least - 1, -1):
            while self.left[length]:
                partner = min(length, self.capacity - length)
                while partner >= least and self.left[partner] < (2 if partner == length else 1):
                    partner -= 1
                if partner < least:
                    count = self.left[length]
                    sequence = self.open(count)
                    self.keep_room(self.put(length, sequence, count, 1, self.capacity), sequence, count)
                elif partner == length:
                    count = self.left[length] // 2
                    sequence = self.open(count)
                    self.keep_room(self.put(length, sequence, count, 2, self.capacity), sequence, count)
                else:
                    count = min(self.left[length], self.left[partner])
                    sequence = self.open(count)
                    room = self.put(length, sequence, count, 1, self.capacity)
                    self.keep_room(self.put(partner, sequence, count, 1, room), sequence, count)

    def fill_gaps(self) -> None:
        for length in range(self.capacity // 3, 0, -1):
            while self.left[length]:
                at = bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    count = -(-self.left[length] // (self.capacity // length))
                    self.keep_room(self.capacity, self.open(count), count)
                    continue
                room = self.rooms[at]
                sequence, count = self.groups[room].pop()
                if not self.groups[room]:
                    del self.rooms[at]
                # Once a gap has taken a piece it is the smallest, so it takes more until it is too small.
                each = min(room // length, self.left[length])
                filled = min(count, self.left[length] // each)
                self.keep_room(room, sequence + filled, count - filled)
                self.keep_room(self.put(length, sequence, filled, each, room), sequence, filled)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Lots sorted by length and first number, and the keys (length * 2^44 + number) to find them by."""
        lots = np.array(sorted(self.lots), np.int64).reshape(-1, 5)
        return lots, (lots[:, 0] << 44) + lots[:, 1]


def cut_documents(tokens: DataFrame, capacity: int) -> DataFrame:
    """Cut ``(id, ids)`` rows, ids packed as 32-bit integers, into pieces of at most ``capacity`` tokens.

    Returns ``id, piece, start, length, ids``; all pieces but a document's last
    are full. Null and empty ids give no piece; repeated rows are cut each.
    """
    width = 4 * capacity
    last = F.ceil(F.octet_length("ids") / F.lit(width)).cast("int") - F.lit(1)
    slices = F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
        k.alias("piece"), F.substring(F.col("ids"), k * F.lit(width) + F.lit(1), F.lit(width)).alias("ids")))
    return (tokens.where(F.octet_length("ids") > 0).select("id", F.explode(slices).alias("cut"))
            .select("id", "cut.piece", (F.col("cut.piece") * F.lit(capacity).cast("bigint")).alias("start"),
                    (F.octet_length("cut.ids") / F.lit(4)).cast("bigint").alias("length"), "cut.ids"))


def number_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each length within this task (``block``), from 0."""
    seen: dict[int, int] = {}
    block = TaskContext.get().partitionId()
    for batch in batches:
        lengths = batch.column("length").to_numpy(zero_copy_only=False)
        order = np.argsort(lengths, kind="stable")
        found, first, count = np.unique(lengths[order], return_index=True, return_counts=True)
        before = np.array([seen.get(n, 0) for n in found.tolist()], np.int64)
        number = np.empty(len(lengths), np.int64)
        number[order] = np.arange(len(lengths)) + np.repeat(before - first, count)
        seen.update(zip(found.tolist(), (before + count).tolist()))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), block, np.int64)), pa.array(number)],
                                         ["row", "length", "block", "number"])


def pack(pieces: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece: its sequence, numbered from 0, and its first place there.

    A sequence is filled without gaps from 0 and holds at most ``capacity``
    tokens. Pieces of null or no length take no place and get nulls; a longer
    piece than ``capacity`` is an error. Repeated rows are packed each. The two
    new names replace columns of the same name, all other columns stay. An
    empty table gives an empty one.
    """
    own = F.struct(*[F.col(f"`{name}`") for name in pieces.columns if name not in ("sequence_id", "offset")])
    rows = pieces.select(own.alias("row"), F.coalesce(F.col(f"`{length_column}`"), F.lit(0)).cast("bigint").alias("length"))
    whole = [StructField("block", LongType()), StructField("number", LongType())]
    # Written once, so that a repeated task can't number rows anew while others already count on its numbers.
    rows = write_and_reload(rows.mapInArrow(number_by_length, StructType([*rows.schema.fields, *whole])),
                            new_folder(pieces.sparkSession, "packing"), "pieces")
    by_block = rows.where("length > 0").groupBy("length", "block").agg(F.count(F.lit(1)).alias("count"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in by_block.groupBy("length").agg(F.sum("count")).where(F.col("length") <= capacity).collect():
        counts[length] = count
    if rows.where(F.col("length") > capacity).limit(1).count():
        raise ValueError(f"a piece has more than {capacity} tokens")
    lots, keys = SequencePlan(counts, capacity).places()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "number"))
            none = length == 0
            sequence = offset = np.zeros(len(length), np.int64)
            if len(keys):
                at = np.maximum(np.searchsorted(keys, (length << 44) + number, side="right") - 1, 0)
                _, first, base, each, begin = lots[at].T
                sequence, offset = base + (number - first) // each, begin + (number - first) % each * length
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence, mask=none), pa.array(offset, mask=none)],
                                             ["row", "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = by_block.select("length", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = rows.join(before, ["length", "block"], "left").select(
        "row", "length", (F.col("number") + F.coalesce("before", F.lit(0))).alias("number"))
    dealt = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return (numbered.mapInArrow(deal, StructType([rows.schema["row"], *dealt]))
            .select("row.*", "sequence_id", "offset"))
