"""Packing: every piece has a place of its own, and no more sequences than needed are used."""

import random
from collections import defaultdict

import numpy as np
import pytest

from basketlens.llm import jobs, packing


def sequences_of(rows):
    found = defaultdict(list)
    for row in rows:
        found[row["sequence_id"]].append((row["offset"], row["length"]))
    return found


def assert_gapless(sequences, capacity):
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def fewest_by_search(lengths, capacity):
    """The smallest number of sequences, by trying every way to place the longest piece first."""
    lengths = sorted(lengths, reverse=True)
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[k]:
                rest = list(rooms)
                rest.remove(room)
                place(k + 1, [*rest, room - lengths[k]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_plan_is_close_to_the_fewest_sequences():
    random.seed(3)
    for _ in range(60):
        lengths = [random.randint(1, 30) for _ in range(random.randint(1, 9))]
        plan = packing.SequencePlan(np.bincount(lengths, minlength=31), 30)
        fewest = fewest_by_search(lengths, 30)
        assert fewest <= plan.sequences <= fewest + (fewest > 2)
        large = [n for n in lengths if n > 10]
        only_large = packing.SequencePlan(np.bincount(large, minlength=31), 30)
        assert only_large.sequences == (fewest_by_search(large, 30) if large else 0)


def test_pack_gives_every_piece_its_place(spark):
    random.seed(4)
    lengths = [None, 0, 64, 1, 1] + [random.choice([3, 3, 3, 7, 20, 31, 40, 64]) for _ in range(3000)]
    # Columns named like those that packing makes and uses; each row comes twice.
    rows = [(k, n, k, "x", None) for k, n in enumerate(lengths)] * 2
    pieces = spark.createDataFrame(rows, "block int, length int, number int, row string, offset string").repartition(5)
    packed = packing.pack(pieces, 64)
    assert packed.columns == ["block", "length", "number", "row", "sequence_id", "offset"]
    found = packed.collect()
    assert sorted((r["block"], r["number"]) for r in found) == sorted((r[0], r[2]) for r in rows)
    assert all((r["sequence_id"] is None) == (not r["length"]) == (r["offset"] is None) for r in found)
    sequences = sequences_of(r for r in found if r["length"])
    assert_gapless(sequences, 64)
    assert len(sequences) <= 1.02 * 2 * sum(n or 0 for n in lengths) / 64 + 1
    assert packing.pack(pieces.where("false"), 64).count() == 0
    with pytest.raises(ValueError, match="more than 63 tokens"):
        packing.pack(pieces, 63)


def test_documents_are_cut_into_full_pieces(spark):
    ids = {1: b"", 2: bytes(range(4)) * 5, 3: bytes(range(16)), 4: None}
    cut = packing.cut_documents(spark.createDataFrame(list(ids.items()), "id int, ids binary"), 2).collect()
    assert [(r["id"], r["piece"], r["start"], r["length"]) for r in cut] == [
        (2, 0, 0, 2), (2, 1, 2, 2), (2, 2, 4, 1), (3, 0, 0, 2), (3, 1, 2, 2)]
    assert b"".join(bytes(r["ids"]) for r in cut if r["id"] == 3) == ids[3]


def test_pieces_are_written_before_they_are_packed(spark, work_dir, monkeypatch):
    """Encoding and numbering must not run side by side in a task: each would hold the vocabulary."""
    texts = [(1, "one two three"), (2, None), (3, "word " * 5000)]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(f"{work_dir}/documents.parquet")
    plans, pack = [], packing.pack
    monkeypatch.setattr(packing, "pack", lambda pieces, capacity: (
        plans.append(pieces._jdf.queryExecution().executedPlan().toString()), pack(pieces, capacity))[1])
    packed = jobs.packed_sequences(spark, work_dir).collect()
    assert "MapInArrow" not in plans[0]
    assert sorted((r["doc_id"], r["piece"], r["length"]) for r in packed) == [(1, 0, 4), (2, 0, 1), (3, 0, 4096), (3, 1, 905)]
