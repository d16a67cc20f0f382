"""Stable assignment of rows to shards by jump consistent hashing, without a ring table.

A key's shard follows from the key and the number of shards alone. When a
shard is appended, a key either stays or moves into the new shard, and only
about one key in ``shards + 1`` moves. Everything is built from Spark SQL
functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.columns import unused_name

# Jumps followed for one key. A key makes about ln(shards) jumps; more than 64 are as good as impossible,
# and a key that made them would still move only into new shards.
MOST_JUMPS = 64
# Rows numbered together within a shard.
BLOCK_ROWS = 50_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of a key of any type; a null key has a shard like any other.

    From bucket ``b`` the key jumps to ``floor((b + 1) / u)``, with ``u`` in
    (0, 1] drawn from a hash of the key and ``b``, until it would leave the
    ``shards`` buckets.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + F.lit(1)) / F.lit(float(1 << 53))
        target = F.floor(F.least((state["next"] + F.lit(1)) / draw, F.lit(1e15))).cast("bigint")
        return F.when(state["next"] < F.lit(shards),
                      F.struct(state["next"].alias("at"), target.alias("next"))).otherwise(state)

    start = F.struct(F.lit(-1).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["at"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot`` (0, 1, ... within each shard).

    Slots follow blocks of hashed keys: rows are numbered inside each block
    and a small table of block sizes gives the offsets, so no task sorts a
    whole shard. Rows with equal keys share a shard and get slots of their
    own in any order. The three names replace columns of the same name.
    """
    blocks = max(1, math.ceil(rows.count() / shards / BLOCK_ROWS))
    block, before, rank = (unused_name(rows, name) for name in ("block", "before", "rank"))

    def place(column: Column) -> dict[str, Column]:
        return {"shard": jump_shard(column, shards), block: F.pmod(F.xxhash64(column, F.lit("block")), F.lit(blocks))}

    sizes = rows.select(F.col(f"`{key}`").alias("key")).select(*[c.alias(n) for n, c in place(F.col("key")).items()])
    order = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.groupBy("shard", block).agg(F.count(F.lit(1)).alias("n"))
               .select("shard", block, F.coalesce(F.sum("n").over(order), F.lit(0)).alias(before)))
    inside = Window.partitionBy("shard", block).orderBy(F.col(f"`{key}`"))
    return (rows.withColumns({**place(F.col(f"`{key}`")), "grown_shard": jump_shard(F.col(f"`{key}`"), shards + 1)})
            .withColumn(rank, F.row_number().over(inside))
            .join(offsets, ["shard", block])
            .withColumn("slot", F.col(before) + F.col(rank) - F.lit(1))
            .drop(block, before, rank))
