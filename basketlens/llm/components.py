"""Connected components of a graph given as a table of links, by repeated joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.stages import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node reaches, for links ``(a, b)``.

    Each round ties every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise, until all nodes hang on the smallest of
    their component. The links shrink to one per node on the way, chains
    halve, and each round is written to the shared checkpoint folder.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where(F.col("a") != F.col("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = up.distinct()
        low = up.groupBy("a").agg(F.min("b").alias("least"))
        tied = (up.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
                .select("l.*").where(F.col("a") != F.col("b")).distinct())
        links, before = cut_lineage(tied), state
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
