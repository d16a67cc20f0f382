"""Exact deduplication with a separate way for texts that very many documents share.

Equal texts have equal SHA-256 digests. Misra-Gries counters, kept per task
and summed, name every digest that holds at least one row in ``RARE`` (and a
few others; never more than ``COUNTERS`` in all). Those groups are counted
exactly and their results broadcast, so their rows are settled where they
lie. All other groups are small and meet in an ordinary shuffle. Only ids
and digests travel, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.columns import unused_name
from basketlens.sources.stages import cut_lineage

COUNTERS = 1000
RARE = 500


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                              "abcdefghijklmnopqrstuvwxyz"), 256)


def misra_gries(batches: Iterator[pa.RecordBatch], counters: int = COUNTERS) -> Iterator[pa.RecordBatch]:
    """Frequent digests of one task: each count is at most rows / (counters + 1) below the true one."""
    held: dict[str, int] = {}
    for batch in batches:
        for pair in batch.column("digest").value_counts().to_pylist():
            held[pair["values"]] = held.get(pair["values"], 0) + pair["counts"]
        if len(held) > counters:
            cut = sorted(held.values(), reverse=True)[counters]
            held = {digest: n - cut for digest, n in held.items() if n > cut}
    if held:
        yield pa.RecordBatch.from_pydict({"digest": pa.array(list(held), pa.string()),
                                          "rows": pa.array(list(held.values()), pa.int64())})


def frequent_groups(digests: DataFrame) -> DataFrame:
    """Exact size and largest id of the most frequent digests: at most ``COUNTERS`` rows.

    The counters of all tasks add up to no more than the number of rows, so
    fewer than ``COUNTERS`` sums can exceed 1 / ``COUNTERS`` of it; a digest
    with 1 / ``RARE`` of the rows always does.
    """
    least = digests.count() * (1 / RARE - 1 / (COUNTERS + 1))
    named = (digests.select("digest").mapInArrow(misra_gries, "digest string, rows bigint")
             .groupBy("digest").agg(F.sum("rows").alias("rows")).where(F.col("rows") >= least).select("digest"))
    return digests.join(F.broadcast(named), "digest").groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def mark_copies(digests: DataFrame) -> DataFrame:
    """Settle which row of each group of equal digests stays: the one with the largest id.

    Takes ``(id, digest)`` and returns ``id, digest, keep_id, group_size,
    kept`` for every row. Rows that repeat an id and a digest are copies of
    one row and share its mark. A null id stays only if its whole group has
    none. An empty table gives no rows.
    """
    digests = cut_lineage(digests.select("id", "digest"))
    frequent = cut_lineage(frequent_groups(digests))
    group = Window.partitionBy("digest")
    settled = digests.join(F.broadcast(frequent), "digest")
    others = (digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
              .withColumns({"keep_id": F.max("id").over(group), "group_size": F.count(F.lit(1)).over(group)}))
    return settled.unionByName(others).select(
        "id", "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def document_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``mark_copies`` over documents; other columns of ``docs`` are left out."""
    return mark_copies(docs.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest")))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of every distinct text, all columns unchanged.

    Rows that repeat both id and text are reduced to one as well.
    """
    marks = cut_lineage(document_copies(docs, id_column, text_column).where(F.col("group_size") > 1))
    names = {"id": unused_name(docs, "copy_id"), "digest": unused_name(docs, "copy_digest")}
    row = unused_name(docs, "row")

    def same() -> Column:
        return (F.col(f"`{id_column}`").eqNullSafe(F.col(names["id"]))
                & (text_digest(F.col(f"`{text_column}`")) == F.col(names["digest"])))

    losers = marks.where(~F.col("kept")).select("id", "digest").distinct().withColumnsRenamed(names)
    stay = docs.join(losers, same(), "left_anti")
    repeated = (marks.where("kept").groupBy("id", "digest").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
                .drop("rows").withColumnsRenamed(names))
    if repeated.isEmpty():
        return stay
    first = (stay.join(repeated, same(), "left_semi")
             .select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(row))
             .groupBy(F.col(f"{row}.`{id_column}`"), text_digest(F.col(f"{row}.`{text_column}`"))).agg(F.first(row).alias(row)))
    return stay.join(repeated, same(), "left_anti").unionByName(first.select(f"{row}.*"))
