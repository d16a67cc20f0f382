"""Operators that return a caller's rows keep all columns, whatever they are called."""

import pytest
from pyspark.sql import functions as F

from basketlens.llm import decontamination, exact_dedup, sharding, similarity_join

NAMES = ["id", "copy", "Copy_", "leak", "copy_id", "copy_digest", "row", "rows", "digest", "all", "block", "before", "rank", "n", "key",
         "component", "found_id", "hash"]
TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, TEXT), (2, TEXT + " fifteen"), (3, TEXT), (3, TEXT), (4, "something else"), (5, None), (None, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return df.select("*", *[F.lit(k).alias(name) for k, name in enumerate(NAMES)])


def kept(df, docs):
    assert df.columns == docs.columns
    rows = df.collect()
    assert all([r[name] for name in NAMES] == list(range(len(NAMES))) for r in rows)
    return sorted((r.doc_id or 0 for r in rows))


def test_deduplication_and_decontamination_keep_all_columns(spark, docs):
    assert kept(exact_dedup.drop_copies(docs), docs) == [2, 3, 4, 5]
    assert kept(similarity_join.drop_near_copies(docs), docs) == [0, 1, 4, 5]
    items = spark.createDataFrame([(9, TEXT)], "item_id bigint, text string")
    assert kept(decontamination.drop_contaminated(docs, items), docs) == [0, 4, 5]


def test_sharding_keeps_all_columns(docs):
    sharded = sharding.assign_shards(docs, "doc_id", 3)
    assert set(sharded.columns) == {*docs.columns, "shard", "grown_shard", "slot"}
    assert kept(sharded.select(docs.columns), docs) == [0, 1, 2, 3, 3, 4, 5]
