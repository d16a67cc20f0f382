"""Stage tables: write a DataFrame as Parquet (replacing earlier versions) and read it back.

Stage tables are how phases hand work to each other and how a stopped job
restarts: they cut lineage (a lost executor never forces recomputation from
raw inputs) and keep every column type, decimals and dates included.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlens.session import shared_work_dir

SPREADSHEET_ROWS = 1_000_000


def stage_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def write_stage(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as the stage table ``name`` under ``folder``, replacing any earlier version."""
    path = stage_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_stage(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(stage_path(folder, name))


def write_and_reload(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a stage table and continue from the written copy."""
    write_stage(df, folder, name)
    return read_stage(df.sparkSession, folder, name)


def parquet_copy(df: DataFrame, kind: str) -> DataFrame:
    """Write a large intermediate once, to a new folder below the session's shared work folder, and continue from there.

    Like :func:`cut_lineage`, for tables that can outgrow the input: Parquet takes less space than a checkpoint.
    """
    return write_and_reload(df, f"{shared_work_dir(df.sparkSession)}/basketlens/{kind}-{uuid.uuid4().hex}", "rows")


def write_csv(df: DataFrame, path: str) -> str:
    """Write a result as CSV with a header, quoting as needed, replacing any earlier version.

    White space at either end of a value is kept. NULL is written as nothing
    and empty text as two quotes. A large result becomes several files, each
    short enough to be opened as one spreadsheet.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("maxRecordsPerFile", SPREADSHEET_ROWS)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what ``write_csv`` wrote: the same rows, line breaks in texts, NULL and empty texts included."""
    # The reader puts this mark where a value is missing. It is new each time, so no text can equal it.
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("lineSep", "\n").option("mode", "FAILFAST").option("nullValue", uuid.uuid4().hex)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def _fingerprint_columns(df: DataFrame) -> list[Column]:
    cols = [F.col(f"`{c}`") for c in df.columns]
    cols += [c.isNull() for c in cols]  # the hash itself passes over NULL
    return [F.count(F.lit(1)).alias("rows"),
            *[F.sum(F.xxhash64(F.lit(k), *cols).cast("decimal(20,0)")).alias(f"h{k}") for k in (1, 2)]]


def fingerprint(df: DataFrame) -> DataFrame:
    """Order-free multiset fingerprint: row count and two independent 64-bit hash sums.

    Equal multisets always give equal fingerprints; different ones collide
    with probability about 2^-128. One pass, no shuffle, at any size.
    """
    return df.agg(*_fingerprint_columns(df))


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes whenever a file under ``paths`` is added, removed or written again. Reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    found = fingerprint(files.select("path", F.col("modificationTime").cast("bigint").alias("time"), "length")).first()
    return "-".join(str(value) for value in found)


def storage_path(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop objects."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def recall(spark: SparkSession, folder: str, name: str) -> dict:
    """What ``remember`` noted last under ``name``; empty if nothing."""
    note = stage_path(folder, f"{name}.note")
    where, storage = storage_path(spark, note)
    found = spark.read.text(note, wholetext=True).collect() if storage.exists(where) else []
    return json.loads(found[0][0]) if found else {}


def remember(spark: SparkSession, folder: str, name: str, note: dict) -> None:
    """Keep a small note beside the stage tables of ``folder``, in place of an earlier one."""
    spark.createDataFrame([(json.dumps(note),)], "note string").coalesce(1).write.mode("overwrite").text(
        stage_path(folder, f"{name}.note"))


def written_or_reloaded(spark: SparkSession, folder: str, name: str, inputs: str, build: Callable[[], DataFrame]) -> dict:
    """Make sure that the stage table ``name`` belongs to ``inputs``; returns its note.

    ``build`` is called only if the table wasn't written from the same inputs
    before. The note has the fingerprints of the inputs and of the rows
    written, taken as they were written, and the schema. It is cleared before
    and set after the write, so a table that a stopped run left half
    written is written again.
    """
    note = recall(spark, folder, name)
    if note.get("inputs") != inputs:
        remember(spark, folder, name, {})
        df, seen = build(), Observation(f"{name} as written")
        write_stage(df.observe(seen, *_fingerprint_columns(df)), folder, name)
        note = {"inputs": inputs, "rows": [str(value) for value in seen.get.values()], "schema": df.schema.json()}
        remember(spark, folder, name, note)
    return note


def manifest(spark: SparkSession, rows: list[tuple[str, int]], key: str = "output") -> DataFrame:
    """A small table naming each output written with its row count."""
    return spark.createDataFrame(rows, f"{key} string, row_count bigint")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a small, reused intermediate once with a reliable checkpoint.

    Used where an aggregated table (per customer, per week, per month) feeds
    both the main plan and scalar subqueries: without the cut, every
    consumer would re-run the pipeline over the raw lines. The checkpoint
    goes below the session's shared work folder, so it survives executors.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_work_dir(df.sparkSession)}/basketlens/lineage")
    return df.checkpoint(eager=True)
