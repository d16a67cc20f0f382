"""Corpus jobs: each takes a session and the folder of the tables and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (bpe, decontamination, exact_dedup, hidden_markov, language, packing, periodic_runs, personal_data,
                            ranked_search, sharding, similarity_join, token_files, warc)
from basketlens.sources.stages import parquet_copy

SHARDS = 24
END_ID = 1
SEQUENCE_TOKENS = 4096


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _fold(column: str, folds: int) -> Column:
    """A stable fold number of an id, from the CRC-32 of its text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def word_vocabulary() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.document_copies(_documents(spark, root)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document by its id, with and without one more shard, and its place in the shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _documents(spark, root).select("doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
                                          F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, root)
    held_out = _fold("doc_id", 4) == F.lit(2)
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select(
        F.col("id").alias("doc_id"), _fold("id", 4).eqNullSafe(F.lit(2)).alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to token ids, decode the ids and return digests of both."""
    path = word_vocabulary()
    return bpe.decode(bpe.encode(_documents(spark, root), path), path).select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives, read all records back and return what each holds."""
    index = warc.write_archives(spark.read.parquet(f"{root}/pages.parquet"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token ids, read the files back and return each document's place and checksum."""
    index = token_files.write_ids(_documents(spark, root), word_vocabulary(), END_ID)
    return token_files.read_ids(index).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are linked by a similarity of 0.9 or more of their three-word shingles."""
    return similarity_join.similar_documents(_documents(spark, root), percent=90, words_per_gram=3).select(
        F.col("id").alias("doc_id"), F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a hidden Markov model learned from four fifths of them."""
    training = "pmod(crc32(cast(cast(doc_id AS string) AS binary)), 5) != 1"
    return hidden_markov.score_texts(_documents(spark, root), training).select(
        F.col("id").alias("doc_id"), _fold("id", 5).eqNullSafe(F.lit(1)).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what the patterns found, and all spans."""
    tagger = personal_data.train(personal_data.packaged_examples())
    found = personal_data.find_personal_data(_documents(spark, root), tagger)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def order(a: Column, b: Column) -> Column:
        kinds = F.array(*[F.lit(kind) for kind in personal_data.KINDS])
        return F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
            F.signum(F.array_position(kinds, a["kind"]) - F.array_position(kinds, b["kind"]))).cast("int")

    def count(kind: str) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == F.lit(kind))).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(joined(F.col("patterns")), 256).alias("base_sha256"),
                        joined(F.array_sort(F.concat("patterns", "tagged"), order)).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with other numbers, names or units."""
    return decontamination.contaminated(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the token ids of all documents, each with an end id, into sequences; returns where every piece lies.

    The pieces are written before they are packed. Otherwise every task would run the encoder and the numbering of
    pieces side by side, in two Python workers that each come to hold the vocabulary.
    """
    tokens = bpe.encode(_documents(spark, root), word_vocabulary()).select(
        "id", F.concat("ids", F.lit(END_ID.to_bytes(4, "little"))).alias("ids"))
    pieces = packing.cut_documents(tokens, SEQUENCE_TOKENS).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(parquet_copy(pieces, "token-pieces"), SEQUENCE_TOKENS)


def repetitions(docs: DataFrame) -> DataFrame:
    """How each document repeats itself: number of runs, the longest one, and digests of all runs and of the text without them."""
    def text_of(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    found = periodic_runs.repeated_passages(docs).withColumn("longest", longest)
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", text_of), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    index = ranked_search.build_index(_documents(spark, root))
    return ranked_search.search(index, spark.read.parquet(f"{root}/benchmark.parquet")).select(
        F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
