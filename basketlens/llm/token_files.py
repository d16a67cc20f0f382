"""Token-id files: write a corpus as compressed ids in document order, and read it back.

Documents are range-partitioned by id, so each task writes one file that
holds a stretch of the order. A file is a sequence of groups. Each group has
a header (document ids, number of token ids of each, block sizes) and the
blocks of ``id_coder``. An index with the place of every
group is stored before anything is read; it also tells where in the whole
sequence of ids each group begins.
"""

from __future__ import annotations

import codecs
import os
import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm import id_coder
from basketlens.llm.bpe import PLAIN_LETTERS, PLAIN_MARKS, byte_symbols, gather
from basketlens.llm.shared_files import new_folder, new_task_file, open_for_writing, read_range
from basketlens.llm.words import pieces, split_words, texts_of

MAGIC = b"TIDS"
HEADER = struct.Struct("<4sIII")  # magic, documents, blocks, bytes of the compressed tables
# Most ids of a group, one block of them; a longer document makes a group of its own with several blocks.
GROUP_IDS = id_coder.BLOCK
# Groups that a task reads one after another, on average, if there are many.
GROUPS_PER_TASK = 4
# Distinct words whose ids a worker remembers.
REMEMBERED = 300_000
INDEX = "part int, file string, offset bigint, length bigint, documents bigint, ids bigint"


class WordIds(NamedTuple):
    """Words that have been encoded: their ids after each other, and how many each has."""

    words: pa.Array
    ids: np.ndarray
    sizes: np.ndarray

    def add(self, words: pa.Array, ids: list[list[int]]) -> WordIds:
        return WordIds(pa.concat_arrays([self.words, words]),
                       np.append(self.ids, np.fromiter(chain.from_iterable(ids), "<u4")),
                       np.append(self.sizes, np.fromiter(map(len, ids), np.int64, len(ids))))


NO_WORDS = WordIds(pa.array([""], pa.large_string()), np.zeros(0, "<u4"), np.zeros(1, np.int64))
_remembered: dict[str, WordIds] = {}


def library_encoder(path: str, end_id: int) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function that encodes texts with the ``tokenizers`` library and ends each with ``end_id``.

    Fits vocabularies that drop white space: a text's ids are then those of
    its pieces between white space, and each distinct piece is encoded once.
    Where the vocabulary only lower-cases plain letters and cuts them from the
    marks behind them, both are words of their own, which go straight to the
    library's merges and are remembered for all pieces that have them.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    symbols = "".join(byte_symbols())

    def spell(text: str) -> str:
        """A text as the library's merges want it: one printable character for each byte."""
        return codecs.charmap_decode(text.encode(), "strict", symbols)[0]

    sample = tokenizer.normalizer.normalize_str("azAZßöøÿ!%~") if tokenizer.normalizer else ""
    cuts_plainly = [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(sample)] == [spell("azazßöøÿ"), "!%~"]
    merge = tokenizer.model.tokenize

    def learn(new: pa.Array) -> list[list[int]]:
        """Ids of new words; those that are plain letters or marks need only the merges."""
        plain = pa.repeat(False, len(new))
        if cuts_plainly:
            plain = pc.match_substring_regex(new, f"^([{PLAIN_LETTERS}]+|[{PLAIN_MARKS}]+)$")
        spelled = spell("\n".join(new.filter(plain).to_pylist())).split(spell("\n"))
        merged = ([token.id for token in merge(word)] for word in spelled)
        others = tokenizer.encode_batch(new.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        encoded = (found.ids for found in others)
        return [next(merged if straight else encoded) for straight in plain.to_pylist()]

    def encode_pieces(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces after each other, and how many each has."""
        heads, tails = distinct, pa.nulls(len(distinct), distinct.type).fill_null("")
        if cuts_plainly:
            plain = pc.match_substring_regex(distinct, f"^[{PLAIN_LETTERS}]+[{PLAIN_MARKS}]*$")
            heads = pc.if_else(plain, pc.ascii_lower(pc.replace_substring_regex(distinct, f"[{PLAIN_MARKS}]+$", "")), distinct)
            tails = pc.if_else(plain, pc.replace_substring_regex(distinct, f"^[{PLAIN_LETTERS}]+", ""), "")
        encoded = pa.concat_arrays([heads, tails]).dictionary_encode()
        known = _remembered.get(path, NO_WORDS)
        if len(known.words) > REMEMBERED:
            known = NO_WORDS
        places = pc.index_in(encoded.dictionary, known.words)
        if places.null_count:
            new = encoded.dictionary.filter(places.is_null())
            numbers = pa.array(np.arange(len(known.words), len(known.words) + len(new)), places.type)
            places = pc.replace_with_mask(places, places.is_null(), numbers)
            known = _remembered[path] = known.add(new, learn(new))
        wanted = places.to_numpy()[encoded.indices.to_numpy().reshape(2, -1).T.ravel()]
        ids, taken = gather(known.ids, np.cumsum(known.sizes) - known.sizes, known.sizes, wanted)
        return ids, taken.reshape(-1, 2).sum(axis=1)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, lower=False)
        ids, sizes = encode_pieces(words.vocabulary)
        ids, sizes = np.append(ids, np.array([end_id], "<u4")), np.append(sizes, 1)
        wanted = np.insert(words.codes.astype(np.int64), words.offsets[1:], len(sizes) - 1)
        ids, taken = gather(ids, np.cumsum(sizes) - sizes, sizes, wanted)
        ends = words.offsets + np.arange(len(words.offsets))
        return ids, np.append(0, np.cumsum(taken))[ends]

    return encode


def group_bytes(names: np.ndarray, missing: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One group of a file."""
    blocks = [id_coder.encode_block(ids[k:k + id_coder.BLOCK]) for k in range(0, len(ids), id_coder.BLOCK)]
    tables = zlib.compress(names.astype("<i8").tobytes() + missing.astype("u1").tobytes() + sizes.astype("<i8").tobytes()
                           + np.array([len(block) for block in blocks], "<i8").tobytes(), 1)
    return b"".join([HEADER.pack(MAGIC, len(names), len(blocks), len(tables)), tables, *blocks])


def read_group(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Document ids, number of token ids of each, and the token ids of a group."""
    magic, documents, blocks, length = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a group of token ids")
    tables = zlib.decompress(data[HEADER.size:HEADER.size + length])
    read, at = [], 0
    for kind, n in [("<i8", documents), ("u1", documents), ("<i8", documents), ("<i8", blocks)]:
        read.append(np.frombuffer(tables, kind, n, at))
        at += n * np.dtype(kind).itemsize
    names, missing, sizes, block_sizes = read
    ends = HEADER.size + length + np.cumsum(block_sizes)
    ids = [id_coder.decode_block(data[end - size:end]) for end, size in zip(ends.tolist(), block_sizes.tolist())]
    return pa.array(names, mask=missing.astype(bool)), sizes, np.concatenate(ids)


def write_ids(docs: DataFrame, path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode ``(doc_id, text)`` rows, write them below ``folder`` in ascending ``doc_id`` order, return the index.

    ``path`` is a vocabulary file of the ``tokenizers`` library. A null text
    counts as empty and has the end id alone. Null ids come first, and rows
    that repeat an id follow each other. An empty table gives an empty index.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-ids")
    spark.sparkContext.addFile(path)
    name = path.rsplit("/", 1)[-1]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = library_encoder(SparkFiles.get(name), end_id)
        out, file, offset, held, size = None, "", 0, [], 0

        def flush() -> pa.RecordBatch:
            nonlocal out, file, offset, held, size
            if out is None:
                file = new_task_file(folder, ".ids")
                out = open_for_writing(file)
            names, missing, sizes, ids = (np.concatenate(parts) for parts in zip(*held))
            data = group_bytes(names, missing, sizes, ids)
            out.write(data)
            entry = {"part": TaskContext.get().partitionId(), "file": file, "offset": offset, "length": len(data),
                     "documents": len(names), "ids": len(ids)}
            offset, held, size = offset + len(data), [], 0
            return pa.RecordBatch.from_arrays(
                [pa.array([entry[k]], kind) for k, kind in (
                    ("part", pa.int32()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                    ("documents", pa.int64()), ("ids", pa.int64()))],
                ["part", "file", "offset", "length", "documents", "ids"])

        for piece in pieces(batches, "text"):
            ids, offsets = encode(texts_of(piece, "text"))
            if held and size + len(ids) > GROUP_IDS:
                yield flush()
            names = piece.column("doc_id")
            held.append((names.fill_null(0).to_numpy(), names.is_null().to_numpy(zero_copy_only=False),
                         np.diff(offsets), ids))
            size += len(ids)
        if held:
            yield flush()
        if out is not None:
            out.close()

    index = f"{folder}/index"
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").orderBy("doc_id")
     .mapInArrow(write, INDEX).write.parquet(index))
    return spark.read.schema(INDEX).parquet(index)


def read_ids(index: DataFrame) -> DataFrame:
    """Read the files of an index: ``doc_id, start, ids`` for every document.

    ``start`` is the number of ids of all documents before it; ``ids`` are
    packed as little-endian unsigned 32-bit integers. Damaged blocks raise an
    error. The running total goes over one row per group of a file.
    """
    before = Window.orderBy("part", "offset").rowsBetween(Window.unboundedPreceding, -1)
    groups = index.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    count = index.count()
    wide = max(1, min(count, 2 * index.sparkSession.sparkContext.defaultParallelism), count // GROUPS_PER_TASK)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.to_pylist():
                names, sizes, ids = read_group(read_range(group["file"], group["offset"], group["length"]))
                ends = np.cumsum(sizes)
                first = 0
                while first < len(names):  # a few MB at once, one document at least
                    done = ends[first] - sizes[first]
                    last = max(int(np.searchsorted(ends, done + (1 << 20), side="right")), first + 1)
                    offsets = np.append(0, ends[first:last] - done)
                    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [
                        None, pa.py_buffer(offsets * 4), pa.py_buffer(ids[done:ends[last - 1]])]).cast(pa.binary())
                    starts = group["start"] + ends[first:last] - sizes[first:last]
                    yield pa.RecordBatch.from_arrays([names[first:last], pa.array(starts), packed], ["doc_id", "start", "ids"])
                    first = last

    return (groups.select("file", "offset", "length", "start").repartition(wide, "file", "offset")
            .mapInArrow(read, "doc_id bigint, start bigint, ids binary"))
