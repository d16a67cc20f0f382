"""Byte-pair encoding and decoding of whole corpora with a public tokenizer's vocabulary.

Texts are cut at white space and every distinct piece is encoded once per
batch. The symbols of all distinct words lie in one flat array; each round
looks the rank of every neighbouring pair up by binary search over the sorted
pair keys and merges the lowest-ranked pair of every word at once.

The vocabulary file is one of the ``tokenizers`` library with a BPE model,
byte-level symbols and a word-end suffix. White space and case are
normalised away, so decoding gives the tokens' spelling, as that library does.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import pieces, split_words, texts_of

NO_RANK = np.iinfo(np.int64).max
# Most pieces of text are such letters, perhaps with such marks behind them. No step before the merges changes
# them but for the case of A-Z, so they need no look one by one. (Marks that contractions or special tokens
# begin with are left out.)
PLAIN_LETTERS = "A-Za-zß-öø-ÿ"
PLAIN_MARKS = r"!-&(-/:;=-@\[-`{-~"


class Vocabulary(NamedTuple):
    """``pair_keys`` (left id * 2^32 + right id) is sorted; ``ranks`` and ``merged`` belong to its entries."""

    tokens: pa.Array
    pair_keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    inner_bytes: np.ndarray
    last_bytes: np.ndarray
    special: dict[str, int]
    word_pattern: regex.Pattern
    splits_plainly: bool


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary file into arrays."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    ids, suffix = dict(model["vocab"]), model.get("end_of_word_suffix") or ""
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    names = {number: token for token, number in [*ids.items(), *special.items()]}
    merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    keys = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    split = next(step for step in content["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
    pattern = regex.compile(split["pattern"]["Regex"])
    return Vocabulary(
        pa.array([names.get(k, "") for k in range(max(names) + 1)], pa.large_string()), keys[order], order,
        np.array([ids[a + b] for a, b in merges], np.int64)[order],
        np.array([ids[s] for s in byte_symbols()], np.int64), np.array([ids[s + suffix] for s in byte_symbols()], np.int64),
        special, pattern, pattern.findall("azßöøÿ!%~") == ["azßöøÿ", "!%~"])


def pair_ranks(symbols: np.ndarray, last: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each symbol with its right neighbour in the same word, and what the two merge into."""
    keys = (symbols[:-1] << 32) | symbols[1:]
    at = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), len(vocabulary.pair_keys) - 1)
    known = (vocabulary.pair_keys[at] == keys) & ~last[:-1]
    return np.where(known, vocabulary.ranks[at], NO_RANK), vocabulary.merged[at]


def merge_words(symbols: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many words to the end; returns token ids and how many each word has."""
    count = len(starts)
    owner = np.repeat(np.arange(count), np.diff(np.append(starts, len(symbols))))
    done_ids, done_owner = [], []
    while len(symbols) > 1:
        last = np.append(owner[1:] != owner[:-1], True)
        ranks, merged = pair_ranks(symbols, last, vocabulary)
        ranks = np.append(ranks, NO_RANK)
        first = np.flatnonzero(np.append(True, last[:-1]))
        best = np.minimum.reduceat(ranks, first)
        sizes = np.diff(np.append(first, len(symbols)))
        low = np.repeat(best, sizes)
        finished = low == NO_RANK
        joins = (ranks == low) & ~finished
        # Of overlapping equal pairs (as in "aaa") every second one merges, from the left.
        at = np.flatnonzero(joins)
        if len(at):
            run = np.cumsum(np.append(True, np.diff(at) != 1)) - 1
            begin = at[np.flatnonzero(np.append(True, np.diff(at) != 1))]
            at = at[(at - begin[run]) % 2 == 0]
            symbols = symbols.copy()
            symbols[at] = merged[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        if finished.any():
            done_ids.append(symbols[finished])
            done_owner.append(owner[finished])
            keep &= ~finished
        symbols, owner = symbols[keep], owner[keep]
    ids, owners = np.concatenate([*done_ids, symbols]), np.concatenate([*done_owner, owner])
    return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=count)


def normalise(piece: str) -> str:
    """Compose characters and lower each by itself (the form of a sigma doesn't depend on its place)."""
    return piece.lower() if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()


def encode_distinct(distinct: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many pieces of text, one after another, and how many each piece has."""
    cut = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
    plain = pc.match_substring_regex(distinct, f"^[{PLAIN_LETTERS}]+[{PLAIN_MARKS}]*$").to_numpy(zero_copy_only=False)
    plain &= vocabulary.splits_plainly
    rest = np.flatnonzero(~plain)
    words, owners = [], []
    for number, piece in zip(rest.tolist(), distinct.take(pa.array(rest)).to_pylist()):
        parts = cut.split(piece) if cut and "<" in piece else (piece,)
        for part in parts:
            found = [part] if part in vocabulary.special else vocabulary.word_pattern.findall(normalise(part))
            words += found
            owners += [number] * len(found)
    known = pc.ascii_lower(distinct.filter(pa.array(plain)))
    marks = pc.replace_substring_regex(known, f"^[{PLAIN_LETTERS}]+", "")
    marked = pc.greater(pc.binary_length(marks), 0)
    owner = np.concatenate([np.flatnonzero(plain), np.flatnonzero(plain)[marked.to_numpy(zero_copy_only=False)],
                            np.array(owners, np.int64)])
    order = np.argsort(owner, kind="stable")
    all_words = pa.concat_arrays([pc.replace_substring_regex(known, f"[{PLAIN_MARKS}]+$", ""), marks.filter(marked),
                                  pa.array(words, distinct.type)])
    encoded = all_words.take(pa.array(order)).dictionary_encode()
    unique = encoded.dictionary.cast(pa.large_binary())
    sizes = pc.binary_length(unique).to_numpy()
    raw = np.frombuffer(b"".join(unique.to_pylist()), np.uint8)
    starts = np.cumsum(sizes) - sizes
    symbols = vocabulary.inner_bytes[raw]
    symbols[starts + sizes - 1] = vocabulary.last_bytes[raw[starts + sizes - 1]]
    ids, counts = merge_words(symbols, starts, vocabulary)
    for word, number in vocabulary.special.items():
        k = unique.index(word.encode()).as_py()
        if k >= 0:
            at = int(counts[:k].sum())
            ids = np.concatenate([ids[:at], [number], ids[at + counts[k]:]])
            counts[k] = 1
    ids, sizes = gather(ids, np.cumsum(counts) - counts, counts, encoded.indices.to_numpy())
    return ids, np.bincount(owner[order], sizes, len(distinct)).astype(np.int64)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the runs ``values[starts[k]:starts[k] + sizes[k]]`` for every ``k`` in ``wanted`` after each other."""
    taken = sizes[wanted]
    ends = np.cumsum(taken)
    total = int(ends[-1]) if len(ends) else 0
    at = np.arange(total) + np.repeat(starts[wanted] - (ends - taken), taken)
    return values[at], taken


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids (unsigned 32-bit) of all texts after each other, and where each text's begin and end."""
    words = split_words(texts, lower=False)
    if not len(words.codes):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    ids, counts = encode_distinct(words.vocabulary, vocabulary)
    ids, sizes = gather(ids.astype(np.uint32), np.cumsum(counts) - counts, counts, words.codes)
    return ids, np.append(0, np.cumsum(sizes))[words.offsets]


def decode_ids(ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """The tokens of each text, joined by blanks."""
    tokens = vocabulary.tokens.take(pa.array(ids))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), pa.scalar(" ", tokens.type))


def vocabulary_reader(df: DataFrame, path: str):
    """Send a vocabulary file to all executors; returns a function that loads it inside a task."""
    df.sparkSession.sparkContext.addFile(path)
    name = path.rsplit("/", 1)[-1]
    return lambda: load_vocabulary(SparkFiles.get(name))


def packed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Ids of each text as bytes: little-endian unsigned 32-bit integers."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * 4).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])


def encode(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of every text: ``id, ids``, the ids packed as little-endian unsigned 32-bit integers.

    Null and empty texts, and those of white space alone, have no ids.
    Repeated rows are encoded each, other columns are left out. With
    ``decoded`` the text that the ids decode to comes along, as ``decode`` adds it.
    """
    load = vocabulary_reader(docs, path)
    names = ["id", "ids", "decoded"] if decoded else ["id", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            ids, offsets = encode_texts(texts_of(piece, "text"), load())
            columns = [piece.column("id"), packed(ids, offsets).cast(pa.binary())]
            if decoded:
                columns.append(decode_ids(ids, offsets, load()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary" + ", decoded string" * decoded)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded`` to ``(id, ids)`` rows as ``encode`` returns them; null ids give an empty text."""
    load = vocabulary_reader(encoded, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "ids"):
            column = pc.fill_null(piece.column("ids"), b"")
            lengths = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 4
            ids = np.frombuffer(b"".join(column.to_pylist()), "<u4")
            text = decode_ids(ids, np.append(0, np.cumsum(lengths)), load())
            yield pa.RecordBatch.from_arrays([piece.column("id"), column, text.cast(pa.string())], ["id", "ids", "decoded"])

    rows = encoded.select("id", "ids")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, decoded string")
