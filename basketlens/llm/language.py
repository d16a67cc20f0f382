"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in every task and adds the counts up in
Spark. The result is one matrix of log probabilities, ``BUCKETS`` rows by the
number of languages, which is broadcast. A text's score per language is the
sum over its words, and a word's is the sum over its n-grams, so each
distinct word of a piece is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import Words, mix, pieces, split_words, texts_of

BUCKETS = 1 << 14
LONGEST_GRAM = 3
SMOOTHING = 0.1
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """``weights[bucket, language]`` are log probabilities, ``priors`` those of the languages."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def word_grams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the 1- to 3-grams of every word, and the number of the word of each.

    ASCII characters that are no letters count as blanks, and a blank is set
    before and after each word. A gram may start or end with a blank.
    """
    joined = " " + " \n ".join(vocabulary.to_pylist()).lower() + " "
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    breaks = chars == 10
    owner = np.cumsum(breaks)
    blank = (chars < 97) | ((chars > 122) & (chars < 128))
    chars = np.where(blank, np.uint64(32), chars)
    buckets, owners = [], []
    for n in range(1, LONGEST_GRAM + 1):
        count = len(chars) - n + 1
        parts = [slice(k, k + count) for k in range(n)]
        gram, good = np.full(count, n, np.uint64), ~blank[parts[n // 2]]
        if n == 2:
            good = ~(blank[parts[0]] & blank[parts[1]])
        for k, part in enumerate(parts):
            gram = gram * np.uint64(0x110000) + chars[part]
            good &= ~breaks[part] if k in (0, n - 1) else ~blank[part]
        buckets.append((mix(gram[good]) & np.uint64(BUCKETS - 1)).astype(np.int64))
        owners.append(owner[:count][good])
    return np.concatenate(buckets), np.concatenate(owners)


def sums_by_text(values: np.ndarray, words: Words) -> np.ndarray:
    """Add up a value per distinct word over the words of each text."""
    total = np.concatenate([[0.0], np.cumsum(values[words.codes])])
    return total[words.offsets[1:]] - total[words.offsets[:-1]]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one task by language and bucket; bucket -1 counts the texts."""
    counts: dict[str, np.ndarray] = {}
    for piece in pieces(batches, "text"):
        words = split_words(texts_of(piece, "text"))
        buckets, owners = word_grams(words.vocabulary)
        spoken = piece.column("lang").dictionary_encode()
        language = spoken.indices.to_numpy()
        by_word = np.repeat(language, np.diff(words.offsets))
        for k, name in enumerate(spoken.dictionary.to_pylist()):
            uses = np.bincount(words.codes[by_word == k], minlength=len(words.vocabulary))
            found = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
            found[:-1] += np.bincount(buckets, uses[owners], BUCKETS).astype(np.int64)
            found[-1] += int((language == k).sum())
    for name, found in counts.items():
        bucket = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([name] * len(bucket), pa.string()),
            "bucket": pa.array(np.where(bucket == BUCKETS, -1, bucket), pa.int32()),
            "n": pa.array(found[bucket], pa.int64())})


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``(text, lang)`` that have a language.

    The driver receives at most ``BUCKETS + 1`` counts per language. Without
    labelled rows the model knows no language.
    """
    rows = (labelled.select(F.col("text"), F.col("lang").cast("string").alias("lang")).where(F.col("lang").isNotNull())
            .mapInArrow(count_grams, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    if languages:
        place = {name: k for k, name in enumerate(languages)}
        counts[rows["bucket"].to_numpy(), rows["lang"].map(place).to_numpy()] = rows["n"].to_numpy()
    texts, grams = counts[-1], counts[:-1] + SMOOTHING
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), np.log(grams / grams.sum(axis=0)))


def score_piece(piece: pa.RecordBatch, model: LanguageModel) -> tuple[pa.Array, np.ndarray]:
    """Best language and its posterior probability for every text of a piece."""
    words = split_words(texts_of(piece, "text"))
    letters = pc.match_substring_regex(words.vocabulary, r"\p{L}").to_numpy(zero_copy_only=False).astype(float)
    known = (sums_by_text(letters, words) > 0) & bool(model.languages)
    if not known.any():
        return pa.array([UNDETERMINED] * len(piece), pa.string()), np.zeros(len(piece))
    buckets, owners = word_grams(words.vocabulary)
    scores = np.empty((len(piece), len(model.languages)))
    for k in range(len(model.languages)):
        by_word = np.bincount(owners, model.weights[buckets, k], len(words.vocabulary))
        scores[:, k] = model.priors[k] + sums_by_text(by_word, words)
    best = scores.argmax(axis=1)
    share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    names = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
    return pa.array(names, pa.string()), np.where(known, share, 0.0)


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every text: ``id, lang_pred, score`` (its posterior probability).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language. Only id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            names, share = score_piece(piece, shared.value)
            yield pa.RecordBatch.from_arrays([piece.column("id"), names, pa.array(share)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose language can't be told, or only with a probability below ``least``.

    All columns are unchanged. Texts that are null, empty or without a letter go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, place):
            names, share = score_piece(pa.record_batch([piece.column(place)], ["text"]), shared.value)
            good = pc.and_(pc.not_equal(names, UNDETERMINED), pa.array(share >= least))
            yield piece.filter(good)

    return docs.mapInArrow(keep, docs.schema)
