"""Language-model scores from a hidden Markov model over words.

The corpus is counted once. Words that make up a fixed share of all tokens
are symbols of their own in the model; all others are grouped into classes by
their last two bytes. Baum-Welch runs over the whole training corpus: tasks
return expected counts, Spark adds them up, and the driver receives a few
numbers per symbol. The probability of a word is that of its symbol times the
word's share of the symbol, so texts get an exact likelihood over the whole
vocabulary.

Counts of rare words are never broadcast. Only words with at least one token
in ``LOOKUP`` are (so at most ``LOOKUP`` of them); the others join by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.shared_files import new_folder
from basketlens.llm.words import hash_words, pieces, split_words, texts_of
from basketlens.sources.stages import write_and_reload

STATES = 4
ROUNDS = 8
SYMBOLS = 16_000
LOOKUP = 200_000
CLASSES = 256
# Words that the recursions advance through in one piece.
SEGMENT = 256
# The end of a text counts as a word; its hash is that of an empty one.
END = int(hash_words(pa.array([""])).view(np.int64)[0])


class Lexicon(NamedTuple):
    """Frequent words by sorted hash with their counts and symbols, and what a symbol's words amount to."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    mass: np.ndarray
    tokens: int
    distinct: int

    def scale(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)


class Model(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray


def word_classes(vocabulary: pa.Array) -> np.ndarray:
    """Class of every word: a hash of its last two bytes."""
    ends = [word[-2:] for word in vocabulary.cast(pa.large_binary()).to_pylist()]
    return np.fromiter((int.from_bytes(end, "big") * 40503 >> 4 & CLASSES - 1 for end in ends), np.int64, len(ends))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        words = split_words(texts_of(piece, "text"))
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(np.append(hash_words(words.vocabulary).view(np.int64), END)),
            "class": pa.array(np.append(word_classes(words.vocabulary), 0), pa.int32()),
            "n": pa.array(np.append(np.bincount(words.codes, minlength=len(words.vocabulary)), len(piece)), pa.int64())})


def lexicon(counts: DataFrame) -> Lexicon:
    """Totals and frequent words of the counted corpus."""
    total = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    tokens, distinct = int(total[0] or 0), int(total[1])
    known = counts.where(F.col("n") * LOOKUP >= tokens).toPandas().sort_values("word")
    own = (known["n"].to_numpy() * SYMBOLS >= tokens) | (known["word"].to_numpy() == END)
    symbols = np.where(own, CLASSES + np.cumsum(own) - 1, known["class"].to_numpy()).astype(np.uint16)
    scale = tokens + 0.5 * (distinct + 1)
    mass = np.full(CLASSES + int(own.sum()), 0.5)  # each class also stands for an unseen word
    mass[CLASSES:] = known["n"].to_numpy()[own] + 0.5
    grouped = counts.groupBy("class").agg(F.sum(F.col("n") + 0.5).alias("mass")).toPandas()
    np.add.at(mass, grouped["class"].to_numpy(), grouped["mass"].to_numpy())
    np.subtract.at(mass, known["class"].to_numpy()[own], known["n"].to_numpy()[own] + 0.5)
    return Lexicon(known["word"].to_numpy(), known["n"].to_numpy(), symbols, mass / scale, tokens, distinct)


def look_up(batches: Iterator[pa.RecordBatch], words: Lexicon) -> Iterator[pa.RecordBatch]:
    """Symbols of every text, the base score of its frequent words, and the hashes of all others."""
    for piece in pieces(batches, "text"):
        split = split_words(texts_of(piece, "text"))
        hashes = np.append(hash_words(split.vocabulary).view(np.int64), END)
        classes = np.append(word_classes(split.vocabulary), 0)
        codes = np.insert(split.codes.astype(np.int64), split.offsets[1:], len(hashes) - 1)
        offsets = split.offsets + np.arange(len(split.offsets))
        found, at = np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        if len(words.hashes):
            at = np.minimum(np.searchsorted(words.hashes, hashes), len(words.hashes) - 1)
            found = words.hashes[at] == hashes
        known, logs = np.zeros(len(hashes)), np.zeros(len(hashes))
        symbols = classes.astype(np.uint16)
        if found.any():
            known[found] = 1
            logs[found] = np.log10((words.counts[at[found]] + 0.5) / words.scale())
            symbols[found] = words.symbols[at[found]]
        rare = ~found[codes]

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.append(0.0, np.cumsum(values[codes]))
            return sums[offsets[1:]] - sums[offsets[:-1]]

        sequence = np.ascontiguousarray(symbols[codes], "<u2")
        others = np.append(0, np.cumsum(rare))[offsets]
        yield pa.RecordBatch.from_arrays([
            piece.column("row"), piece.column("id"), piece.column("training"), pa.array(np.diff(offsets)), pa.array(total(known).astype(np.int64)), pa.array(total(logs)),
            pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(piece), [
                None, pa.py_buffer(offsets * 2), pa.py_buffer(sequence)]).cast(pa.binary()),
            pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(hashes[codes[rare]]))],
            ["row", "id", "training", "n_tokens", "n_known", "base", "symbols", "others"])


LOOKED_UP = "row bigint, id {}, training boolean, n_tokens bigint, n_known bigint, base double, symbols binary, others array<bigint>"


class Segments:
    """Texts cut into segments of at most ``SEGMENT`` words, longest first, laid out position by position."""

    def __init__(self, column: pa.Array):
        lengths = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 2
        symbols = np.frombuffer(b"".join(column.to_pylist()), "<u2").astype(np.int64)
        pieces_of = -(-lengths // SEGMENT)
        self.text = np.repeat(np.arange(len(lengths)), pieces_of)
        self.number = np.arange(len(self.text)) - np.repeat(np.cumsum(pieces_of) - pieces_of, pieces_of)
        starts = np.repeat(np.cumsum(lengths) - lengths, pieces_of) + self.number * SEGMENT
        sizes = np.minimum(lengths[self.text] - self.number * SEGMENT, SEGMENT)
        order = np.argsort(-sizes, kind="stable")
        self.text, self.number, self.sizes, starts = self.text[order], self.number[order], sizes[order], starts[order]
        self.steps = []
        for t in range(int(self.sizes[0]) if len(order) else 0):
            active = int(np.searchsorted(-self.sizes, -t, side="left"))
            self.steps.append(symbols[starts[:active] + t])


def expected_counts(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """One task's share of a Baum-Welch round: expected emissions by symbol, then moves and starts.

    Training treats the segments of a long text as texts of their own.
    """
    states, by_symbol = len(model.start), model.emissions.T.copy()
    emitted, moved, started = np.zeros_like(by_symbol), np.zeros((states, states)), np.zeros(states)
    for piece in pieces(batches, "symbols", 1 << 21):
        segments = Segments(piece.column("symbols"))
        ahead, seen, norms = None, [], []
        for symbols in segments.steps:
            came = np.broadcast_to(model.start, (len(symbols), states)) if ahead is None else ahead[:len(symbols)] @ model.moves
            ahead = came * by_symbol[symbols]
            norm = ahead.sum(axis=1, keepdims=True)
            ahead = ahead / norm
            seen.append(ahead)
            norms.append(norm)
        back = np.ones((len(segments.sizes), states))
        chances = []
        for t in range(len(seen) - 1, -1, -1):
            n = len(seen[t])
            chances.append(seen[t] * back[:n])
            after = by_symbol[segments.steps[t]] * back[:n] / norms[t]
            if t:
                moved += model.moves * (seen[t - 1][:n].T @ after)
                back[:n] = after @ model.moves.T
            else:
                started += chances[-1].sum(axis=0)
        if seen:
            symbols, chance = np.concatenate(segments.steps[::-1]), np.concatenate(chances)
            for k in range(states):
                emitted[:, k] += np.bincount(symbols, chance[:, k], len(emitted))
    rows = np.concatenate([emitted, moved, started[None]])
    used = np.flatnonzero(rows.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(rows[used, k]) for k in range(states))],
                                     ["place", *(f"state{k}" for k in range(states))])


def train(texts: DataFrame, words: Lexicon, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all ``symbols`` of ``texts``, from a start that depends on nothing but the word counts."""
    random = np.random.default_rng(0)
    count = len(words.mass)
    emissions = words.mass * random.uniform(0.5, 1.5, (states, count))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / max(states - 1, 1)), emissions)
    np.fill_diagonal(model.moves, 0.9 if states > 1 else 1.0)
    model = model._replace(emissions=emissions / emissions.sum(axis=1, keepdims=True))
    fields = ", ".join(["place int", *(f"state{k} double" for k in range(states))])
    for _ in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(model)
        found = (texts.select("symbols").mapInArrow(lambda rows, shared=shared: expected_counts(rows, shared.value), fields)
                 .groupBy("place").agg(*[F.sum(f"state{k}").alias(f"state{k}") for k in range(states)]).toPandas())
        rows = np.zeros((count + states + 1, states))
        rows[found["place"].to_numpy()] = found.drop(columns="place").to_numpy()
        # A little of the word counts keeps every symbol possible in every state.
        emitted = rows[:count].T + words.mass * 10
        moves, start = rows[count:-1] + 0.1, rows[-1] + 0.1
        model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True),
                      emitted / emitted.sum(axis=1, keepdims=True))
    return model


def log_likelihoods(column: pa.Array, model: Model) -> np.ndarray:
    """Exact log10 likelihood of each symbol sequence.

    The scaled forward recursion runs through all segments side by side, once
    from each state; the segments of a text are then chained in order.
    """
    segments, states = Segments(column), len(model.start)
    by_symbol = model.emissions.T.copy()
    count = len(segments.sizes)
    passed = np.broadcast_to(np.eye(states), (count, states, states)).copy()
    logs = np.zeros(count)
    first = segments.number == 0
    for t, symbols in enumerate(segments.steps):
        n = len(symbols)
        came = passed[:n] @ model.moves
        if t == 0:
            came[first[:n]] = model.start
        came *= by_symbol[symbols][:, None, :]
        norm = came.max(axis=(1, 2))
        passed[:n] = came / norm[:, None, None]
        logs[:n] += np.log10(norm)
    result, reached = np.zeros(len(column)), np.full((len(column), states), 1 / states)
    order = np.argsort(segments.number, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(segments.number[order])) + 1):
        text = segments.text[part]
        now = np.einsum("ni,nij->nj", reached[text], passed[part])
        norm = now.sum(axis=1)
        reached[text] = now / norm[:, None]
        result[text] += logs[part] + np.log10(norm)
    return result


def score_texts(docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows where the SQL condition ``training`` holds.

    Returns ``id, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` is the smoothed unigram log10 probability and ``score``
    the model's. A null text counts as empty and has only its end. Without
    training rows no token is known.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "word-model")
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       F.coalesce(F.expr(training), F.lit(False)).alias("training"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    counts = write_and_reload(
        docs.where("training").select("text").mapInArrow(count_words, "word bigint, class int, n bigint")
        .groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")), folder, "counts")
    words = lexicon(counts)
    shared_words = spark.sparkContext.broadcast(words)
    looked_up = write_and_reload(
        docs.mapInArrow(lambda rows: look_up(rows, shared_words.value), LOOKED_UP.format(kind)), folder, "texts")
    model = spark.sparkContext.broadcast(train(looked_up.where("training"), words))
    mass = np.log10(words.mass)

    def gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the model's view of the symbols adds to the base score."""
        for piece in pieces(batches, "symbols", 1 << 21):
            symbols = piece.column("symbols")
            plain = [mass[np.frombuffer(sequence, "<u2")].sum() for sequence in symbols.to_pylist()]
            added = log_likelihoods(symbols, model.value) - np.array(plain)
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(name) for name in ("row", "id", "n_tokens", "n_known", "base")), pa.array(added)],
                ["row", "id", "n_tokens", "n_known", "base", "gain"])

    scored = looked_up.select("row", "id", "n_tokens", "n_known", "base", "symbols").mapInArrow(
        gain, f"row bigint, id {kind}, n_tokens bigint, n_known bigint, base double, gain double")
    rare = counts.where(F.col("n") * LOOKUP < words.tokens).select("word", "n")
    others = (looked_up.select("row", F.explode("others").alias("word")).join(rare, "word", "left")
              .groupBy("row").agg(F.count("n").alias("more_known"),
                                  F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / words.scale())).alias("more_base")))
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
