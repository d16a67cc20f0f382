"""Find personal data: patterns with checks, and a conditional random field for what patterns miss.

The patterns find e-mail addresses, IP addresses, card numbers and
international phone numbers. The linear-chain conditional random field tags
words by their shape and their neighbours; it is trained on the driver from a
small table of labelled lines. It scores every word of a text, and Viterbi
finds the best path. Tagged spans are added where no pattern has found
anything: numbers without a country code, addresses spelled out, credentials
and identity numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import Words, pieces, split_words, texts_of

KINDS = ("email", "ip", "card", "phone", "secret", "identity")
LABELS = ("O", *KINDS)
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE_BREAK = re.compile(r"[\n\r]")
MARKS = ".,;:!?<>#$%&*\"'"
DIGIT = re.compile("[0-9]")
PARTS = re.compile(r"[\W_]+")
# A word is judged by itself and by the three words on either side.
PLACES = range(-3, 4)
SHARED, FEATURES = 2, 5
EDGE = "no word"

ONLY_O = np.array([0, *[-1e9] * len(KINDS)], np.float32)

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def valid_card(digits: str) -> bool:
    """12 to 19 digits with a right check digit (Luhn)."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, in one pass however long the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans found by the patterns, by start and kind."""
    spans = [(start, 0, end) for start, end in emails(text)]
    for found in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append((found.start(), 1, found.end()))
    for found in CARD.finditer(text):
        if valid_card(found[0].replace(" ", "").replace("-", "")):
            spans.append((found.start(), 2, found.end()))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in found[0]) <= 15:
                spans.append((found.start(), 3, found.end()))
    return sorted(spans)


def shape(word: str) -> str:
    """Character classes of a word, runs of letters cut to one and runs of digits to four."""
    plain = re.sub(r"[A-Z]+", "A", re.sub(r"[^\W\d_A-Z]+", "a", word))
    plain = re.sub(r"[0-9]{5,}", "99999", re.sub(r"[0-9]", "9", plain))
    return plain if len(plain) <= 12 or plain.count("a") + plain.count("A") < 4 else "mixed"


def features(word: str) -> list[str]:
    """What is known of a word: the first ``SHARED`` features also tell about its neighbours."""
    core = word.strip(MARKS)
    if core.isalpha() and core.islower():  # most words; the same as below, only sooner
        form, last, digits = "a", core, 0
    else:
        form, last = shape(core), PARTS.split(core.lower())[-1]
        digits = len(DIGIT.findall(core))
    return ["shape " + form, "word " + (last or word[:1]), f"digits {min(digits, 20)}", f"size {len(core).bit_length()}",
            f"both {form} {len(core) // 4}"]


class Tagger(NamedTuple):
    """``words[number of a feature, place, label]`` and ``moves[label, next label]``; texts begin after and end before an ``O``.

    A place is where the word with the feature stands, seen from the word to
    label. The last row of ``words`` is for features without a number, all zeros.
    """

    numbers: dict[str, int]
    words: np.ndarray
    moves: np.ndarray


def labelled_words(lines: list[str]) -> tuple[list[list[str]], list[list[int]]]:
    """Words of labelled lines and their labels."""
    all_words, all_labels = [], []
    for line in lines:
        text, spans = "", []
        for k, part in enumerate(re.split(r"\[(\w+:[^\]]*)\]", line)):
            kind, _, inside = part.partition(":") if k % 2 else ("", "", part)
            if k % 2:
                spans.append((len(text), len(text) + len(inside), LABELS.index(kind)))
            text += inside
        found = list(WORD.finditer(text))
        all_words.append([word[0] for word in found])
        all_labels.append([next((kind for a, b, kind in spans if a < word.end() and word.start() < b), 0) for word in found])
    return all_words, all_labels


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(lines: list[str], rounds: int = 300, rate: float = 2.0, decay: float = 1e-3) -> Tagger:
    """Fit the tagger to labelled lines by gradient ascent on their conditional likelihood."""
    texts, labels = labelled_words(lines)
    count, numbers, rows = len(LABELS), {EDGE: 0}, []
    for words in texts:
        told = [[numbers.setdefault(name, len(numbers)) for name in features(word)] for word in words]
        for k in range(len(words)):
            near = [told[k + place][:SHARED if place else None] if 0 <= k + place < len(words) else [0] for place in PLACES]
            rows.append([number * len(PLACES) + place for place, found in enumerate(near) for number in found])
    seen = np.zeros((len(rows), len(numbers) * len(PLACES)), np.float32)
    for row, found in zip(seen, rows):
        row[found] = 1
    wanted = np.eye(count)[np.concatenate([np.array(found, int) for found in labels])]
    sizes = np.array([len(words) for words in texts])
    begins = np.cumsum(sizes) - sizes
    groups = [begins[sizes == size][:, None] + np.arange(size) for size in np.unique(sizes[sizes > 0])]
    words, moves = np.zeros((seen.shape[1], count), np.float32), np.zeros((count, count))
    for _ in range(rounds):
        scores, expected, move_step = seen @ words, np.zeros_like(wanted), -decay * len(texts) * moves
        for at in groups:
            size, here = at.shape[1], scores[at]
            ahead, back = [moves[0] + here[:, 0]], [np.broadcast_to(moves[:, 0], here[:, 0].shape)]
            for t in range(1, size):
                ahead.append(log_sum(ahead[-1][:, :, None] + moves, 1) + here[:, t])
                back.append(log_sum(moves + (here[:, size - t] + back[-1])[:, None, :], 2))
            back.reverse()
            total = log_sum(ahead[-1] + back[-1], 1)
            for t in range(size):
                expected[at[:, t]] = np.exp(ahead[t] + back[t] - total[:, None])
                if t:
                    both = np.exp(ahead[t - 1][:, :, None] + moves + (here[:, t] + back[t])[:, None, :] - total[:, None, None])
                    move_step += wanted[at[:, t - 1]].T @ wanted[at[:, t]] - both.sum(axis=0)
            missed = wanted - expected
            move_step[0] += missed[at[:, 0]].sum(axis=0)
            move_step[:, 0] += missed[at[:, -1]].sum(axis=0)
        words = words + rate / len(texts) * (seen.T @ (wanted - expected).astype(np.float32) - decay * len(texts) * words)
        moves = moves + rate / len(texts) * move_step
    words = np.vstack([words, np.zeros((len(PLACES), count))]).astype(np.float32)
    return Tagger(numbers, words.reshape(-1, len(PLACES), count), moves.astype(np.float32))


def word_scores(tagger: Tagger, words: Words) -> np.ndarray:
    """Score of every label for every word of the texts, from the word and its neighbours.

    Features are looked up once per distinct word, then gathered.
    """
    unknown, outside, margin = len(tagger.words) - 1, len(words.vocabulary), PLACES[-1]
    numbers = [tagger.numbers.get(name, unknown) for word in words.vocabulary.to_pylist() for name in features(word)]
    found = np.array(numbers, int).reshape(outside, FEATURES)
    table = np.concatenate([sum(tagger.words[column] for column in found.T), tagger.words[:1]])
    texts = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    at = np.arange(len(words.codes)) + margin * (texts + 1)
    spaced = np.full(len(at) + margin * len(words.offsets), outside)
    spaced[at] = words.codes
    return sum(table[spaced[at + place], k] for k, place in enumerate(PLACES))


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best labels of many runs of one length: ``scores[run, word, label]``; an ``O`` stands before and after each."""
    best, came = moves[0] + scores[:, 0], []
    for t in range(1, scores.shape[1]):
        ways = best[:, :, None] + moves
        came.append(ways.argmax(axis=1))
        best = ways.max(axis=1) + scores[:, t]
    path = [(best + moves[:, 0]).argmax(axis=1)]
    for step in reversed(came):
        path.append(step[np.arange(len(scores)), path[-1]])
    return np.stack(path[::-1], axis=1)


def best_labels(tagger: Tagger, words: Words) -> np.ndarray:
    """The label of every word on the best path through its text.

    Where ``O`` leads by more than the moves to and from another label could
    ever make up for, the best path has an ``O``. These words cut the texts into
    short runs. Runs are filled up with ``O`` to a power of two, and those of
    one length are decoded together.
    """
    scores, moves = word_scores(tagger, words), tagger.moves
    gain = (moves - moves[:, :1]).max(axis=0) + (moves - moves[:1]).max(axis=1)
    unsure = (scores[:, 1:] + gain[1:] >= scores[:, :1]).any(axis=1)
    first = np.zeros(len(unsure) + 1, bool)
    first[words.offsets] = True
    joined = np.concatenate([[False], unsure[1:] & unsure[:-1] & ~first[1:-1], [False]]) if len(unsure) else first
    begins = np.flatnonzero(unsure & ~joined[:-1])
    sizes = np.flatnonzero(unsure & ~joined[1:]) + 1 - begins
    labels = np.zeros(len(unsure), int)
    lengths = 1 << np.ceil(np.log2(sizes)).astype(int)
    for length in np.unique(lengths):
        same = lengths == length
        inside = np.arange(length) < sizes[same][:, None]
        at = begins[same][:, None] + np.arange(length)
        here = np.where(inside[:, :, None], scores[np.minimum(at, len(scores) - 1)], ONLY_O)
        labels[at[inside]] = viterbi(here, moves)[inside]
    return labels


def joined_spans(text: str, labels: np.ndarray, known: list[Span]) -> list[Span]:
    """Spans of neighbouring words with one label; line breaks and known spans part them, and known ones stay as they are."""
    spans: list[Span] = []
    last, ahead = -1, 0
    reach = 0  # end of the known spans that begin before the word
    for k, word in enumerate(WORD.finditer(text)):
        if not labels[k]:
            continue
        start, end, kind = word.start(), word.end(), int(labels[k]) - 1
        while ahead < len(known) and known[ahead][0] < end:
            reach = max(reach, known[ahead][2])
            ahead += 1
        if reach > start:
            continue
        if last == k - 1 and spans and spans[-1][1] == kind and not LINE_BREAK.search(text, spans[-1][2], start):
            spans[-1] = (spans[-1][0], kind, end)
        else:
            spans.append((start, kind, end))
        last = k
    return spans


def tagged_spans(texts: pa.Array, known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text besides the known spans."""
    words = split_words(texts, lower=False)
    labels = best_labels(tagger, words)
    tagged = np.concatenate([[0], np.cumsum(labels > 0)])[words.offsets]
    return [joined_spans(texts[k].as_py(), labels[words.offsets[k]:words.offsets[k + 1]], known[k]) if some else []
            for k, some in enumerate(np.diff(tagged))]


def packaged_examples() -> list[str]:
    """The labelled lines that come with the library."""
    lines = Path(__file__).with_name("personal_data_examples.txt").read_text(encoding="utf-8").splitlines()
    return [line for line in lines if line and not line.startswith("#")]


def find_personal_data(docs: DataFrame, tagger: Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, patterns, tagged`` for every text: lists of ``kind, start, end`` in code points, end exclusive.

    ``patterns`` holds what the patterns found, ``tagged`` what the tagger
    adds. Null and empty texts have none. Other columns are ignored. Repeated
    rows give repeated results, and no rows give none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def column(spans: list[list[Span]]) -> pa.Array:
        return pa.array([[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found]
                         for found in spans], pa.list_(span))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = texts_of(piece, "text")
            known = [pattern_spans(text) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), column(known), column(tagged_spans(texts, known, shared.value))],
                ["id", "patterns", "tagged"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, patterns {spans}, tagged {spans}")
