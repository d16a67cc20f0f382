"""Corpus operators against brute force, exact round trips and held-out labels, with odd rows."""

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens.llm import (bpe, decontamination, exact_dedup, hidden_markov, id_coder, language, personal_data, sharding,
                            similarity_join, token_files, warc)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Texts made up to be hard: nulls, blanks, marks, special tokens, repeated and long texts.
ODD = [None, "", " \t\n", "a", "A", "Hello, World's 12 cats!!", "ΟΔΟΣ İx é ñ", "x<|endoftext|>y", "aaaaaaa" * 40,
       "don't  stop now  \x85", "日本語 mixed 文字", "hello " * 3000, "a", "\U0001f600\U0001f600 ok"]


def odd_rows(spark, texts=ODD):
    """Documents with an id, a text and columns named like those that the operators make."""
    rows = [(k, text, "id", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string, row bigint").repartition(3)


def test_exact_copies(spark):
    found = {r["id"]: r for r in exact_dedup.document_copies(odd_rows(spark)).collect()}
    texts = [(text or "").encode().lower() for text in ODD]
    for k, text in enumerate(texts):
        group = [j for j, other in enumerate(texts) if other == text]
        assert (found[k]["keep_id"], found[k]["group_size"], found[k]["kept"]) == (max(group), len(group), k == max(group))
        assert found[k]["digest"] == hashlib.sha256(text).hexdigest()
    docs = odd_rows(spark)
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns and kept.count() == len(set(texts))
    assert exact_dedup.document_copies(docs.where("false")).count() == 0


def test_similar_documents(spark):
    random.seed(1)
    words = [f"w{k}" for k in range(400)]
    base = [random.choices(words, k=80) for _ in range(12)]
    texts = []
    for text in base:
        for edits in (0, 1, 2, 4, 9):
            copy = list(text)
            for _ in range(edits):
                copy[random.randrange(80)] = random.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", "two words", "Two  words", "one"]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else ({tuple(w)} if w else set()))
    smallest = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    smallest[a] = min(smallest[a], smallest[b])
    found = similarity_join.similar_documents(odd_rows(spark, texts), 80, 3).collect()
    assert {r["id"]: (r["n_grams"], r["component"]) for r in found} == {
        k: (len(sets[k]), smallest[k]) for k in range(len(texts))}


def test_shards_move_only_into_a_new_one(spark):
    rows = sharding.assign_shards(spark.range(2000).withColumnRenamed("id", "key"), "key", 7).collect()
    assert all(r["grown_shard"] in (r["shard"], 7) for r in rows)
    assert 150 < sum(r["grown_shard"] == 7 for r in rows) < 350
    for shard in range(7):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 200 < len(slots) < 380


def test_language_on_held_out_texts(spark):
    lines = {"en": "the cat and this house with that thing", "de": "der hund und das haus mit schönen dingen"}
    random.seed(2)
    rows = [(k, " ".join(random.choices(lines[lang].split(), k=5)), lang) for k in range(60) for lang in lines]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(docs.where("doc_id < 40"))
    found = language.identify(docs.where("doc_id >= 40").withColumn("doc_id", F.struct("doc_id", "lang")), model).collect()
    assert all(r["lang_pred"] == r["id"]["lang"] and 0.5 < r["score"] <= 1 for r in found)
    undetermined = language.identify(spark.createDataFrame([(1, None), (2, "12 !")], "doc_id int, text string"), model)
    assert [r["lang_pred"] for r in undetermined.collect()] == ["und", "und"]


def test_token_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    found = {r["id"]: r for r in bpe.decode(bpe.encode(odd_rows(spark), VOCABULARY), VOCABULARY).collect()}
    placed = {r["doc_id"]: r for r in token_files.read_ids(token_files.write_ids(odd_rows(spark), VOCABULARY, 1)).collect()}
    start = 0
    for k, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[k]["ids"], "<u4").tolist() == ids, text
        assert found[k]["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert np.frombuffer(placed[k]["ids"], "<u4").tolist() == [*ids, 1] and placed[k]["start"] == start
        start += len(ids) + 1


def test_words_are_encoded_once_for_all_pieces_that_have_them():
    from tokenizers import Tokenizer

    texts = ["Straße, straße. STRAße", "été! straße été,"]
    token_files._remembered.clear()
    ids, ends = token_files.library_encoder(VOCABULARY, 1)(pa.array(texts, pa.large_string()))
    assert sorted(token_files._remembered[VOCABULARY].words.to_pylist()) == ["", "!", ",", ".", "straße", "été"]
    found = Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [[*text.ids, 1] for text in found]


@pytest.mark.parametrize("count, largest", [(1, 0), (1, 2**32 - 1), (5, 3), (1000, 2**32 - 1), (70_000, 50_000), (300_000, 1)])
def test_id_blocks_round_trip_and_notice_damage(count, largest):
    ids = np.random.default_rng(count).integers(0, largest, count, endpoint=True).astype(np.uint32)
    coded = id_coder.encode_block(ids)
    assert (id_coder.decode_block(coded) == ids).all()
    if len(set(ids.tolist())) > 1:
        damaged = bytearray(coded)
        damaged[-len(coded) // 4] ^= 64
        with pytest.raises(ValueError):
            id_coder.decode_block(bytes(damaged))


def test_id_blocks_learn_which_ids_follow_each_other():
    """Half of all ids follow from the one before, which saves a good part of the bits that counts alone need."""
    random = np.random.default_rng(7)
    ids = np.minimum(random.zipf(1.3, 200_000), 5_000)
    for k in np.flatnonzero(random.random(len(ids) - 1) < 0.5):
        ids[k + 1] = (ids[k] * 7 + 3) % 5_000
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 8 * len(id_coder.encode_block(ids)) < 0.8 * len(ids) * -(shares * np.log2(shares)).sum()


def test_documents_longer_than_a_block_come_back():
    ids = np.arange(id_coder.BLOCK + 5, dtype=np.uint32) % 1000
    names, sizes, found = token_files.read_group(token_files.group_bytes(
        np.array([4, 7]), np.array([False, True]), np.array([2, len(ids) - 2]), ids))
    assert names.to_pylist() == [4, None] and sizes.tolist() == [2, len(ids) - 2] and (found == ids).all()


def test_archives_round_trip(spark):
    html = ["<p>é</p>", None, "", "<p>é</p>", "a\r\n\r\nb"]
    pages = spark.createDataFrame([(k, None if k == 1 else f"http://x/ü {k}", text) for k, text in enumerate(html)],
                                  "page_id bigint, url string, html string")
    found = {r["page_id"]: r for r in warc.read_records(warc.write_archives(pages)).collect()}
    for k, text in enumerate(html):
        data = (text or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert found[k]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[k]["payload_bytes"] == len(data) and found[k]["refers_to"] == (None if last == k else last)
        assert found[k]["payload"] == ((text or "") if last == k else None)
        assert found[k]["url"] == (None if k == 1 else f"http://x/ü {k}")


def test_benchmark_items_with_other_values(spark):
    item = "A train with 12 wagons leaves for Berlin at 9 and carries 12 crates of apples over 300 km in total"
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id bigint, text string")
    docs = odd_rows(spark, [f"Some text before. {item} And after.", "Well: " + item.replace("12", "15").replace("Berlin", "Madrid"),
                            item.replace("12", "15", 1), "A train is a train and 12 is a number", None, ""])
    found = {r["doc_id"]: r["changed_slots"] for r in decontamination.contaminated(docs, items).collect()}
    assert found == {0: 0, 1: 3}  # the third text gives 12 two values at once


def test_benchmark_items_with_words_put_in_or_left_out(spark):
    # Items and documents are made up.
    item = "the old miller sold seven sacks of flour to Berlin because his mill had burned down before the harvest"
    short = "a farmer ate nine green pears before his breakfast while reading the paper"
    items = spark.createDataFrame([(1, item), (2, short)], "item_id bigint, text string")
    docs = odd_rows(spark, [item.replace("to Berlin", "straight to Berlin"), item.replace("Berlin", "New York"), item.replace("flour ", ""),
                            f"Once {short.replace('before', 'long before')} again", "the old miller sold seven sacks of flour and went home"])
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(0, 1), (1, 1), (2, 1), (3, 2)}


def test_benchmark_items_at_any_offset_and_of_any_length(spark):
    # Items and documents are made up.
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "12 + 7 - 3"), (3, "Who painted it?"), (4, " ?"),
                                   (5, "seven grey geese walked slowly over our wet lawn")], "item_id bigint, text string")
    texts = ["so " * k + text for text in ("What is the capital of France", "12 + 7 - 3", "who painted it", "seven grey geese walked slowly over our wet roof")
             for k in range(5)]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(odd_rows(spark, [*texts, "12 + 8 - 3", "Who did?"]), items).collect()}
    assert found == {(5 * place + k, item) for place, item in enumerate((1, 2, 3, 5)) for k in range(5)}


def test_documents_are_not_shuffled_for_few_benchmark_items(spark):
    item = "Seven grey herons waited beside the frozen canal until the miller opened his gate"
    rows = [(k, f"text {k} {item if k == 3 else 'about nothing'}") for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found, kept = decontamination.contaminated(docs, items), decontamination.drop_contaminated(docs, items)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (found, kept)]
    assert "hashpartitioning(item_id" not in plans[0] and "hashpartitioning" not in plans[1]
    assert [row.doc_id for row in found.collect()] == [3]
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1, 2, 4, 5]


def test_personal_data(spark):
    tagger = personal_data.train(personal_data.packaged_examples())
    # Addresses, numbers and the key are made up.
    text = "é mail a.b@c.de or 10.0.0.256, 10.0.0.1, +1 (152) 555-8590, 4111 1111 1111 1111; token = \"9b1deb4d3b7d4bad9bdd2b0d7b3dcb6d\""
    found = {r["id"]: r for r in personal_data.find_personal_data(odd_rows(spark, [text, None, "", "in 2019 we met"]), tagger).collect()}
    spans = [(s["kind"], text[s["start"]:s["end"]]) for s in found[0]["patterns"]]
    assert spans == [("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("phone", "+1 (152) 555-8590"), ("card", "4111 1111 1111 1111")]
    assert "secret" in {s["kind"] for s in found[0]["tagged"]}
    assert not any(found[k]["patterns"] or found[k]["tagged"] for k in (1, 2, 3))


def test_forward_recursion_equals_the_sum_over_all_paths():
    import itertools

    import pyarrow as pa

    random_numbers = np.random.default_rng(3)
    start, moves, emissions = (v / v.sum(axis=-1, keepdims=True) for v in (
        random_numbers.random(2), random_numbers.random((2, 2)), random_numbers.random((2, 5))))
    sequence = [0, 3, 4, 4, 1, 2]
    total = sum(start[p[0]] * np.prod([emissions[s, o] for s, o in zip(p, sequence)]) * np.prod([moves[a, b] for a, b in zip(p, p[1:])])
                for p in itertools.product(range(2), repeat=len(sequence)))
    column = pa.array([np.array(sequence, "<u2").tobytes(), np.array(sequence * 200, "<u2").tobytes()])
    found = hidden_markov.log_likelihoods(column, hidden_markov.Model(start, moves, emissions))
    assert np.isclose(found[0], np.log10(total)) and np.isfinite(found[1])
