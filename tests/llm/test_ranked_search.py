"""Ranked search against scores of every document, with ties, repeated rows and odd texts."""

import math
import random
import re
from collections import Counter

from basketlens.llm import ranked_search


def terms_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked_by_hand(docs, query, count):
    counted = [(k, Counter(terms_of(text))) for k, text in docs]
    documents, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    scores = []
    for k, found in counted:
        score = 0
        for term in terms_of(query):
            held = sum(term in c for _, c in counted)
            if term in found:
                m = 75 + 25 * sum(found.values()) * documents // total
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
                score += weight * (10**9 * found[term] // (1000 * found[term] + 12 * m))
        if score > 0:
            scores.append((-score, k))
    return [(rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:count], start=1)]


def test_search_finds_the_best_documents(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 5)
    random.seed(6)
    words = [f"w{k}" for k in range(60)] + ["Ünï", "İ", "x²", "日本"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, random.choice(" -_\n").join(random.choices(words, weights, k=random.randint(1, 60)))) for k in range(700)]
    docs += [(700 + k, text) for k, text in enumerate([None, "", "?!", "W1 w1\x85w1", "w5 " * 4000])]
    docs += [(1000 + k, "w7 w9 same text") for k in range(50)]
    queries = [(k, " ".join(random.choices(words, k=random.randint(1, 12)))) for k in range(12)]
    queries += [(20, None), (21, "unknown"), (22, "same same TEXT"), (23, "İ x² ünï")]
    table = spark.createDataFrame([(k, text, "x") for k, text in docs], "doc_id bigint, text string, score string")
    index = ranked_search.build_index(table.repartition(4))
    asked = spark.createDataFrame(queries, "item_id int, text string")
    found = ranked_search.search(index, asked, count=7).collect()
    for number, query in queries:
        rows = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query_id"] == number)
        assert rows == ranked_by_hand(docs, query, 7), query
    assert ranked_search.search(index, asked.where("false")).count() == 0
    assert ranked_search.search(ranked_search.build_index(table.where("false")), asked).count() == 0
