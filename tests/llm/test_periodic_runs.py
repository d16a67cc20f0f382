"""Repetitions within texts, against a search of every period of small texts."""

import hashlib
import random

from basketlens.llm import jobs, periodic_runs


def runs_by_search(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for k in range(len(words) - period + 1):
            equal = k + period < len(words) and words[k] == words[k + period]
            if equal and start is None:
                start = k
            if not equal and start is not None:
                length = k - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    random.seed(5)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x " * 5000, "a b " * 700 + "c"]
    for _ in range(400):
        words = []
        while len(words) < random.randint(1, 120):
            cycle = random.choices("abc", k=random.randint(1, 9))
            words += (cycle * random.randint(1, 8))[:random.randint(1, 60)]
        texts.append(" ".join(words))
    # A long cycle made of few words: its shorter grams come again within it.
    texts.append(" ".join(random.choices("ab", k=150) * 5))
    return texts


def test_runs_and_collapsed_texts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    found = {r["id"]: r for r in periodic_runs.repeated_passages(docs.repartition(3)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        if len(words) > 2000:
            continue
        runs = runs_by_search(words)
        assert [tuple(run) for run in found[k]["runs"]] == sorted(runs, key=lambda run: (run[0], run[2])), text
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert found[k]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
    assert [tuple(run) for run in found[7]["runs"]] == [(0, 5000, 1)] and found[7]["collapsed"] == "x"
    assert periodic_runs.repeated_passages(docs.where("false")).count() == 0


def test_report_names_the_longest_run(spark):
    text = "z a a a a a a b c b c b c b c b c b c"
    row = jobs.repetitions(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 2, 7, 12, 2, 6000)
    assert row[0]["runs_sha256"] == hashlib.sha256(b"1,6,1\n7,12,2\n").hexdigest()
    assert row[0]["collapsed_sha256"] == hashlib.sha256(b"z a b c").hexdigest()
    assert tuple(row[1])[1:6] == (0, None, None, None, None) and row[1]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
