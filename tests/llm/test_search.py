"""Ranked search against scoring every text for every query."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cairn.llm import search
from cairn.tables import read_table

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def score_all(docs, queries, k=10):
    """Rows (query, rank, key, score) from the definition of the score."""
    held = [(key, Counter(terms(text))) for key, text in docs]
    held = [(key, counts) for key, counts in held if counts]
    n_texts, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, counts in held for t in counts)
    rows = []
    for query, text in queries:
        scored = []
        for key, counts in held:
            relative = 25 + 75 * sum(counts.values()) * n_texts // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * relative))
                        for t in terms(text) if t in counts)
            if score > 0:
                scored.append((-score, key))
        rows += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def found(matches):
    return sorted(map(tuple, matches.collect()))


def test_documents_of_the_table_set(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = [[tuple(r) for r in read_table(spark, root, t).select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert found(search.benchmark_matches(spark, root)) == score_all(*rows)


def test_many_buckets_and_runs(spark, monkeypatch):
    """Small buckets and runs, rare and common words, copies and ties; made-up words."""
    chance = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(chance.choices(words, [1 / (i + 1) for i in range(60)], k=n))
    docs = [(i, text(chance.randint(1, 40))) for i in range(400)] + [(1000 + i, "w50 w51 w52") for i in range(50)]
    queries = [(i, text(12)) for i in range(20)] + [(90, "w50 w51 w51"), (91, "w0"), (92, "unknown")]
    tables = spark.createDataFrame(docs, "doc_id long, text string").coalesce(2), spark.createDataFrame(queries, "item_id int, text string")
    keyed = tables[0].toDF("key", "text")
    counted = [r.asDict() for r in keyed.mapInArrow(search.count_terms(spark.sparkContext.broadcast({w.encode(): i for i, w in enumerate(words, 1)})),
                                                    "key long, length long, terms array<int>, times array<long>").collect()]
    assert sum(r["length"] for r in counted) == sum(len(t.split()) for _, t in docs)
    assert found(search.best_matches(*tables)) == score_all(docs, queries)
    monkeypatch.setattr(search, "BUCKET", 16)
    monkeypatch.setattr(search, "RUN", 700)
    batches = pa.Table.from_pylist(counted).to_batches(max_chunksize=60)
    df = Counter(t for r in counted for t in r["terms"])
    n_texts, n_terms = len(docs), sum(r["length"] for r in counted)
    weights = np.array([0] + [math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df[i] + 1))) for i in range(1, 61)])
    number = {w: i for i, w in enumerate(words, 1)}
    asked = [Counter(number[t] for t in terms(q) if t in number) for _, q in queries]
    got = [r for b in search.best_texts(type("Held", (), {"value": (asked, weights)}), n_texts, n_terms, 10)(iter(batches)) for r in b.to_pylist()]
    expected = [(query, key, score) for query, _, key, score in score_all(docs, queries)]
    assert sorted((queries[r["query"]][0], r["key"], r["score"]) for r in got) == sorted(expected)


def test_odd_rows(spark, monkeypatch):
    """NULLs, empty and very long texts, repeated rows, other columns of the same names."""
    docs = [(1, "Äpfel und BIRNEN", 0), (1, "Äpfel und BIRNEN", 0), (2, None, 0), (3, "", 0), (4, " .,; ", 0), (None, "birnen", 0),
            (5, "und " * 200_000 + "birnen", 0)]
    queries = [(1, "birnen äpfel", 7), (1, "zu groß", 7), (2, None, 7), (None, "Birnen", 7), (3, "!", 7)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score int")
    queries = spark.createDataFrame(queries, "item_id int, text string, rank int")
    got = search.best_matches(docs, queries).collect()
    by_query = {q: [r["doc_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["item_id"] == q] for q in (1, 2, 3, None)}
    assert by_query[1][-1] == 5 and sorted(by_query[1], key=str) == [1, 1, 5, None]
    assert by_query[2] == by_query[3] == [] and len(by_query[None]) == 4
    assert search.best_matches(docs.limit(0), queries).count() == search.best_matches(docs, queries.limit(0)).count() == 0
    monkeypatch.setattr(search, "TOGETHER", 8)
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(search.best_matches(docs, queries).collect(), key=key) == sorted(got, key=key)
