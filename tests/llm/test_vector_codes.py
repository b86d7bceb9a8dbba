"""Vector codes against fitting and encoding one vector at a time."""

import os
from collections import defaultdict
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from cairn.llm import vector_codes
from cairn.tables import read_table


def encode_plainly(rows, parts=8, entries=16, turns=6):
    """Expected rows (key, code, error, error of the label, digest of the codebooks) by the definition."""
    kept = [(k, [floor(4096 * x) for x in v], label) for k, v, label in rows if v and all(x is not None and isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    first = {}
    for key, vector, _ in sorted((r for r in kept if r[0] is not None), key=lambda r: r[:2]):
        first.setdefault(key, cut(vector))
    books = [[v[p] for v in list(first.values())[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(turns):
        for p in range(parts):
            members = defaultdict(list)
            for _, vector, _ in kept:
                members[nearest(cut(vector)[p], books[p])[1]].append(cut(vector)[p])
            for i, own in members.items():
                books[p][i] = [sum(c) // len(own) for c in zip(*own)]
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded, by_label = [], defaultdict(int)
    for key, vector, label in kept:
        found = [nearest(part, book) for part, book in zip(cut(vector), books)]
        coded.append((key, "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found), label))
        by_label[label] += coded[-1][2]
    return sorted(((k, c, e, by_label[label], digest) for k, c, e, label in coded), key=str)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_embeddings(spark, data_root, table_set):
    root = os.path.join(data_root, table_set)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_root.rstrip("/")), table_set)
    rows = [tuple(r) for r in read_table(spark, root, "embeddings").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, vector_codes.embedding_codes(spark, root).collect()), key=str) == encode_plainly(rows)


def test_trie_shares_beginnings_and_breaks_ties_by_order():
    chance = np.random.default_rng(3)
    parts = np.unique(chance.integers(-2, 3, (3000, 6)), axis=0)
    book = chance.integers(-2, 3, (7, 6))
    book[5] = book[1]
    distances = ((parts[:, None] - book) ** 2).sum(axis=2)
    entry, distance = vector_codes.nearest_entries(parts, book)
    assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_odd_vectors(spark):
    """NULLs, values that are not finite or very large, repeated rows, other lengths, columns of clashing names."""
    good = [float(i) for i in range(8)]
    rows = [(3, good, None, 1), (3, good, None, 1), (None, [0.5] * 8, "a", 1), (4, None, "a", 1), (5, good[:7] + [nan], "a", 1), (6, good[:7] + [inf], "a", 1),
            (7, good[:7] + [None], "a", 1), (8, [], "a", 1), (9, good[:4], "a", 1), (10, good + good, "a", 1), (11, [1e300] * 8, "b", 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, error int")
    coded, books = vector_codes.compress_vectors(vectors)
    assert sorted((r["key"] is None, r["key"]) for r in coded.collect()) == [(False, 3), (False, 3), (False, 11), (True, None)]
    assert books.shape == (8, 2, 1)
    coded, books = vector_codes.compress_vectors(vectors.limit(0))
    assert coded.count() == 0
