"""Groups of similar sets against comparing all pairs."""

import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cairn.llm import similar_sets
from cairn.tables import read_table


def group_plainly(docs, percent=90, length=3):
    """Expected rows (key, size of the set, smallest key of the group), from all pairs of different sets."""
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
        words = [w for w in " ".join(words).replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
        return frozenset(tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()

    sets = [shingles(text) for _, text in docs]
    distinct = list(set(sets) - {frozenset()})
    group = {s: i for i, s in enumerate(distinct)}
    for a, b in combinations(distinct, 2):
        if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) and group[a] != group[b] and 100 * len(a & b) >= percent * len(a | b):
            old, new = group[a], group[b]
            group.update({s: new for s, g in group.items() if g == old})
    least = {}
    for (key, _), s in zip(docs, sets):
        if s:
            least[group[s]] = min(key, least.get(group[s], key))
    return sorted((key, len(s), least[group[s]] if s else key) for (key, _), s in zip(docs, sets))


def edited(chance, words, edits):
    words = list(words)
    for place in chance.sample(range(len(words)), edits):
        words[place] = f"new{chance.randrange(10 ** 6)}"
    return " ".join(words)


def made_up_documents():
    """Groups whose members are near the limit of similarity, chains of edits, copies and texts with common phrases."""
    chance = random.Random(8)
    draw = lambda n: [f"w{chance.randrange(3000)}" for _ in range(n)]
    texts = [None, "", " \t\n", "one", "One", "one two", "two one", "one two three", "É x y z"]
    for size in (30, 120, 400):
        for _ in range(4):
            base = draw(size)
            texts += [edited(chance, base, chance.randint(0, max(1, size // 25))) for _ in range(25)]
    chain = draw(200)
    for i in range(0, 60, 2):
        chain[i] = f"step{i}"
        texts.append(" ".join(chain))
    phrase = " ".join(draw(15))
    texts += [f"{' '.join(draw(60))} {phrase}" for _ in range(60)] + [" ".join(chain)] * 30
    chance.shuffle(texts)
    return [(i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("tile", [similar_sets.TILE_TEXTS, 8])
def test_made_up_groups(spark, monkeypatch, tile):
    monkeypatch.setattr(similar_sets, "TILE_TEXTS", tile)
    docs = made_up_documents()
    table = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, members string")
    assert sorted(map(tuple, similar_sets.group_similar(table).collect())) == group_plainly(docs)


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01"])
def test_documents_of_the_table_sets(spark, data_root, table_set):
    root = os.path.join(data_root, table_set)
    docs = [tuple(r) for r in read_table(spark, root, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_sets.similar_documents(spark, root).collect())) == group_plainly(docs)


def test_odd_rows(spark):
    """Repeated rows and keys, NULL keys, a very long text, an empty table."""
    long = " ".join(f"w{i}" for i in range(100_000))
    rows = [(5, "a b c d"), (5, "a b c d"), (5, "e f g h"), (None, "a b c d"), (None, "only here"), (2, long), (1, long + " w"), (None, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in similar_sets.group_similar(docs).collect()), key=str)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None), (2, 99_998, 1), (1, 99_999, 1), (None, 0, None), (7, 0, 7)], key=str)
    assert similar_sets.group_similar(docs.limit(0)).count() == 0


def test_common_members():
    chance = np.random.default_rng(1)
    sets = [np.unique(chance.integers(0, 9000, chance.integers(0, 3000))) for _ in range(12)]
    expected = [[len(np.intersect1d(a, b)) if i != j else None for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    got = similar_sets.common_members(pa.array(sets, pa.list_(pa.int64())))
    assert all(e is None or e == g for row, found in zip(expected, got.tolist()) for e, g in zip(row, found))
