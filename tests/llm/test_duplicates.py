"""Near-duplicates, repeated passages, nearest vectors, archives and the pipeline."""

import hashlib
import math
import os
import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np

import corpus_pipeline
from cairn.llm import near_duplicates, nearest, repeats, warc
from cairn.llm.components import connected_components
from cairn.tables import new_location


def made_up_texts(seed: int) -> list[str | None]:
    """Texts with exact and near copies, shared passages, a periodic one and odd ones."""
    pick = random.Random(seed)
    words = lambda n: [pick.choice("abcdefghij") + str(pick.randrange(900)) for _ in range(n)]
    base, passage = words(200), " ".join(words(120))
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (3, 90, 91, 150)]
    own = [" ".join(words(n)) for n in (1, 3, 5, 60, 150, 400)]
    shared = [f"{own[3]} {passage} {own[4]}", f"{passage}é{own[5]}", f"é{passage}"]
    return [None, "", "  ", " ".join(base), " ".join(base).upper(), " ".join(base), *near, *own, *shared, "périod " * 150]


def test_groups_equal_brute_force(spark):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")

    def shingles(text: str | None) -> set:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    found = near_duplicates.group_documents(docs).orderBy("id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == [(len(s), g) for s, g in zip(sets, group)]
    kept = near_duplicates.keep_one_of_each(docs.unionByName(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_variants_of_a_text_are_linked_through_it(spark):
    """Each made-up variant is similar to the text it was made from, but not to the others."""
    pick = random.Random(3)
    rows = []
    for start in (0, 1000):
        base = [f"w{pick.randrange(5000)}" for _ in range(400)]
        rows.append((start + 500, " ".join(base)))
        for i in range(300):
            variant = list(base)
            for at in range(0, 400, 80):
                variant[at + pick.randrange(5, 75)] = f"{start}-{i}-{at}"
            rows.append((start + i, " ".join(variant)))
    found = near_duplicates.group_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["id"] // 1000 * 1000, r["component_id"]) for r in found.collect()} == {(0, 0), (1000, 1000)}


def test_pipeline_drops_texts_that_share_80_percent(spark):
    """Of made-up texts with 196 shingles, the second shares 176 of 216 with the first, the third 171 of 221."""
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(f"new{n}" if i % 20 == 10 and i < 20 * n else w for i, w in enumerate(base)) for n in (0, 4)]
    texts.append(" ".join(f"other{i}" if i % 20 == 0 and 100 <= i < 200 else w for i, w in enumerate(base)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.near_dedup(spark, docs, "").collect()} == {0, 2}
    assert near_duplicates.keep_one_of_each(docs).count() == 3


def test_long_chain_is_one_component(spark):
    order = list(range(60))
    random.Random(4).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (101, 101)], "a long, b long")
    assert {(r["node"], r["root"]) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 60)} | {(101, 100)}


def test_removed_bytes_equal_brute_force(spark):
    texts = made_up_texts(2)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, text_id string")
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    kept = []
    for d in data:
        covered = {j for i in range(len(d) - 399) if seen[d[i:i + 400]] > 1 for j in range(i, i + 400)}
        kept.append(bytes(b for i, b in enumerate(d) if i not in covered))
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns
    assert [(r["text"] or "") for r in cut.orderBy("doc_id").collect()] == [k.decode("utf-8", "ignore") for k in kept]
    assert sum(map(len, kept)) < sum(map(len, data))
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_runs_of_starts_go_on_across_blocks(monkeypatch):
    data = np.random.default_rng(6).integers(97, 123, 5000, np.uint8)
    hashes, reach = repeats.gram_hashes(data) >> np.uint64(24), repeats.LENGTH - repeats.GRAM + 1
    anchors = [(i + int(hashes[i:i + reach].argmin()), i) for i in range(len(data) - repeats.LENGTH + 1)]
    runs = [(anchor, [i for _, i in same]) for anchor, same in groupby(anchors, lambda a: a[0])]
    for block in (100, 1000, 1 << 22):
        monkeypatch.setattr(repeats, "BLOCK", block)
        assert list(repeats.anchored_starts(data)) == [(anchor, starts[0], starts[-1]) for anchor, starts in runs]


def test_pipeline_cuts_repeated_passages_of_fifty_odd_words(spark):
    # Made-up words; a passage of 55 words, under 400 bytes, stands in every other text, and one of 30 words in all.
    rnd = np.random.default_rng(11)
    words = lambda n: " ".join(rnd.integers(97, 123, 6, np.uint8).tobytes().decode() for _ in range(n))
    passage, short = words(55), words(30)
    own = [(words(80), words(80)) for _ in range(6)]
    rows = [(i, f"{a}|{passage if i % 2 else ''}|{b} {short}") for i, (a, b) in enumerate(own)]
    cut = corpus_pipeline.passage_dedup(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {
        i: f"{a}{b} {short}" if i % 2 else f"{a}||{b} {short}" for i, (a, b) in enumerate(own)}


def test_long_text_without_repeats_stays_whole(spark):
    text = np.random.default_rng(7).integers(97, 123, 2 * repeats.BLOCK + 5000, np.uint8).tobytes().decode()
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert repeats.without_repeats(docs).first()["text"] == text


def test_nearest_equal_brute_force(spark):
    pick = random.Random(5)
    vectors = {i: [pick.gauss(0, 1) for _ in range(8)] for i in range(90)} | {90: [1.0] * 8, 91: [1.0] * 8, 92: [1.0] * 8}
    odd = [(200, None), (201, []), (202, [0.0] * 8), (203, [1.0, None] * 4), (204, [math.nan] * 8), (205, [math.inf] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd, (90, [1.0] * 8)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, table.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect()
    product = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b]))
    want = [(q, v) for q in range(0, 91, 10) for v in sorted(vectors.keys() - {q}, key=lambda v: (-round(product(q, v), 9), v))[:5]]
    assert [(r["query_id"], r["vec_id"]) for r in found] == want
    assert nearest.nearest_vectors(table.limit(0), table).count() == 0


def test_archives_round_trip(spark):
    payloads = [None, "", "short", "short", "é" * 300, "b" * 99, "b" * 99, *[f"page {i % 40} " * 50 for i in range(200)]]
    pages = spark.createDataFrame([(i, f"http://h/{i} ü\r\n" if i % 3 else None, p, "x") for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string, member string")
    folders = [new_location(spark, "test-archives") for _ in range(2)]
    warc.write_archives(pages, folders[0], roll=3000, size=20000)
    warc.write_archives(pages.repartition(7), folders[1], roll=3000, size=20000)
    files = [{f: open(os.path.join(d, f), "rb").read() for f in os.listdir(d) if not f.startswith(".")}
             for d in (f.removeprefix("file:") for f in folders)]
    assert files[0] == files[1] and len(files[0]) > 4
    first = {}
    for i, p in enumerate(payloads):
        first.setdefault(p, i)
    records = {int(r["page_id"]): r for r in warc.read_archives(spark, folders[0]).collect()}
    assert len(records) == len(payloads)
    for i, p in enumerate(payloads):
        data, again = (p or "").encode(), len((p or "").encode()) >= 100 and first[p] != i
        assert (records[i]["payload_bytes"], records[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (records[i]["record_type"], records[i]["refers_to"]) == (("revisit", str(first[p])) if again else ("response", None))
        assert again or bytes(records[i]["payload"]) == data
    empty = new_location(spark, "test-archives")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_stages_take_odd_and_empty_tables(spark, data_root):
    root = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), root).count() == 0, name
        assert stage(spark, docs, root).columns == docs.columns, name
    assert corpus_pipeline.run(spark, root).where("piece = 0").count() > 0.7 * docs.count()
