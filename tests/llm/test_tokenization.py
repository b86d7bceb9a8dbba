"""Token counts, packing and byte-level BPE against the tokenizer libraries."""

import os
import random
from collections import Counter
from itertools import groupby
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cairn.llm import byte_bpe, packing, tokens

# Texts made up for the tests: control characters, other scripts, special strings, long runs.
ODD = [None, "", "  ", "a\x1cb \x1c !\x1f!", "x\x85\xa0　 y  ", "é́ñ 日本語 ١٢٣ 🎉👩‍👧 don't I'LL", "<|endoftext|> a<|endoftext|>b",
       "\n\n  \t x", "a" * 3000, "ab" * 999 + "!" * 500, "Ǆ½²ⅷ", "plain words, twice. " * 40]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept out") for i, t in enumerate(ODD)] + [(None, "no key", "x"), (3, ODD[3], "repeated row")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_counts_equal_the_library(docs, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library = tokens.load_tokenizer(path)
    for row in docs.select("text", tokens.count_tokens(F.col("text"), path).alias("n")).collect():
        assert row["n"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)


def test_overlapping_chunks_splice_to_the_same_count(folder):
    library, pick = tokens.load_tokenizer(f"{folder}/byte_bpe_50k.json"), random.Random(3)
    for _ in range(500):
        text = "".join(pick.choice("ab  \n\t'!.1é") for _ in range(pick.randrange(13, 90)))
        assert tokens.count_long(library, text, 12, 3) == len(library.encode(text, add_special_tokens=False).ids), text


def test_tightest_sequence_is_taken():
    pick, tree, rooms = random.Random(1), packing.CapacityTree(50), []
    for i in range(400):
        if pick.random() < 0.6:
            rooms.append(pick.randint(1, 50))
            tree.put(rooms[-1], i)
        else:
            length = pick.randint(1, 50)
            best = min((r for r in rooms if r >= length), default=None)
            found = tree.take(length)
            assert (found and found[0]) == best
            if found:
                rooms.remove(best)


def fewest_by_best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that best-fit decreasing opens when it places one piece after the other."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is None:
            room = capacity
        else:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def test_many_pieces_at_a_time_need_no_more_sequences():
    pick = random.Random(2)
    for _ in range(300):
        lengths = [pick.randint(1, pick.choice((5, 20, 50))) for _ in range(pick.randrange(1, 200))]
        counts = Counter(lengths)
        places = packing.best_fit_decreasing(counts.items(), 50)
        used = set()
        for length, n in counts.items():
            rows = sorted(p for p in places if p[0] == length)
            for (_, turn, each, first, offset), end in zip(rows, [*(r[1] for r in rows[1:]), n]):
                for ahead in range(end - turn):
                    at = offset + ahead % each * length
                    tokens_of = {(first + ahead // each, i) for i in range(at, at + length)}
                    assert at + length <= 50 and not used & tokens_of
                    used |= tokens_of
        assert len(used) == sum(lengths)
        assert len({s for s, _ in used}) == fewest_by_best_fit(lengths, 50)


def test_sequences_do_not_depend_on_where_documents_lie(spark, folder):
    """Documents of 41 and 23 tokens fill sequences of 64 together, though no task reads both."""
    rows = [(i, "a " * (40 if i < 40 else 22)) for i in range(80)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "doc_id long, text string")
    pieces = packing.pack_documents(docs, f"{folder}/word_bpe_49k.json", capacity=64).collect()
    assert Counter(p["length"] for p in pieces) == {41: 40, 23: 40}
    assert len({p["sequence_id"] for p in pieces}) == 40


@pytest.mark.parametrize("tasks", [1, 7])
def test_pieces_fill_sequences_without_gaps(docs, folder, tasks):
    path = f"{folder}/word_bpe_49k.json"
    pieces = packing.pack_documents(docs.repartition(tasks), path, capacity=64).collect()
    for _, group in groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), lambda p: p["sequence_id"]):
        at = 0
        for piece in group:
            assert piece["offset"] == at and len(piece["ids"]) == 4 * piece["length"]
            at += piece["length"]
        assert at <= 64
    library = tokens.load_tokenizer(path)
    for i, text in enumerate(ODD):
        if i != 3:
            own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["piece"])
            ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
            assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
            assert [p["start"] for p in own] == list(range(0, len(ids), 64))
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_ids_equal_the_library_and_decode_to_the_text(docs, folder):
    path = f"{folder}/byte_bpe_multi_50k.tiktoken"
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=byte_bpe.load_codec(path).ranks, special_tokens={})
    encoded = docs.select("text", byte_bpe.encode_bpe(F.col("text"), path).alias("tokens"))
    for row in encoded.withColumn("decoded", byte_bpe.decode_bpe(F.col("tokens"), path)).collect():
        assert row["tokens"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_jobs_cover_every_document(spark, data_root):
    root = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{root}/documents.parquet").count()
    assert tokens.token_counts(spark, root).count() == rows
    assert byte_bpe.encoded_documents(spark, root).count() == rows
    first = packing.packed_documents(spark, root).where("piece = 0")
    assert first.count() == rows
    assert first.where(F.col("length") == 1).select("ids_crc32").distinct().collect() in ([], [(crc32(b"\1\0\0\0"),)])
