"""Texts whose sets of word sequences are nearly equal.

Two sets as similar as asked for differ in few members. Sorted in any common order, they
share a member among the first ones, the prefix; and the longer the prefixes, the more
they must share there. That is used three times, ever more closely:

- Every text hands in a prefix in the order of hashes. What no other text has cannot be
  shared, so a text left with too little in common with all others is done.
- The others are sorted by how many of them hold a member, rarest first. Texts that share
  a member of the shortest prefix form a cluster.
- Each text's prefix is then lengthened for as long as this costs less than the
  comparisons it saves. Within a cluster, only pairs that share enough of their prefixes
  for the shorter one are compared in full.

Clusters of any size are compared in tiles of bounded size, and a tile returns no pairs
but one link per text, to its group. Equal sets are reduced to one first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.repeats import with_identity
from cairn.llm.shingles import shingle_set, words_of
from cairn.tables import new_location, read_table, write_and_reload

#: Words in a sequence, and smallest similarity of linked sets in percent.
WORDS, PERCENT = 3, 90
#: Texts are sifted by prefixes that must share one member and one more for so many in the set.
SIFT = 10
#: Longest extension of a prefix, and cost of comparing two members of full sets against reading one posting.
EXTENSION, COMPARISON = 32, 0.1
#: Texts and set members in a tile's side, about, and members told apart at a time.
TILE_TEXTS, TILE_MEMBERS, STRIP = 1024, 1 << 20, 4096


def prefix_length(size, shared, percent: int):
    """Length of the prefixes of which two similar sets, one of them with ``size`` members, have ``shared`` in common."""
    return size - (percent * size + 99) // 100 + shared


def sift(percent: int, words: int):
    """Digest, size and prefix of each text's set, and how much of it a similar set has at least."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, prefixes, needed = [], [], [], []
            for text in batch.column(3):
                members = shingle_set(words_of(text.as_py() or ""), words)
                size = len(members)
                sizes.append(size)
                digests.append(blake2b(members, digest_size=16).digest() if size else None)
                prefixes.append(members[:prefix_length(size, 1 + size // SIFT, percent)].view(np.int64))
                needed.append(1 + (percent * size + 99) // 100 // SIFT)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(needed, pa.int64())], names=["key", "text_id", "text_hash", "members", "size", "prefix", "needed"])

    return sign


def full_sets(words: int):
    """The whole set of each text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(words_of(t.as_py() or ""), words).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["node", "members"])

    return collect


def choose_prefix(percent: int):
    """Cuts shared members, rarest first, to each text's prefix and sets how many of it a similar set must have.

    ``shortest`` of them make up the prefix of which one must be shared. A longer one costs a look
    at the postings of each further member, but of the texts met there, at most so many can share
    ``needed`` members as there are postings divided by that number."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shortest, needed, prefixes = [], [], []
            for size, shared in zip(batch.column(1).to_pylist(), batch.column(2)):
                count = shared.values.field("n").to_numpy()
                least = prefix_length(size, 1, percent) - (size - len(count))
                if least > 0:
                    postings = np.cumsum(count - 1)[least - 1:least - 1 + EXTENSION]
                    best = int((postings + COMPARISON * size * postings / np.arange(1, len(postings) + 1)).argmin())
                    prefixes.append(shared.values.field("member").to_numpy()[:least + best])
                    needed.append(best + 1)
                else:
                    prefixes.append([])
                    needed.append(1)
                shortest.append(max(least, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shortest, pa.int32()), pa.array(needed, pa.int64()),
                                              pa.array(prefixes, pa.list_(pa.int64()))], names=["node", "shortest", "needed", "prefix"])

    return choose


def common_members(sets: pa.ListArray) -> np.ndarray:
    """How many members each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    _, member, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    order = np.argsort(member, kind="stable")
    order = order[times[member[order]] > 1]
    owner, member = owner[order], np.cumsum(np.diff(member[order], prepend=-1) > 0) - 1
    common = np.zeros((len(sets), len(sets)), np.int64)
    for low in range(0, member[-1] + 1 if len(member) else 0, STRIP):
        part = slice(*np.searchsorted(member, [low, low + STRIP]))
        held = np.zeros((len(sets), STRIP), np.float32)
        held[owner[part], member[part] - low] = 1
        common += (held @ held.T).astype(np.int64)
    return common


def link_tile(percent: int):
    """Links every text of a tile that is similar to others, directly or through them, with the first of these."""

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        node, size, needed = (tile[c].to_numpy() for c in ("node", "size", "needed"))
        linked = common_members(tile["prefix"].chunk(0)) >= np.minimum.outer(needed, needed)
        linked &= 100 * np.minimum.outer(size, size) >= percent * np.maximum.outer(size, size)
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        node, size, linked = node[some], size[some], linked[np.ix_(some, some)]
        common = common_members(tile["members"].chunk(0).take(pa.array(some)))
        linked &= 100 * common >= percent * (np.add.outer(size, size) - common)
        np.fill_diagonal(linked, True)
        first, before = np.arange(len(node)), None
        while before is None or (first != before).any():
            before, first = first, np.where(linked, first, len(node)).min(axis=1)
        others = first != np.arange(len(node))
        return pa.table({"a": node[first[others]], "b": node[others]})

    return link


def similar_nodes(texts: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """``(node, root)`` for every set that is linked to others, directly or through them, but for the roots."""
    spark = docs.sparkSession
    stored = lambda rows, name: write_and_reload(rows, new_location(spark, name))
    # A member counted once names the only text that has it.
    alone = (texts.select("node", F.explode("prefix").alias("member")).groupBy("member").agg(F.count("*").alias("n"), F.min("node").alias("node"))
             .where("n = 1").groupBy("node").agg(F.count("*").alias("alone")))
    spare = texts.select("node", "size", "text_id", "text_hash", (F.size("prefix") - F.col("needed")).alias("spare"))
    left = stored(spare.join(alone, "node", "left").where(F.coalesce("alone", F.lit(0)) <= F.col("spare")).drop("alone", "spare"), "sifted")
    # How many are left grows with the corpus, so they are not sent to the texts, however few there are.
    found = docs.join(left.hint("merge"), ["text_id", "text_hash"]).dropDuplicates(["text_id", "text_hash"])
    sets = stored(found.select("node", "text").mapInArrow(full_sets(words), "node long, members array<long>"), "sets")
    rows = sets.select("node", F.size("members").cast("long").alias("size"), F.explode("members").alias("member"))
    shared = stored(rows.groupBy("member").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    sorted_members = F.array_sort(F.collect_list(F.struct("n", "member")))
    prefixes = stored(rows.join(shared, "member").groupBy("node", "size").agg(sorted_members.alias("shared"))
                      .mapInArrow(choose_prefix(percent), "node long, shortest int, needed long, prefix array<long>").where("shortest > 0"), "prefixes")
    heads = stored(prefixes.select("node", F.explode(F.slice("prefix", F.lit(1), F.col("shortest"))).alias("member")), "heads")
    first = stored(heads.groupBy("member").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1"), "first")
    roots = connected_components(heads.join(first, "member").where("node != first").select("first", "node"), "first", "node")
    clusters = stored(prefixes.join(roots, "node", "left").join(left.select("node", "size"), "node")
                      .select("node", "size", "needed", "prefix", F.coalesce("root", "node").alias("cluster")), "clusters")
    blocks = F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("size") / TILE_MEMBERS)).cast("int")
    counts = stored(clusters.groupBy("cluster").agg(F.count("*").alias("n"), blocks.alias("blocks")).where("n > 1"), "counts")
    dealt = (clusters.join(counts, "cluster").join(sets, "node").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "size", "needed", "prefix", "members"))
    links = stored(dealt.groupBy("cluster", "i", "j").applyInArrow(link_tile(percent), "a long, b long"), "links")
    return connected_components(links)


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each document, the smallest key that links lead to.

    Documents are linked if their sets of ``words``-word sequences share ``percent`` of their
    union or more. A text with fewer words is one sequence. One that is NULL or has no words is linked with
    nothing: its ``component_id`` is its own key. Repeated rows fall into one group. NULL keys take
    part and count only where a group has no other. Other columns are left out."""
    spark = docs.sparkSession
    docs = with_identity(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "text").select("key", "text_id", "text_hash", "text")
    kind = docs.schema["key"].dataType.simpleString()
    signed = write_and_reload(docs.mapInArrow(sift(percent, words), f"key {kind}, text_id long, text_hash long, members binary, size long, "
                                                                    "prefix array<long>, needed long"), new_location(spark, "signed"))
    at = F.min(F.struct("text_id", "text_hash")).alias("at")
    texts = (signed.where("size > 0").groupBy("members").agg(F.min("key").alias("least"), at, *(F.first(c).alias(c) for c in ("size", "prefix", "needed")))
             .select("members", "least", "at.*", "size", "prefix", "needed", F.monotonically_increasing_id().alias("node")))
    texts = write_and_reload(texts, new_location(spark, "texts"))
    roots = similar_nodes(texts, docs.drop("key"), percent, words)
    grouped = texts.select("members", "least", "node").join(roots, "node", "left").withColumn("group", F.coalesce("root", "node"))
    grouped = write_and_reload(grouped.select("members", "least", "group"), new_location(spark, "grouped"))
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = write_and_reload(grouped.join(least, "group").select("members", "component_id"), new_location(spark, "named"))
    return (signed.select("key", "size", "members").join(named, "members", "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                    F.when(F.col("members").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document among those with nearly the same three-word sequences."""
    return group_similar(read_table(spark, root, "documents"))
