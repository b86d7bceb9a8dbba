"""Near-duplicate documents by MinHash.

Each text gives one signature in one pass over its word shingles. Texts that agree in
a band of the signature share a bucket. A bucket of any size yields two stars of
candidate pairs, so the number of pairs grows with the number of texts. Every candidate
pair is confirmed on the full shingle sets, and documents linked directly or through
others form a group. Buckets that still hold several groups get new centres, until
no more groups are linked.

Equal word sequences are reduced to one text first, so thousands of copies cost no
more than one. Texts travel only for the confirmation, at most ``MEMBERS`` of a star
to one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.shingles import bands, shingle_set, similar, words_of
from cairn.tables import new_location, read_table, write_and_reload

#: Smallest similarity of linked documents, in percent.
PERCENT = 85
#: Members of a star that one task compares with its centre.
MEMBERS = 1000


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the words, number of shingles and band keys of each text."""
    for batch in batches:
        digests, sizes, keys = [], [], []
        for text in batch.column(2):
            words = words_of(text.as_py() or "")
            shingles = shingle_set(words)
            sizes.append(len(shingles))
            digests.append(blake2b(b" ".join(words), digest_size=16).digest() if words else None)
            keys.append(bands(shingles).view("int64") if words else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))], names=["id", "row", "words", "n_shingles", "bands"])


def confirm(percent: int):
    """Keeps the members of each star that are similar to its centre, which comes first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, shingles = None, None
        for batch in batches:
            linked = []
            for hub, member, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                own = shingle_set(words_of(text.as_py()))
                if member == hub:
                    centre, shingles = hub, own
                elif centre == hub and similar(shingles, own, percent):
                    linked.append((hub, member))
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in linked], pa.binary()) for i in (0, 1)], names=["a", "b"])

    return compare


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``(words, size, bucket, weight)`` for each text and each of its buckets that holds others, too.

    The weight sums the sizes of the text's buckets. It is largest for a text that many
    others were made from: it agrees with all of them, and they agree less with each other."""
    rows = texts.select("words", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    filled = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    rows = write_and_reload(rows.join(filled, "bucket"), new_location(texts.sparkSession, "buckets"))
    return rows.drop("n").join(rows.groupBy("words").agg(F.sum("n").alias("weight")), "words")


def candidate_stars(buckets: DataFrame, turn: int, percent: int) -> DataFrame:
    """Distinct ``(hub, words)`` pairs of texts of different groups that share a bucket with one of its two centres.

    Centres are the text with the largest weight and a random one in the first turn, and
    two random ones later. Pairs too different in size to be similar are left out."""
    text = F.struct("words", "size", "group")
    random = lambda salt: F.xxhash64("words", "bucket", F.lit(2 * turn + salt))
    hubs = (buckets.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.min_by(text, random(0)).alias("one"),
                                          F.min_by(text, random(1) if turn else F.struct(-F.col("weight"), "words")).alias("other"))
            .where("least < most").select("bucket", F.explode(F.array("one", "other")).alias("hub")))
    alike = 100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size")
    return (buckets.join(hubs, "bucket").where((F.col("group") != F.col("hub.group")) & alike)
            .select(F.col("hub.words").alias("hub"), "words").distinct())


def confirmed_links(stars: DataFrame, texts: DataFrame, keyed: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``stars`` whose full shingle sets are similar, as ``(a, b)``."""
    shares = stars.groupBy("hub").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("shares"))
    members = (stars.join(shares, "hub").select("hub", "words", F.pmod(F.xxhash64("words"), F.col("shares")).cast("int").alias("share"))
               .unionByName(shares.select("hub", F.col("hub").alias("words"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))))
    placed = members.join(texts.select("words", "at"), "words").select("hub", "words", "share", "at.id", "at.row")
    found = placed.alias("m").join(keyed.alias("d"), F.col("m.id").eqNullSafe(F.col("d.id")) & (F.col("m.row") == F.col("d.row")))
    return (found.select("hub", "words", "text", "share").repartition("hub", "share")
            .sortWithinPartitions("hub", "share", F.col("words") != F.col("hub"))
            .select("hub", "words", "text").mapInArrow(confirm(percent), "a binary, b binary"))


def linked_groups(texts: DataFrame, keyed: DataFrame, percent: int) -> DataFrame:
    """``(node, root)`` for every text that is linked to others, directly or through them, but for the roots.

    A turn compares the centres of every bucket with its texts of other groups. Turns go on,
    with new centres, until one links no more groups."""
    spark = texts.sparkSession
    buckets = write_and_reload(shared_buckets(texts), new_location(spark, "shared"))
    roots, turn = spark.createDataFrame([], "node binary, root binary"), 0
    while True:
        grouped = buckets.join(roots.withColumnRenamed("node", "words"), "words", "left").withColumn("group", F.coalesce("root", "words"))
        stars = write_and_reload(candidate_stars(grouped, turn, percent), new_location(spark, "stars"))
        links = write_and_reload(confirmed_links(stars, texts, keyed, percent), new_location(spark, "confirmed"))
        if links.isEmpty():
            return roots
        roots = connected_components(links.unionByName(roots.toDF("a", "b")))
        turn += 1


def group_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: ``id``; ``row``, a hash of its text; ``n_shingles``; ``words``, a
    digest of its word sequence; ``group``, the digest that its group goes by; and
    ``component_id``, the smallest key of the group.

    A text that is NULL or has no words belongs to no group: its ``words`` and ``group``
    are NULL and its ``component_id`` is its own key. Repeated rows fall into one group.
    NULL keys take part and count only where a group has no other. Other columns are left out."""
    spark = docs.sparkSession
    keyed = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))
    kind = keyed.schema["id"].dataType.simpleString()
    signed = write_and_reload(keyed.mapInArrow(sign, f"id {kind}, row long, words binary, n_shingles long, bands array<long>"),
                              new_location(spark, "signatures"))
    texts = write_and_reload(
        signed.where("words IS NOT NULL").groupBy("words").agg(
            F.min("id").alias("least"), F.min(F.struct("id", "row")).alias("at"), F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands")),
        new_location(spark, "texts"))
    roots = linked_groups(texts, keyed, percent)
    grouped = texts.select("words", "least").join(roots.withColumnRenamed("node", "words"), "words", "left")
    grouped = grouped.select("words", "least", F.coalesce("root", "words").alias("group"))
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = write_and_reload(grouped.join(least, "group").select("words", "group", "component_id"), new_location(spark, "groups"))
    return (signed.select("id", "row", "n_shingles", "words").join(named, "words", "left")
            .select("id", "row", "n_shingles", "words", "group",
                    F.when(F.col("words").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` less near-duplicates: of each group the row with the smallest key stays.

    Texts without words are in no group and stay."""
    grouped = group_documents(docs, key, text, percent).where("words IS NOT NULL")
    chosen = grouped.groupBy("group").agg(F.min_by(F.struct("id", "row"), F.struct(F.col("id").isNull(), "id", "row")).alias("at"))
    chosen = chosen.select(F.col("at.id").alias("id"), F.col("at.row").alias("row"))
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col(key).alias("id"), F.xxhash64(text).alias("row"))
    wordless = ~F.coalesce(F.col(f"doc.{text}"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = (packed.where(~wordless).alias("d").join(chosen.alias("c"), F.col("d.id").eqNullSafe(F.col("c.id")) & (F.col("d.row") == F.col("c.row")), "left_semi")
            .dropDuplicates(["id", "row"]))
    return kept.unionByName(packed.where(wordless)).select("doc.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document among those with equal or nearly equal text, and whether it is the one to keep."""
    return (group_documents(read_table(spark, root, "documents"))
            .select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
