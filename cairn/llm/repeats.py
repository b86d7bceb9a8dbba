"""Removing long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere else.
Strings are compared by rank, as when a suffix array is built by prefix doubling:
Spark compares pairs of ranks, unique ones drop out, and the rest are ranked again with longer strings until the full length is reached.

Ranking each byte position would take many times the corpus in rows. Positions are
therefore ranked in stretches. In every string of ``LENGTH`` bytes the run of ``GRAM``
bytes with the smallest hash is its anchor; equal strings have it at the same place.
Neighbouring starts with the same anchor form a stretch, cut at fixed distances from
the anchor. A stretch has a pair of ranks: of the inner string, which all its strings
share, and of the outer one, which spans them all. If no other stretch has the inner
string, none of its strings is repeated. If another one has the outer string too, all
are. Otherwise, at the ends of repeated passages only, the stretch is cut into shorter
ones with longer inner strings, down to single positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.shingles import mix
from cairn.tables import new_location, read_table, write_and_reload

#: Bytes of a repeated string, unless another ``length`` is given, and of an anchor.
LENGTH, GRAM = 400, 32
#: Starts per stretch in each pass; each divides the one before it.
STRETCHES = (192, 16, 1)
#: Bytes of a text searched for anchors at a time.
BLOCK = 1 << 22
#: Stretches handed back to Spark at a time.
BATCH = 1 << 16

POSITION = np.uint64((1 << 24) - 1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position, built from hashes of half the length."""
    values, width = mix(data.astype(np.uint64) + np.uint64(1)), 1
    while width < GRAM:
        values = mix(values[:-width] * np.uint64(0x9E3779B97F4A7C15) + values[width:])
        width *= 2
    return values


def anchored_starts(data: np.ndarray, length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """(anchor, first start, last start) for each run of starts that share an anchor; the leftmost of equals is the anchor.

    The last run of a block is held back, as the next block may go on with it."""
    reach, held = length - GRAM + 1, None
    for begin in range(0, len(data) - length + 1, BLOCK):
        hashes = gram_hashes(data[begin:begin + BLOCK + length - 1])
        least, width = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(hashes) - reach + 1], least[reach - width:])
        anchors = (least & POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        runs = list(zip((anchors[first] + begin).tolist(), (first + begin).tolist(), (last + begin).tolist()))
        if held and held[0] == runs[0][0]:
            runs[0] = (held[0], held[1], runs[0][2])
        elif held:
            yield held
        held = runs.pop()
        yield from runs
    if held:
        yield held


def rank_stretches(size: int, length: int = LENGTH) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts runs of starts into stretches of ``size`` and ranks their inner and outer strings by hash.

    Reads (text_id, text_hash, text, runs); without runs, the whole text."""
    names = ["text_id", "text_hash", "anchor", "first", "last", "inner", "outer"]
    hashed = xxhash.xxh3_64_intdigest

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        ranks = [pa.array(np.array(columns[5], np.uint64).view(np.int64)),
                 pa.array(np.array([r or 0 for r in columns[6]], np.uint64).view(np.int64), mask=np.array([r is None for r in columns[6]]))]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)] + ranks, names=names)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            runs = batch.column(3) if batch.num_columns > 3 else [None] * batch.num_rows
            for text_id, text_hash, text, given in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), runs):
                data = (text.as_py() or "").encode()
                stretches = anchored_starts(np.frombuffer(data, np.uint8), length) if given is None else (r.values() for r in given.as_py() or ())
                for anchor, first, last in stretches:
                    for near in range((anchor - last) // size * size, anchor - first + 1, size):
                        far = min(near + size - 1, length - GRAM)
                        inner = hashed(data[anchor - near:anchor - far + length], near)
                        inside = far <= anchor and anchor - near + length <= len(data)
                        outer = hashed(data[anchor - far:anchor - near + length], near) if inside else None
                        rows.append((text_id, text_hash, anchor, max(first, anchor - far), min(last, anchor - near), inner, outer))
                    if len(rows) >= BATCH:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    return rank


RANKED = "text_id long, text_hash long, anchor int, first int, last int, inner long, outer long"


def repeated_stretches(ranked: DataFrame) -> DataFrame:
    """Stretches whose inner string occurs again.

    ``whole`` tells whether the outer string does, too. ``open`` marks stretches to rank again:
    those that are not whole, and one of each repeated outer string for the others to match.
    Ranks are counted before they are shuffled, and the joins that follow can be split, so
    a passage found in a third of all texts does not gather in one task."""
    spark = ranked.sparkSession
    ranked = write_and_reload(ranked, new_location(spark, "ranked"))
    inner = (ranked.groupBy("inner").agg(F.count("*").alias("n"), F.count("outer").alias("n_outer"), F.min("outer").alias("least"), F.max("outer").alias("most"))
             .where("n > 1").select("inner", (~F.coalesce((F.col("n") == F.col("n_outer")) & (F.col("least") == F.col("most")), F.lit(False))).alias("mixed")))
    matched = write_and_reload(ranked.join(inner, "inner"), new_location(spark, "matched"))
    place = ["text_id", "text_hash", "anchor", "first", "last"]
    at = F.struct("text_id", "text_hash", "anchor")
    mixed = matched.where("mixed").withColumn("at", at).alias("m")
    outer = mixed.groupBy("inner", "outer").agg(F.count("*").alias("n"), F.min("at").alias("one")).alias("o")
    whole = F.col("m.outer").isNotNull() & (F.col("n") > 1)
    told = (mixed.join(outer, (F.col("m.inner") == F.col("o.inner")) & F.col("m.outer").eqNullSafe(F.col("o.outer")))
            .select(*place, whole.alias("whole"), (~whole | (F.col("at") == F.col("one"))).alias("open")))
    return matched.where("NOT mixed").select(*place, F.lit(True).alias("whole"), F.lit(False).alias("open")).unionByName(told)


def with_identity(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with hashes of key and text, never NULL, that tell its rows apart; only equal rows share both."""
    return docs.withColumns({"text_id": F.xxhash64(key), "text_hash": F.xxhash64(text)})


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """Where strings of ``length`` bytes start that occur more than once in the whole texts.

    Returns ``starts``, with one row for each text that has any: its identity and an array of
    runs (first, last); and ``texts``, the stored texts that may have any. Matches never cross
    texts. NULL and short texts have none; repeated rows are repeats of each other."""
    spark = docs.sparkSession
    identified = with_identity(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "text").select("text_id", "text_hash", "text")
    ranked = identified.where(F.octet_length("text") >= length).mapInArrow(rank_stretches(STRETCHES[0], length), RANKED)
    found = [write_and_reload(repeated_stretches(ranked), new_location(spark, "repeats"))]
    texts = write_and_reload(identified.join(found[0].select("text_id", "text_hash").distinct(), ["text_id", "text_hash"]),
                             new_location(spark, "texts"))
    for size in STRETCHES[1:]:
        open_runs = (found[-1].where("open").groupBy("text_id", "text_hash")
                     .agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs")))
        ranked = texts.join(open_runs, ["text_id", "text_hash"]).mapInArrow(rank_stretches(size, length), RANKED)
        found.append(write_and_reload(repeated_stretches(ranked), new_location(spark, "repeats")))
    repeated = found[0].where("whole")
    for more in found[1:]:
        repeated = repeated.unionByName(more.where("whole"))
    # Repeated rows have the same identity and give the same runs.
    starts = repeated.groupBy("text_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("starts"))
    return starts, texts


def covered_spans(starts: list[dict] | None, length: int = LENGTH) -> list[tuple[int, int]]:
    """Maximal runs (begin, end) of bytes covered by the strings that start in the given runs."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in starts or ()):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
        else:
            spans.append((first, last + length))
    return spans


def uncovered(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside the given runs."""
    ends = [0, *(end for _, end in spans)]
    begins = [*(begin for begin, _ in spans), len(data)]
    return b"".join(data[a:b] for a, b in zip(ends, begins))


def cut_spans(text: Column, starts: Column) -> Column:
    """A struct of the ``kept`` bytes of a text, ``n_removed`` bytes and ``n_spans`` removed runs."""

    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, removed, counts = [], [], []
        for value, given in zip(texts, runs):
            data, spans = (value.as_py() or "").encode(), covered_spans(given.as_py())
            kept.append(uncovered(data, spans))
            removed.append(len(data) - len(kept[-1]))
            counts.append(len(spans))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())],
                                          ["kept", "n_removed", "n_spans"])

    return cut(text, starts)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with all repeated passages of ``length`` bytes or more cut out of ``text`` and ``n_chars``, if present, counted anew.

    All rows stay, also those left with an empty text. A character goes if any of its bytes does."""
    names = docs.columns
    starts, _ = find_repeats(docs, key, text, length)
    packed = docs.select(F.struct(*names).alias("doc"), F.xxhash64(key).alias("text_id"), F.xxhash64(text).alias("text_hash"))
    joined = packed.join(starts, ["text_id", "text_hash"], "left")
    cut = joined.select("doc", cut_text(F.col("doc")[text], F.col("starts"), length).alias("kept"))
    columns = {text: F.col("kept"), "n_chars": F.coalesce(F.length("kept"), F.lit(0)).cast("long")}
    return cut.select(*(columns.get(n, F.col("doc")[n]).alias(n) for n in names))


def cut_text(text: Column, starts: Column, length: int = LENGTH) -> Column:
    """A text less its repeated bytes and less characters that were cut through; unchanged without any."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([uncovered(t.as_py().encode(), covered_spans(r.as_py(), length)).decode("utf-8", "ignore") if r.is_valid else t.as_py()
                         for t, r in zip(texts, runs)], pa.string())

    return cut(text, starts)


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Bytes that repeated passages take from every document, and a digest of what is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    starts, texts = find_repeats(docs)
    cut = (texts.join(starts, ["text_id", "text_hash"]).select("text_id", "text_hash", cut_spans(F.col("text"), F.col("starts")).alias("cut"))
           .select("text_id", "text_hash", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
           .dropDuplicates(["text_id", "text_hash"]))
    whole = with_identity(docs, "doc_id", "text").select(
        "doc_id", "text_id", "text_hash", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return whole.join(cut, ["text_id", "text_hash"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"))
