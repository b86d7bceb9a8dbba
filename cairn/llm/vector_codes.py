"""Compressing vectors to short codes.

A vector is cut into parts, and each part is replaced by the number of the nearest entry
in a small codebook of its own. Codebooks start from the vectors with the smallest keys
and are fitted in whole numbers, so the result does not depend on how rows are dealt.

Distances are computed on a trie of the distinct parts in lexicographic order. Parts
that begin with the same components share the distances summed up to there, and a part
that many vectors have is looked at once, with its count. The sorted parts are stored, so
that every turn of fitting reads them in order; only sums per entry leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.tables import new_location, read_table, write_and_reload

#: Parts of a vector, entries of a codebook and turns of fitting.
PARTS, ENTRIES, TURNS = 8, 16, 6
#: Steps per unit to which components are rounded down.
STEPS = 4096
#: Largest whole number a component becomes, so that sums of squares fit into 64 bits.
MOST = 1 << 26


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each row of ``parts``, which are sorted and distinct.

    Goes through the trie depth first. The children of a node are told apart by the next
    component; those that hold a single part are finished together."""
    entry, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    waiting = [(0, len(parts), 0, np.zeros(len(codebook), np.int64))] if len(parts) else []
    while waiting:
        low, high, depth, so_far = waiting.pop()
        values = parts[low:high, depth]
        starts = np.flatnonzero(np.diff(values, prepend=values[0] - 1))
        ends = np.append(starts[1:], high - low)
        summed = so_far + (values[starts, None] - codebook[:, depth]) ** 2
        single = ends - starts == 1
        rows, near = starts[single] + low, summed[single]
        for d in range(depth + 1, parts.shape[1]):
            near += (parts[rows, d, None] - codebook[:, d]) ** 2
        entry[rows] = near.argmin(axis=1)
        distance[rows] = near.min(axis=1)
        waiting += [(low + starts[i], low + ends[i], depth + 1, summed[i]) for i in np.flatnonzero(~single)]
    return entry, distance


def entry_sums(codebooks: np.ndarray):
    """Number and componentwise sum of the parts next to each entry, in one row for each component."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            part, n = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            values = batch.column(1).flatten().to_numpy().reshape(len(part), -1)
            for p in np.unique(part):
                own = part == p
                entry, _ = nearest_entries(values[own], codebooks[p])
                np.add.at(counts[p], entry, n[own])
                np.add.at(totals[p], entry, n[own, None] * values[own])
        part, entry, place = (axis.ravel() for axis in np.indices(totals.shape))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, entry, place, counts[part, entry], totals.ravel())],
                                         names=["part", "entry", "place", "n", "total"])

    return add_up


def fit_codebooks(distinct: DataFrame, codebooks: np.ndarray, turns: int) -> np.ndarray:
    """Codebooks after ``turns`` turns: each entry becomes the mean of its parts, rounded down; unused ones stay."""
    for _ in range(turns):
        sums = distinct.mapInArrow(entry_sums(codebooks), "part long, entry long, place long, n long, total long")
        codebooks = codebooks.copy()
        for part, entry, place, n, total in sums.groupBy("part", "entry", "place").agg(F.sum("n"), F.sum("total")).collect():
            if n:
                codebooks[part, entry, place] = total // n
    return codebooks


def encode(codebooks: np.ndarray):
    """Code and summed squared distance of each vector."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, *codebooks.shape[::2])
            codes, errors = np.empty((batch.num_rows, len(codebooks)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for p, codebook in enumerate(codebooks):
                distinct, place = np.unique(vectors[:, p], axis=0, return_inverse=True)
                entry, distance = nearest_entries(distinct, codebook)
                codes[:, p] = entry[place.ravel()]
                errors += distance[place.ravel()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                                             names=["key", "label", "code", "error"])

    return code


def whole_numbers(vector: Column) -> Column:
    """Components in steps, rounded down; NULL for a vector that is NULL or holds a component that is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    step = lambda x: F.floor(F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), STEPS * x.cast("double"))))
    return F.when(finite, F.transform(vector, step))


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, turns: int = TURNS) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors, as ``key``, ``label``, ``code`` and ``error``, and the codebooks by part, entry and component.

    A code has two hexadecimal digits for each part. Left out are vectors that are NULL or
    hold a component that is NULL or not finite, those of another length than the one with
    the smallest key, and those that cannot be cut into equal parts. Components beyond
    ``MOST`` steps count as that. Repeated rows are encoded each; rows that repeat a key give one
    entry to start from, the smallest. NULL keys give none. Equal distances go to the first
    entry. An empty table gives no rows."""
    spark = vectors.sparkSession
    kept = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), whole_numbers(F.col(vector)).alias("vector"))
    kept = write_and_reload(kept.where((F.size("vector") > 0) & (F.size("vector") % parts == 0)), new_location(spark, "vectors"))
    size = kept.agg(F.min_by(F.size("vector"), "key")).first()[0] or parts
    kept, width = kept.where(F.size("vector") == size), size // parts
    first = kept.where("key IS NOT NULL").groupBy("key").agg(F.min("vector").alias("vector")).orderBy("key").limit(entries).collect()
    codebooks = np.array([r["vector"] for r in first] or [[0] * size], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("vector", p * width + 1, F.lit(width)))
    distinct = (kept.select(F.posexplode(cut).alias("part", "values")).groupBy("part", "values").agg(F.count("*").alias("n"))
                .repartitionByRange("part", "values").sortWithinPartitions("part", "values"))
    codebooks = fit_codebooks(write_and_reload(distinct, new_location(spark, "parts")), codebooks, turns)
    kinds = {name: kept.schema[name].dataType.simpleString() for name in ("key", "label")}
    coded = kept.mapInArrow(encode(codebooks), f"key {kinds['key']}, label {kinds['label']}, code string, error long")
    return coded, codebooks


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, the error of its label's embeddings, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, root, "embeddings"))
    coded = write_and_reload(coded, new_location(spark, "codes"))
    by_label = write_and_reload(coded.groupBy("label").agg(F.sum("error").alias("label_error")), new_location(spark, "label-errors"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
            .select(F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
