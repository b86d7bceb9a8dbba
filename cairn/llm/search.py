"""Ranked search: the texts that fit the words of a query best.

A text is a vector of impacts, one for each term: the more often it holds the term, and
the shorter it is, the larger. Its score for a query is the inner product with the
query's term weights, in whole numbers. Few texts can be among the best, and most need
not be scored at all. Every task orders its vectors by length and cuts them into
buckets. By the Cauchy-Schwarz inequality, a bucket whose longest vector is too short
for a query ends the search for it. Inside a bucket, the query's heaviest terms are
added up first; what the others can add is bounded by the lengths that are left. Only
texts that may still be among the best are scored in full.

Texts are read once. What is stored of them are the counts of terms that queries hold,
and only each task's best go through a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.tables import new_location, read_table, write_and_reload

#: Every byte of a term to itself, with A-Z in lower case, and all others to blanks.
TERM_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Bytes of query texts that are searched for together.
TOGETHER = 1 << 24
#: Term counts of the texts that a task orders at a time, and texts in a bucket.
RUN, BUCKET = 1 << 22, 2048
#: Allowance for rounding in bounds.
SLACK = 1 + 1e-9


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split()


def count_terms(vocabulary: Broadcast):
    """Number of terms of each text that has any, and how often it holds those of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            rows, lengths, terms, times, ends = [], [], [], [], [0]
            for row, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                words = terms_of(text)
                if words:
                    found = Counter(filter(None, map(number, words)))
                    rows.append(row)
                    lengths.append(len(words))
                    terms += found.keys()
                    times += found.values()
                    ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))],
                names=["key", "length", "terms", "times"])

    return count


class Query:
    """Terms of a query with their weights, heaviest first."""

    def __init__(self, terms: Counter, weights: np.ndarray):
        numbers = np.fromiter(terms, np.int64, len(terms))
        times = np.fromiter(terms.values(), np.int64, len(terms))
        heavy = times * np.sqrt(weights[numbers])
        order = np.argsort(-heavy, kind="stable")[:np.count_nonzero(heavy)]
        self.terms, self.values = numbers[order], (times * weights[numbers])[order]
        #: Length of the vector without its first terms: without none, one, and so on.
        self.tails = np.sqrt(np.append(np.cumsum(heavy[order][::-1] ** 2)[::-1], 0))


class Vectors:
    """Impacts of terms in some texts, scaled by the root of the term's weight to measure lengths."""

    def __init__(self, batches: list[pa.RecordBatch], weights: np.ndarray, n_texts: int, n_terms: int):
        table = pa.Table.from_batches(batches)
        terms, times = table["terms"].combine_chunks(), table["times"].combine_chunks()
        sizes = terms.value_lengths().to_numpy()
        self.starts, self.sizes = np.cumsum(sizes) - sizes, sizes
        self.keys = table["key"].to_pylist()
        self.terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy()
        relative = 25 + 75 * table["length"].to_numpy() * n_texts // n_terms
        self.impacts = 10**9 * times // (1000 * times + 8 * np.repeat(relative, sizes))
        self.squares = weights[self.terms] * self.impacts.astype(np.float64) ** 2
        self.lengths = np.sqrt(np.bincount(np.repeat(np.arange(len(sizes)), sizes), self.squares, len(sizes)))

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the impacts of the given texts, and which of these texts each belongs to."""
        sizes = self.sizes[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        return np.arange(len(owner)) + np.repeat(self.starts[rows] - (np.cumsum(sizes) - sizes), sizes), owner


def search_bucket(query: Query, vectors: Vectors, rows: np.ndarray, postings: tuple, least: int, k: int, dense: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts of the bucket ``rows`` that may score ``least`` or more and be among its ``k`` best, with their scores."""
    owner, impacts, squares, begins = postings
    lengths = vectors.lengths[rows]
    first = max(1, int(np.searchsorted(-query.tails * lengths[0] * SLACK, -least, side="right")))
    slices = [slice(begins[t], begins[t + 1]) for t in query.terms[:first]]
    owners = np.concatenate([owner[s] for s in slices])
    scores = np.bincount(owners, np.concatenate([impacts[s] * v for s, v in zip(slices, query.values)]), len(rows))
    covered = np.bincount(owners, np.concatenate([squares[s] for s in slices]), len(rows))
    if len(rows) > k:
        least = max(least, np.partition(scores, -k)[-k])
    most = scores + query.tails[first] * np.sqrt(np.maximum(lengths ** 2 * SLACK - covered, 0))
    found = rows[most * SLACK >= least]
    dense[query.terms] = query.values
    places, owner = vectors.entries(found)
    exact = np.zeros(len(found), np.int64)
    np.add.at(exact, owner, dense[vectors.terms[places]] * vectors.impacts[places])
    dense[query.terms] = 0
    good = exact >= least
    return found[good], exact[good]


def best_texts(asked: Broadcast, n_texts: int, n_terms: int, k: int):
    """The ``k`` best of a task's texts for each query, as (number of the query, key, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_by_query, weights = asked.value
        queries = [Query(terms, weights) for terms in terms_by_query]
        best: list[list[tuple]] = [[] for _ in queries]
        dense, key_type = np.zeros(len(weights), np.int64), None

        def search_run(run: list[pa.RecordBatch]) -> None:
            vectors = Vectors(run, weights, n_texts, n_terms)
            order = np.argsort(-vectors.lengths, kind="stable")[:np.count_nonzero(vectors.lengths)]
            waiting = [i for i, query in enumerate(queries) if len(query.terms)]
            for at in range(0, len(order), BUCKET):
                rows = order[at:at + BUCKET]
                least = [-best[i][-1][0] if len(best[i]) == k else 1 for i in range(len(queries))]
                longest = vectors.lengths[rows[0]] * SLACK
                waiting = [i for i in waiting if queries[i].tails[0] * longest >= least[i]]
                if not waiting:
                    break
                places, owner = vectors.entries(rows)
                by_term = np.argsort(vectors.terms[places], kind="stable")
                places, owner = places[by_term], owner[by_term]
                begins = np.searchsorted(vectors.terms[places], np.arange(len(weights) + 1))
                postings = owner, vectors.impacts[places], vectors.squares[places], begins
                for i in waiting:
                    found, scores = search_bucket(queries[i], vectors, rows, postings, least[i], k, dense)
                    new = [(-score, vectors.keys[row] is not None, vectors.keys[row]) for row, score in zip(found.tolist(), scores.tolist())]
                    best[i] = sorted(best[i] + new)[:k]

        run, size = [], 0
        for batch in batches:
            key_type = batch.column(0).type
            run.append(batch)
            size += len(batch.column(2).flatten())
            if size >= RUN:
                search_run(run)
                run, size = [], 0
        if run:
            search_run(run)
        rows = [(i, key, -negated) for i, found in enumerate(best) for negated, _, key in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), key_type, pa.int64()))],
                                             names=["query", "key", "score"])

    return search


def search_block(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """``query`` (a number), ``key`` and ``score`` of the best of ``docs`` (``key``, ``text``) for some queries (id, text)."""
    spark = docs.sparkSession
    held = [Counter(terms_of(text and text.encode())) for _, text in queries]
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*held)), 1)}
    counted = docs.mapInArrow(count_terms(spark.sparkContext.broadcast(vocabulary)),
                              f"key {docs.schema['key'].dataType.simpleString()}, length long, terms array<int>, times array<long>")
    counted = write_and_reload(counted, new_location(spark, "terms"))
    n_texts, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary) + 1, np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = floor(1000 * log((2 * n_texts + 2) / (2 * n + 1)))
    numbered = [Counter({vocabulary[term]: n for term, n in terms.items()}) for terms in held]
    found = counted.mapInArrow(best_texts(spark.sparkContext.broadcast((numbered, weights)), n_texts, n_terms, k),
                               f"query int, key {docs.schema['key'].dataType.simpleString()}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_matches(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", query: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` texts of ``docs`` with the highest scores above 0 for each row of ``queries``.

    Returns ``query``, ``rank`` from 1, ``key`` and ``score``. Equal scores go by key, a NULL one
    first. Texts that are NULL or hold no term are not found and do not count; repeated rows
    of ``docs`` are texts of their own. Of rows that repeat a query's key, the smallest text
    counts. A query without terms, and any query if ``docs`` is empty, has no rows; other
    columns are left out. Queries are taken in blocks of bounded size, each against all texts."""
    spark = docs.sparkSession
    asked = queries.groupBy(F.col(query).alias("id")).agg(F.min(text).alias("text"))
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TOGETHER + 1
    keyed, result = docs.select(F.col(key).alias("key"), F.col(text).alias("text")), None
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        ids = spark.createDataFrame([(n, row[0]) for n, row in enumerate(some)], f"query int, id {asked.schema['id'].dataType.simpleString()}")
        found = search_block(keyed, some, k).join(F.broadcast(ids), "query").select(F.col("id").alias(query), "rank", F.col("key").alias(key), "score")
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, to look for items that leaked into the corpus."""
    return best_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
