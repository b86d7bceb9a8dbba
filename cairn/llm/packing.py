"""Packing tokenized documents into training sequences of a fixed length.

All pieces of the table are packed together by best-fit decreasing: longest piece
first, each into the open sequence that it fills best. That depends on the lengths
only, of which there are no more than a sequence has tokens. So the number of pieces
of each length is all that has to come together: sequences with equal room are filled
alike, many at a time, and the plan stays small for any number of documents.

Every task numbers its pieces of each length while it tokenizes. With the numbers that
the tasks before it used, this gives each piece its turn among those of its length, and
the plan tells the place of that turn. No text is tokenized twice, and the result needs
as many sequences however the documents are dealt over files and tasks.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from cairn.llm.tokens import load_tokenizer
from cairn.llm.workers import free_worker, kept_in_worker
from cairn.tables import new_location, read_table, write_and_reload

#: Bytes of token ids in one batch handed back to Spark.
BATCH = 1 << 24
#: Stops and commas between an ASCII letter or digit and white space or the end.
STOPS = re.compile(rb"(?<=[a-z0-9])([.,]+)(?![^ \t\r\n])")
#: Bytes of texts whose words are looked up together, and words that come together before old ones are forgotten.
TOGETHER, REMEMBERED = 1 << 22, 1 << 19


class CapacityTree:
    """Runs of open sequences by the number of tokens that each of them still takes.

    A segment tree over the capacities counts the runs below each node."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, run: tuple[int, int]) -> None:
        self.open[room].append(run)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, tuple[int, int]] | None:
        """Remove and return (room, run) of the tightest one that takes ``length`` tokens."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(counts: Iterable[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for the given (length, number of pieces), as rows (length, turn, each, sequence, offset).

    From ``turn`` on, up to the next row of that length, ``each`` pieces at a time go side by
    side into one sequence after the other, beginning with ``sequence`` at ``offset``."""
    tree, sequences, places = CapacityTree(capacity), 0, []
    for length, left in sorted(counts, reverse=True):
        turn = 0
        while left:
            found = tree.take(length)
            if found is None:
                found = (capacity, (sequences, -(-left // (capacity // length))))
                sequences += found[1][1]
            room, (first, n) = found
            each = min(room // length, left)
            filled = min(n, left // each)
            places.append((length, turn, each, first, capacity - room))
            if room > each * length:
                tree.put(room - each * length, (first, filled))
            if n > filled:
                tree.put(room, (first + filled, n - filled))
            turn += filled * each
            left -= filled * each
    return places


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case, and the stops and commas at their ends, which are tokens of their own."""
    return STOPS.sub(rb" \1", text.lower()).split()


class WordIds:
    """Token ids of words as little-endian unsigned 32-bit integers, each word encoded once while it is remembered.

    When ``REMEMBERED`` words have come together, they become the older half; what is not
    used again until the next such change is forgotten."""

    def __init__(self, path: str):
        self.tokenizer, self.known, self.older = load_tokenizer(path), {}, {}
        self.split_letters = self.tokenizer.model.tokenize

    def encode_letters(self, words: Iterable[bytes]) -> None:
        """Encode words of ASCII letters alone, which only the tokenizer's last step can change."""
        for word in words:
            ids = [token.id for token in self.split_letters(word.decode())]
            self.known[word] = pack(f"<{len(ids)}I", *ids)

    def encode_words(self, words: list[bytes]) -> None:
        """Encode all ``words`` in one call and tell their ids apart by where they stand in the text."""
        text = b" ".join(words).decode()
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        lengths = map(len, text.split(" "))
        ends = np.cumsum(np.fromiter(lengths, np.int64, len(words)) + 1)
        starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64, len(encoded))
        cuts = (4 * np.searchsorted(starts, ends)).tolist()
        ids = np.array(encoded.ids, "<u4").tobytes()
        self.known.update(zip(words, map(ids.__getitem__, map(slice, [0, *cuts], cuts))))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        words = [words_of(text) for text in texts]
        if len(self.known) >= REMEMBERED:
            self.known, self.older = {}, self.known
        new = set().union(*words) - self.known.keys()
        remembered = new & self.older.keys()
        self.known.update(zip(remembered, map(self.older.__getitem__, remembered)))
        new -= remembered
        self.encode_letters(filter(bytes.isalpha, new))
        if others := [word for word in new if not word.isalpha()]:
            self.encode_words(others)
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


word_ids = kept_in_worker(WordIds)


def text_ids(path: str, texts: Iterable[bytes | None]) -> Iterator[bytes]:
    """Token ids of UTF-8 texts encoded word by word, some texts at a time."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(text or b"")
        size += len(waiting[-1])
        if size >= TOGETHER:
            yield from word_ids(path).encode(waiting)
            waiting, size = [], 0
    yield from word_ids(path).encode(waiting)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, key: str, text: str) -> DataFrame:
    """``key``, ``piece``, ``start``, ``length`` and ``ids`` of each piece; the ``task`` that made it; and
    ``nth``, the number of pieces of the same length that the task made before."""
    fields = [StructField("key", docs.schema[key].dataType), StructField("piece", IntegerType()), StructField("start", LongType()),
              StructField("length", LongType()), StructField("ids", BinaryType()), StructField("task", IntegerType()),
              StructField("nth", LongType())]
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, rows, size, key_type = TaskContext.get().partitionId(), Counter(), [], 0, None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [key_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[f.name for f in fields])

        for batch in batches:
            key_type = batch.column(0).type
            texts = (t.as_py() for t in batch.column(1).cast(pa.binary()))
            for k, encoded in zip(batch.column(0).to_pylist(), text_ids(tokenizer_path, texts)):
                encoded += end
                for piece, start in enumerate(range(0, len(encoded), 4 * capacity)):
                    ids = encoded[start:start + 4 * capacity]
                    length = len(ids) // 4
                    rows.append((k, piece, start // 4, length, ids, task, made[length]))
                    made[length] += 1
                    size += len(ids) + 64
                    if size >= BATCH:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return docs.select(key, text).mapInArrow(cut, StructType(fields))


def place_of(spark: SparkSession, length: Column, turn: Column, places: list[tuple[int, int, int, int, int]]) -> Column:
    """A struct of ``sequence_id`` and ``offset`` for the piece of a length whose turn it is."""
    table = spark.sparkContext.broadcast(np.array(sorted(places), np.int64).reshape(-1, 5).T)

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, turns: pa.Array) -> pa.Array:
        free_worker()
        of, since, each, first, offset = table.value
        length, turn = lengths.to_numpy(zero_copy_only=False), turns.to_numpy(zero_copy_only=False)
        row = np.searchsorted((of << 40) + since, (length << 40) + turn, side="right") - 1
        ahead = turn - since[row]
        return pa.StructArray.from_arrays([pa.array(first[row] + ahead // each[row]), pa.array(offset[row] + ahead % each[row] * length)],
                                          ["sequence_id", "offset"])

    return place(length, turn)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in place of ``task`` and ``nth``.

    The pieces are stored first, as a repeated task could number them in another order. The
    numbers used by each task are stored, too, so that Spark knows their size and sends
    them to the pieces rather than the pieces to them."""
    spark = pieces.sparkSession
    pieces = write_and_reload(pieces, new_location(spark, "pieces"))
    made = write_and_reload(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), new_location(spark, "lengths"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    used = write_and_reload(made.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("used")), new_location(spark, "used"))
    places = best_fit_decreasing([tuple(r) for r in made.groupBy("length").agg(F.sum("n")).collect()], capacity)
    placed = pieces.join(used, ["length", "task"]).withColumn("place", place_of(spark, F.col("length"), F.col("used") + F.col("nth"), places))
    return placed.select(*(c for c in pieces.columns if c not in ("task", "nth")), "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the token ids of every whole text, each closed by ``end_id``, into sequences.

    Returns one row per piece: ``key``; ``piece``, counted from 0; ``start``, the
    document's tokens before the piece; ``length``; ``ids``, little-endian unsigned
    32-bit integers; ``sequence_id``, counted from 0; and ``offset``, the piece's place in
    its sequence. Only documents longer than ``capacity`` are cut, into pieces of that
    length and a rest. A NULL or empty text is its end token alone; repeated rows and NULL
    keys are packed like others; other columns are left out; an empty table gives no rows.
    The tokenizer must ignore case, drop white space and keep runs of letters together.
    """
    placed = place_pieces(token_pieces(docs, tokenizer_path, capacity, end_id, key, text), capacity)
    return placed.withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document stands in training sequences of 4096 tokens,
    with a checksum of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, root, "documents"), path, 4096, 1, "doc_id", "text")
    summed = pieces.select("key", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "task", "nth")
    return place_pieces(summed, 4096).withColumnRenamed("key", "doc_id")
