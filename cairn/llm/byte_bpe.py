"""Byte-level BPE encoding and decoding by a file of merge ranks.

A text is split by the tokenizer's pattern, and each match is merged on its own. The
merge keeps the match as a linked list of byte positions and queues each pair of
neighbours under the rank of the token that it would form. Buckets per rank hold the
positions; a two-level bitmap over the ranks finds the lowest non-empty bucket by
find-first-set. An entry whose pair has changed meanwhile is stale and is skipped.
Each merge thus costs a few steps whatever the length, so a match of millions of
bytes without a blank takes time in proportion to its length, not to its square.
"""

from __future__ import annotations

import base64
import os
import struct
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tokens import SegmentMemo
from cairn.llm.workers import kept_in_worker
from cairn.tables import read_table

#: The pattern that splits a text before merging. White space is spelled out because
#: libraries differ on the control characters U+001C to U+001F.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class RankQueue:
    """Positions queued under ranks; lowest rank first, then leftmost position.

    ``low`` marks non-empty buckets, 256 ranks a word; ``top`` marks non-zero words."""

    __slots__ = ("buckets", "low", "top")

    def __init__(self, ranks: list[int | None]):
        """Queue each position of ``ranks`` that holds one."""
        buckets, low, top = {}, {}, 0
        for position, rank in enumerate(ranks):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(position)
                else:
                    buckets[rank] = [position]
                    word = rank >> 8
                    low[word] = low.get(word, 0) | 1 << (rank & 255)
                    top |= 1 << word
        self.buckets, self.low, self.top = buckets, low, top

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        word = rank >> 8
        self.low[word] = self.low.get(word, 0) | 1 << (rank & 255)
        self.top |= 1 << word

    def pop(self) -> tuple[int, int]:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.low[word]
        bit = bits & -bits
        rank = (word << 8) + bit.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        self.low[word] = bits = bits ^ bit
        if not bits:
            self.top ^= 1 << word
        return rank, bucket.pop()


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    after = list(range(1, n + 2))  # where the token that starts here ends
    before = list(range(-1, n))  # where the token before it starts
    pair = [rank_of(piece[i:i + 2]) for i in range(n - 1)] + [None, None]  # rank of this token with the next
    queue = RankQueue(pair)
    while queue.top:
        rank, i = queue.pop()
        if pair[i] != rank:
            continue
        middle = after[i]
        after[i] = end = after[middle]
        before[end] = i
        pair[middle] = None
        pair[i] = joined = rank_of(piece[i:after[end]]) if end < n else None
        if joined is not None:
            queue.push(joined, i)
        left = before[i]
        if left >= 0:
            pair[left] = joined = rank_of(piece[left:end])
            if joined is not None:
                queue.push(joined, left)
    ids, i = [], 0
    while i < n:
        ids.append(rank_of(piece[i:after[i]]))
        i = after[i]
    return ids


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


class Codec:
    """Encodes texts to ids and ids to bytes by one rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.matches = regex.compile(SPLIT_PATTERN).findall
        self.memo = SegmentMemo(lambda piece: pack_ids(merge_bytes(piece.encode(), self.ranks)))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        return b"".join(map(self.memo.__getitem__, self.matches(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@kept_in_worker
def load_codec(path: str) -> Codec:
    return Codec(path)


def encode_bpe(text: Column, ranks_path: str) -> Column:
    """Token ids of each whole text as an array of integers; NULL and empty texts have none.

    Special tokens are not looked for: their strings are ordinary text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = load_codec(ranks_path)
        ids = [codec.encode(t.as_py() or "") for t in texts]
        offsets = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(i) // 4 for i in ids], out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(text)


def decode_bpe(ids: Column, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for; NULL gives no bytes.

    Bytes, because a cut through the ids may split a character."""

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        codec = load_codec(ranks_path)
        flat, ends = arrays.values.to_numpy(zero_copy_only=False), arrays.offsets.to_numpy()
        return pa.array([codec.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return decode(ids)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the bytes they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = read_table(spark, root, "documents").select("doc_id", encode_bpe(F.col("text"), path).alias("ids"))
    # Decoding an expression of the column, not the column itself, reads the ids instead of encoding twice.
    decoded = decode_bpe(F.slice("ids", F.lit(1), F.size("ids")), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded, 256).alias("decoded_sha256"))
