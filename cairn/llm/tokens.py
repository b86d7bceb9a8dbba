"""Token counts of texts of any length.

``count_tokens`` gives the number of tokens a tokenizer file yields for a text. A
text longer than a chunk is encoded as overlapping chunks with offsets. Two
neighbouring chunks are spliced at a position of their overlap where both encodings
start a token and where the tokenizer cannot join the characters on either side:
before white space that follows a character that is no white space. If the overlap
holds no such position (one long run without blanks), it is doubled, until the
chunks merge into one. Memory therefore follows the chunk, not the text, and the
count equals that of encoding the whole text at once.

Shorter texts are one chunk. They are encoded segment by segment between the same
cut positions, with a bounded memo of segments, because most words repeat.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.workers import kept_in_worker
from cairn.tables import read_table

#: Characters per chunk and shared by neighbouring chunks at first.
CHUNK, OVERLAP = 1 << 15, 1 << 9
#: Segments remembered in each Python worker, at most.
MEMO = 1 << 20

SEGMENT = re.compile(r"\s*\S+|\s+")
#: White space for Python, but ordinary characters for tokenizers.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])")


class SegmentMemo(dict):
    """Values of text segments, computed once and forgotten all together when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, segment):
        if len(self) >= MEMO:
            self.clear()
        value = self.compute(segment)
        if len(segment) <= 64:
            self[segment] = value
        return value


@lru_cache(maxsize=1)
def load_tokenizer(path: str):
    """The tokenizer stored in a ``.json`` file, one per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@kept_in_worker
def segment_counts(path: str) -> SegmentMemo:
    tokenizer = load_tokenizer(path)
    return SegmentMemo(lambda segment: len(tokenizer.encode(segment, add_special_tokens=False).ids))


def token_starts(tokenizer, text: str) -> list[int]:
    """Start position of every token of ``text``, in order."""
    return [start for start, _ in tokenizer.encode(text, add_special_tokens=False).offsets]


def splice(text: str, begin: int, left: list[int], right: list[int]) -> int | None:
    """The last position, at or after ``begin``, at which both encodings start a token
    and no token can span; ``None`` if there is none. Positions count from the text's start."""
    end = left[-1] if left else begin
    shared = set(left) & set(right)
    cuts = [m.start() for m in CUT.finditer(text, begin + 1, end + 1)]
    return next((cut for cut in reversed(cuts) if cut in shared), None)


def count_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text that is longer than a chunk, from overlapping chunks."""
    total, at, end = 0, 0, min(chunk, len(text))
    starts = token_starts(tokenizer, text[:end])
    while end < len(text):
        width = overlap
        while True:
            begin = max(at, end - width)
            until = min(begin + max(chunk, 2 * width), len(text))
            following = [begin + s for s in token_starts(tokenizer, text[begin:until])]
            cut = splice(text, begin, starts, following)
            if cut is not None:
                total += sum(s < cut for s in starts)
                at, starts = cut, [s for s in following if s >= cut]
                break
            if begin == at:
                starts = following
                break
            width *= 2
        end = until
    return total + len(starts)


def count_text(path: str, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text by the tokenizer file at ``path``."""
    if len(text) > chunk:
        return count_long(load_tokenizer(path), text, chunk, overlap)
    if SEPARATORS.search(text):
        return len(load_tokenizer(path).encode(text, add_special_tokens=False).ids)
    return sum(map(segment_counts(path).__getitem__, SEGMENT.findall(text)))


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Tokens of each whole text (NULL counts as empty) by a byte-level BPE ``.json`` file.

    Special tokens written out in a text count as the library counts them by default;
    none are added, and nothing is truncated or padded."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([count_text(tokenizer_path, t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (read_table(spark, root, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    count_tokens(F.col("text"), path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
