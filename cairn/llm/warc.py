"""Web archives: writing pages as sharded WARC files and reading them back.

Records are put in order of page key. Each becomes a gzip member of its own with
regenerated headers and digests; a payload seen before becomes a revisit record
without its bytes. The order is cut into ranges at keys that depend on the pages only,
and within a range a new file starts before one would pass ``ROLL`` compressed bytes, so
the same pages give the same files however Spark splits the work. Payloads are shuffled
once. Spark writes the files under a temporary name; they are then
renamed, and a manifest that lists them is put in place last. Readers take only files
of a manifest, so an interrupted write is never seen as an archive.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.tables import new_location, read_table, write_and_reload

#: Largest file in compressed bytes (one larger record has a file to itself), payload bytes
#: of a range, and keys sampled for each range to find where it ends.
ROLL, RANGE, SAMPLE = 1 << 25, 1 << 26, 50
#: Smaller payloads are not worth a revisit.
LEAST_REVISIT = 100
#: Records carry this date, because pages have none.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "manifest.json"
#: A gzip member of no bytes.
EMPTY_MEMBER = bytes.fromhex("1f8b0800000000000003030000000000") + bytes(4)


def record_id(key) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{key}').urn}>"


def gzip_member(data: bytes) -> bytes:
    """One gzip member that ends in a zero byte."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(data) + packer.flush()
    return member if member[-1] == 0 else member + EMPTY_MEMBER


def build_record(key, url: str | None, payload: bytes, first) -> bytes:
    """A response record, or a revisit if ``first`` names the page that has the payload already."""
    digest = f"sha256:{sha256(payload).hexdigest()}"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", record_id(key)), ("WARC-Date", DATE)]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe="".join(map(chr, range(33, 127))))))
    if key is not None:
        headers.append(("Page-ID", str(key)))
    if first is None:
        block += payload
    else:
        headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(first)), ("Refers-To-Page-ID", str(first))]
    headers += [("WARC-Payload-Digest", digest), ("WARC-Block-Digest", f"sha256:{sha256(block).hexdigest()}"),
                ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{n}: {v}\r\n" for n, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def pack_records(roll: int):
    """Compressed records of sorted (range, key, url, payload, first), each with its file and place there."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, size = None, 0, 0
        for batch in batches:
            files, places, members = [], [], []
            for part, key, url, payload, first in zip(*batch.columns):
                member = gzip_member(build_record(key.as_py(), url.as_py(), (payload.as_py() or "").encode(), first.as_py()))
                if part.as_py() != current:
                    current, number, size = part.as_py(), 0, 0
                elif size and size + len(member) > roll:
                    number, size = number + 1, 0
                files.append(f"{current:07d}-{number:04d}")
                places.append(size)
                members.append(member[:-1])
                size += len(member)
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(places, pa.int64()), pa.array(members, pa.binary())],
                                             names=["file", "at", "member"])

    return pack


def range_bounds(pages: DataFrame, size: int) -> list:
    """Keys at which the order is cut into ranges of about ``size`` payload bytes.

    They come from keys sampled by hash, ``SAMPLE`` for each range, so they are the same in every run."""
    total = pages.agg(F.sum(F.octet_length("payload")).alias("bytes"), F.count("key").alias("rows")).first()
    ranges = -(-(total["bytes"] or 0) // size)
    if ranges < 2:
        return []
    every = max(1, total["rows"] // (SAMPLE * ranges))
    keys = sorted(r[0] for r in pages.where(F.col("key").isNotNull() & (F.pmod(F.xxhash64("key"), F.lit(every)) == 0)).select("key").collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)} if keys else ())


def range_of(key: Column, bounds: list) -> Column:
    """Number of the range that holds a key; NULL keys are in the first."""

    @F.arrow_udf("int")
    def find(keys: pa.Array) -> pa.Array:
        return pa.array([0 if k is None else bisect_right(bounds, k) for k in keys.to_pylist()], pa.int32())

    return find(key) if bounds else F.lit(0)


def first_of_equal(pages: DataFrame) -> DataFrame:
    """(key, digest, first) of each page whose payload a page with a smaller key has already."""
    sized = (pages.select("key", F.coalesce("payload", F.lit("")).cast("binary").alias("payload"))
             .where(F.octet_length("payload") >= LEAST_REVISIT).select("key", F.sha2("payload", 256).alias("digest")))
    shared = sized.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return sized.join(shared, "digest").where("key > first").select("key", "digest", "first").distinct()


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   roll: int = ROLL, size: int = RANGE) -> None:
    """Write a record for each row of ``pages`` to new ``.warc.gz`` files in the folder ``path``.

    A NULL payload is empty. Of payloads of at least ``LEAST_REVISIT`` bytes that are equal,
    the page with the smallest key has the response and the others revisit it; rows with a
    NULL key and rows that repeat the smallest key are responses. Other columns are left
    out. An empty table gives a manifest without files."""
    spark = pages.sparkSession
    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(payload).alias("payload"))
    known = write_and_reload(first_of_equal(named), new_location(spark, "revisits"))
    order = ["range", "key", "url", "digest"]
    placed = (named.withColumn("digest", F.sha2(F.coalesce("payload", F.lit("")).cast("binary"), 256))
              .join(known, ["key", "digest"], "left").withColumn("range", range_of(F.col("key"), range_bounds(named, size)))
              .repartition("range").sortWithinPartitions(*order).select("range", "key", "url", "payload", "first"))
    temporary = f"{path.rstrip('/')}/_temporary-{uuid.uuid4().hex[:12]}"
    # Members end in a zero byte, which is left out and added back by the text writer as the end of its line.
    (placed.mapInArrow(pack_records(roll), "file string, at long, member binary").sortWithinPartitions("file", "at")
     .select(F.col("member").cast("string").alias("value"), "file").write.partitionBy("file").option("lineSep", "\0").text(temporary))
    commit(spark, temporary, path.rstrip("/"))


def commit(spark: SparkSession, temporary: str, path: str) -> None:
    """Rename finished files, then put the manifest in place; both steps only move what this run wrote."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    at = lambda name: hadoop.Path(name)
    system = at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    for folder in system.listStatus(at(temporary)):
        number = folder.getPath().getName().partition("file=")[2]
        if number:
            # A range is in one task, so each file has one part.
            part, = (f for f in system.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-"))
            name = f"pages-{number}.warc.gz"
            if not system.rename(part.getPath(), at(f"{path}/{name}")):
                raise OSError(f"{path}/{name} cannot be put in place")
            files.append({"name": name, "bytes": part.getLen()})
    out = system.create(at(f"{temporary}/{MANIFEST}"), True)
    out.write(json.dumps({"files": sorted(files, key=lambda f: f["name"])}, indent=1).encode())
    out.close()
    if not system.rename(at(f"{temporary}/{MANIFEST}"), at(f"{path}/{MANIFEST}")):
        raise OSError(f"{path} already holds an archive")
    system.delete(at(temporary), True)


def archive_records(data: bytes) -> Iterator[bytes]:
    """Content of each gzip member that is not empty."""
    view, at = memoryview(data), 0
    while at < len(view):
        member, parts = zlib.decompressobj(31), []
        while not member.eof and at < len(view):
            piece = view[at:at + 65536]
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        if record := b"".join(parts):
            yield record


def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the records of whole archive files."""
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for file in batch.column(0):
            rows, size = [], 0
            for record in archive_records(file.as_py()):
                head, _, rest = record.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                block = rest[:int(fields["Content-Length"])]
                if f"sha256:{sha256(block).hexdigest()}" != fields["WARC-Block-Digest"]:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                http, _, payload = block.partition(b"\r\n\r\n")
                whole = fields["WARC-Type"] == "response"
                length = len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", http)[1])
                digest = sha256(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].partition(":")[2]
                rows.append((fields.get("Page-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], fields.get("Refers-To-Page-ID"),
                             length, digest, payload if whole else None))
                size += len(payload)
                if size >= 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the files in the manifest of ``path``; block digests are checked.

    Length and digest are those of the full payload, also for a revisit, whose ``payload`` is NULL."""
    schema = ("page_id string, url string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")
    manifest = json.loads(spark.read.text(f"{path}/{MANIFEST}", wholetext=True).first()[0])
    files = [f"{path}/{f['name']}" for f in manifest["files"]]
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.format("binaryFile").load(files).select("content").mapInArrow(parse_records, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives and report what the archives hold."""
    path = new_location(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path).select(F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
                                             F.col("refers_to").cast("long"))
