"""Web archives: write pages as WARC records and read archives back.

Each record is a gzip member of its own, so an archive can be read from any
record on. The reader goes through an archive once, unpacks it piece by piece,
frames each record by its Content-Length and checks its digest, so it never
holds more than a record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feeledger.llm.texts import quoted, slices
from feeledger.session import scratch_path
from feeledger.sources.tables import read_table

# An archive is closed when it passes this size; 1 GB is customary.
ARCHIVE_BYTES = 1_000_000_000
READ_BYTES = 1 << 20
DATE = "2024-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, url string, record_type string, refers_to string, payload_bytes long, "
           "payload_digest string, payload binary")


class DamagedArchive(ValueError):
    """An archive that breaks the format or whose content does not match its digest."""


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record, packed as a gzip member. A revisit has the payload's size and digest only."""
    digest, body = digest_of(payload), b"" if refers_to is not None else payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{record_id}>", f"WARC-Date: {DATE}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += [f"WARC-Block-Digest: sha1:{digest_of(body)}", f"WARC-Payload-Digest: sha1:{digest}",
              f"WARC-Payload-Length: {len(payload)}", f"Content-Length: {len(body)}", "", ""]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n") + pack.flush()


def members(stream) -> Iterator[bytes]:
    """Unpacked gzip members of a stream, one after the other."""
    packed, unpack, out = b"", zlib.decompressobj(31), []
    while packed or (packed := stream.read(READ_BYTES)):
        out.append(unpack.decompress(packed))
        packed = unpack.unused_data
        if unpack.eof:
            yield b"".join(out)
            unpack, out = zlib.decompressobj(31), []
    if out:
        raise DamagedArchive("the archive ends inside a record")


def parse(member: bytes) -> dict:
    """One record as a dict of ``RECORDS``; raises on a wrong frame or digest."""
    head, gap, rest = member.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    if not gap or not first.startswith("WARC/"):
        raise DamagedArchive("a record has no WARC header")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
    size = int(fields["content-length"])
    if rest[size:] != b"\r\n\r\n":
        raise DamagedArchive(f"{fields['warc-record-id']}: the content does not have the stated length")
    body, digest = rest[:size], fields["warc-payload-digest"].removeprefix("sha1:")
    if digest_of(body) != fields["warc-block-digest"].removeprefix("sha1:") or \
            fields["warc-type"] == "response" and digest_of(body) != digest:
        raise DamagedArchive(f"{fields['warc-record-id']}: the content does not match its digest")
    bare = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    return {"record_id": bare("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": bare("warc-refers-to"), "payload_bytes": int(fields["warc-payload-length"]),
            "payload_digest": digest, "payload": body if fields["warc-type"] == "response" else None}


def mark_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads of at least ``least_bytes``, all but the
    one with the largest key refer to that one."""
    known = pages.withColumn("digest", F.sha1(F.coalesce(quoted(payload), F.lit("")).cast("binary"))) \
        .withColumn("digest", F.when(F.octet_length(F.coalesce(quoted(payload), F.lit(""))) >= least_bytes, F.col("digest")))
    last = known.groupBy("digest").agg(F.max(quoted(key)).alias("last"), F.count("*").alias("n")).where("n > 1")
    return known.join(last.select("digest", "last"), "digest", "left") \
        .withColumn("refers_to", F.when(F.col("last") != quoted(key), F.col("last")))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each page into archives in ``folder``; return the table of archives.

    ``folder`` must be shared by all executors. Each task streams its pages
    into archives with names of their own, and the table lists only those of
    tasks that succeeded, so a repeated task leaves no double records behind.
    A null payload is empty, a null url is left out. Repeated rows are written
    as they are; rows without a key get an empty one and never refer to others.
    An empty table gives no archives.
    """
    store, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
    store.create_dir(root)
    rows = mark_revisits(pages.select(*[quoted(c).alias(a) for c, a in ((key, "key"), (url, "url"), (payload, "payload"))]),
                         "key", "payload", least_bytes)
    rows = rows.select(F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"), "url",
                       F.coalesce("payload", F.lit("")).cast("binary").alias("payload"),
                       F.col("refers_to").cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, records = None, "", 0

        def closed() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [name], "records": [records], "bytes": [size]})

        for batch in batches:
            for part in slices(batch, 2):
                for one in part.to_pylist():
                    if out is None:
                        name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(record(one["key"], one["url"], one["payload"], one["refers_to"]))
                    records += 1
                    if out.tell() >= archive_bytes:
                        yield closed()
                        out = None
        if out is not None:
            yield closed()

    listing = f"{folder}/archives.parquet"
    rows.mapInArrow(write, "archive string, records long, bytes long").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of the listed archives (columns of ``RECORDS``), each archive read in sequence by one task.

    Raises ``DamagedArchive`` when a record is cut short or fails its digest.
    """
    store, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
    fields = T.StructType([f for f in T.StructType.fromDDL(RECORDS) if with_payload or f.name != "payload"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    found, size = [], 0
                    for member in members(stream):
                        one = parse(member)
                        found.append({k: one[k] for k in fields.names})
                        size += len(member) if with_payload else 500
                        if size >= READ_BYTES:
                            yield as_batch(found)
                            found, size = [], 0
                    if found:
                        yield as_batch(found)

    kinds = {"long": pa.int64(), "bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    layout = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in fields])

    def as_batch(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(found, schema=layout)

    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("archive").repartition(max(tasks, 4 * tasks)).mapInArrow(read, fields)


def run_warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return what their records say."""
    folder = scratch_path(spark, "warc")
    archives = write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(archives, folder, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
