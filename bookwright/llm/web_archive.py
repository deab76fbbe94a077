"""WARC archives: written one gzip member per record, and read back in sequence.

Payloads of at least ``MIN_REVISIT_BYTES`` that occur more than once are stored
with the smallest page_id only; the other pages refer to that record.

Archives are written by Spark's text writer, whose lines may hold any bytes, so
they reach every storage that Spark does.  The byte that ends a line is zero.  It
completes the member: a gzip member ends with the high byte of its length, which
is zero below 16 MB; a longer member keeps its own last byte, and the zero after it
is padding that gzip readers skip.

Defined cases: a null payload is empty; a row with a null page_id is a response
and is never referred to; rows that repeat the smallest page_id of a payload are
responses too; a damaged record raises an error.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.tables import corpus_table, shared_folder, stored

MIN_REVISIT_BYTES = 100
#: Payload bytes per archive, about.
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 1 << 16

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Wall-clock date of all records: the pages carry none.
RECORD_DATE = "1970-01-01T00:00:00Z"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member."""
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "text/html; charset=utf-8",
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    block = b"" if revisit else payload
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(archive: bytes) -> Iterator[bytes]:
    """The unpacked gzip members of an archive, one after the other."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        if archive[at] == 0:
            at += 1
            continue
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            block = view[at:at + READ_BYTES]
            if not len(block):
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(block))
            at += len(block) - len(unpacker.unused_data)
        yield b"".join(parts)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and content block, framed by the content length and checked against the digest."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    block = rest[:length]
    if not version.startswith("WARC/") or len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"bad frame of record {fields.get('WARC-Record-ID')}")
    digest = "sha256:" + hashlib.sha256(block).hexdigest()
    if fields["WARC-Type"] == "response" and digest != fields["WARC-Payload-Digest"]:
        raise ValueError(f"wrong digest of record {fields['WARC-Record-ID']}")
    return fields, block


def packed_records(pages: DataFrame) -> DataFrame:
    """A record for every page (page_id, url, html), with a partition for each archive."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    size = F.octet_length("html")
    keyed = rows.withColumn("digest", F.sha2("html", 256))
    # The records to refer to are found from ids and digests alone, so whole pages move once, into their archives.
    ids = stored(keyed.select("page_id", "digest", size.alias("size")), "page-digests")
    stored_once = stored(ids.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    revisits = (ids.join(stored_once, "digest").where("page_id != first_id")
                .select("page_id", "digest", F.col("first_id").alias("refers_to")).distinct())
    archives = (ids.agg(F.sum("size")).first()[0] or 0) // ARCHIVE_BYTES + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        revisit, first_id = None, None
        for batch in batches:
            packed = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to"))):
                page_id, url, html, digest, other = row
                if other is not None:
                    revisit, first_id = (page_id, digest), other
                    continue
                member = record(page_id, url, html.encode(), digest, first_id if revisit == (page_id, digest) else None)
                packed.append(member[:-1] if member[-1] == 0 else member)
            yield pa.RecordBatch.from_pydict({"record": pa.array(packed, pa.binary())})

    # What a page refers to comes as a row just before it.  A join could deal the pages again.
    nothing = F.lit(None)
    told = revisits.select("page_id", nothing.cast("string").alias("url"), nothing.cast("string").alias("html"),
                           "digest", "refers_to")
    return (keyed.withColumn("refers_to", nothing.cast("long")).union(told).repartition(archives, "page_id", "digest")
            .sortWithinPartitions("page_id", "digest", F.col("refers_to").isNull()).mapInArrow(pack, "record binary"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every page (page_id, url, html) into archives in a new folder."""
    packed_records(pages).select(F.col("record").cast("string")).write.option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, url, payload facts, record type, what it refers to, and the payload.

    The payload of a revisit is null; its length and digest are those of the record it refers to.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for member in members(archive.as_py()):
                    rows.append(_row(*parse_record(member)))
                    size += len(member)
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(unpack, "page_id long, url string, payload_bytes long, payload_digest string, "
                                    "record_type string, refers_to long, payload binary")


SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload", pa.binary())])


def _page_id(name: str | None) -> int | None:
    digits = name.removeprefix("<urn:page:").removesuffix(">") if name else ""
    return int(digits) if digits else None


def _row(fields: dict[str, str], block: bytes) -> dict:
    response = fields["WARC-Type"] == "response"
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "payload_bytes": len(block) if response else int(fields["WARC-Payload-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "record_type": fields["WARC-Type"],
            "refers_to": _page_id(fields.get("WARC-Refers-To")), "payload": block if response else None}


def archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    path = shared_folder(spark, "archives")
    write_archives(corpus_table(spark, base_dir, "pages"), path)
    return read_archives(spark, path).drop("payload", "url")
