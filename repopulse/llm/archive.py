"""Write web pages as WARC archives compressed with a Zstandard dictionary, and read them back.

An archive is one file. It begins with a skippable frame that holds the
dictionary, followed by one frame per record, so any record can be read on its
own. The dictionary is trained once per crawl on a bounded sample of records.

Pages whose payloads are equal are stored once: the page with the largest id is
a ``response`` record and the others are ``revisit`` records that refer to it.

Archives are written by Spark's text writer, one archive per row and file. The
line separator it puts after each row is an empty skippable frame, which readers
of Zstandard pass over, so archives can go to any store Spark can write to.
"""

from __future__ import annotations

import datetime as dt
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.tables import map_batches, read_table
from repopulse.session import new_work_dir

#: Payloads from this size on are stored once.
SHARED_PAYLOAD_BYTES = 1000
#: First bytes of the frame that holds the dictionary, and of the empty frame after each archive.
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"
#: The dictionary's size, and the records and bytes of each that it is trained on at most.
DICTIONARY_BYTES = 64_000
TRAINED_RECORDS = 500
TRAINED_BYTES = 16_000
#: Compressed bytes at which an archive is closed.
ARCHIVE_BYTES = 32_000_000
#: What a revisit record states about itself: its payload equals that of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def record(
    page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, payload: bytes, revisit: bool,
    date: str = "1970-01-01T00:00:00Z",
) -> bytes:
    """One WARC record. Revisits carry the payload's digest and length, but not the payload."""
    name = "null" if page_id is None else str(page_id)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        # A line break in an address would end the header.
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {size}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
        payload = b""
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of RECORD_SCHEMA from a WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])

    def page(name: str) -> int | None:
        value = fields.get(name, "<urn:page:null>")[10:-1]
        return None if value == "null" else int(value)

    return (
        page("WARC-Record-ID"), fields["WARC-Type"], page("WARC-Refers-To"),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"]),
        rest[:int(fields["Content-Length"])],
    )


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary for the crawl's records; empty if there are too few to train on."""
    filled = pages.where(F.octet_length("html") > 0)
    # Pages of all files and sources, chosen by a hash of their ids.
    chosen = filled.select(F.col("page_id").alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(TRAINED_RECORDS)
    sample = filled.join(F.broadcast(chosen), F.col("page_id").eqNullSafe(F.col("_id"))).select(
        F.substring(F.col("html").cast("binary"), 1, TRAINED_BYTES)
    ).limit(TRAINED_RECORDS)
    records = [record(0, "", "0" * 40, 0, None, bytes(r[0] or b""), False) for r in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _archives(dictionary: bytes, date: str):
    """A task over pages that returns whole archives."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
        lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        frames, size = [lead], 0

        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["archive"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                frames.append(compressor.compress(record(*row, date)))
                size += len(frames[-1])
                if size > ARCHIVE_BYTES:
                    yield archive()
                    frames, size = [lead], 0
        if size:
            yield archive()

    return task


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task over whole archives that returns their records."""
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    for batch in batches:
        for data in batch.column(0).to_pylist():
            size = struct.unpack_from("<II", data)[1]
            trained = zstandard.ZstdCompressionDict(data[8:8 + size]) if size else None
            at, rows, held = 8 + size, [], 0
            view = memoryview(data)[:len(data) - len(EMPTY_FRAME)]
            decompressor = zstandard.ZstdDecompressor(dict_data=trained)
            while at < len(view):
                frame = decompressor.decompressobj()
                # Frames state no compressed length: hand over as much as a record can need, and see what is left.
                text = frame.decompress(view[at:])
                at = len(view) - len(frame.unused_data)
                rows.append(parse_record(text))
                held += len(text)
                if held > ARCHIVE_BYTES // 4 or at >= len(view):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0


def write_archives(pages: DataFrame, folder: str, captured_at: dt.datetime | None = None) -> None:
    """Write ``pages`` (``page_id, url, html``) as archives into a new ``folder``.

    All records carry the time of the crawl, ``captured_at``; by default that of this call.

    A null ``html`` is an empty payload. Rows repeated with one id and payload are
    all responses. A null id counts as smaller than any other.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload")).withColumn(
        "digest", F.sha1("payload")
    ).withColumn("size", F.octet_length("payload").cast("long"))
    shared = (
        pages.select(F.col("page_id").cast("long"), html.alias("payload"))
        .where(F.octet_length("payload") >= SHARED_PAYLOAD_BYTES)
        .groupBy(F.sha1("payload").alias("_digest"))
        .agg(F.count("*").alias("_times"), F.max("page_id").alias("_last"))
        .where("_times > 1")
    )
    large = F.col("size") >= SHARED_PAYLOAD_BYTES
    revisit = F.col("_times").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_last"))
    ready = rows.join(shared, large & (F.col("digest") == F.col("_digest")), "left").select(
        "page_id", "url", "digest", "size", F.when(revisit, F.col("_last")).alias("refers_to"), "payload",
        revisit.alias("revisit"),
    )
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = map_batches(ready, _archives(train_dictionary(pages), date), "archive binary")
    archives.select(F.col("archive").cast("string")).write.option("lineSep", EMPTY_FRAME).option(
        "maxRecordsPerFile", 1
    ).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, with the columns of RECORD_SCHEMA."""
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    return map_batches(files.select("content"), _records, RECORD_SCHEMA)


def archive_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the crawl and list the records read back from the archives."""
    archives = new_work_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
