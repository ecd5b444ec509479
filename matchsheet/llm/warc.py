"""Archive web pages as WARC records in seekable Zstandard bundles.

A bundle is a file of independent frames, each holding a group of whole records, followed by a seek
table in a skippable frame. An index maps every record to its bundle, frame and place in the frame,
so one record is read by decompressing one frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.session import checkpoint_dir, materialize

FRAME_BYTES = 1 << 20
# Seekable Zstandard format: a skippable frame's magic number, and the number that ends the file.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, start long, length long"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP head, with the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(c for c in (url or "about:blank") if c > " ")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record; a response's digest is checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != f"sha1:{_digest(payload)}":
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload``, ``refers_to`` and ``revisit`` to rows of ``page_id, url, html``.

    Of equal payloads, the row with the largest page_id is the response and the others refer to it;
    payloads under ``least_bytes`` are all responses. A null html is an empty payload. If the largest
    page_id is repeated, one of its rows is the response. Only ids are aggregated per payload, before
    the shuffle, and the join back may split a payload that very many pages share.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("_key", F.sha1("payload")).withColumn("_row", F.monotonically_increasing_id())
    first = rows.groupBy("_key").agg(F.max(F.struct("page_id", "_row")).alias("_first"))
    revisit = (F.octet_length("payload") >= least_bytes) & (F.col("_row") != F.col("_first._row"))
    return rows.join(first, "_key").select(
        "page_id", "url", "payload", revisit.alias("revisit"),
        F.when(revisit, F.col("_first.page_id")).alias("refers_to"))


def _opened(name: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI or of a plain local path. Spark's ``s3a`` is ``s3`` here."""
    name = re.sub("^s3[an]:", "s3:", name)
    return pafs.FileSystem.from_uri(name) if ":/" in name else (pafs.LocalFileSystem(), name)


def write_bundles(records: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write rows of :func:`mark_revisits` as one bundle per task below ``folder``; return the index.

    The folder must be shared (a local path, or a URI that Arrow's file systems open). A task that is
    tried again writes a new file; the index, stored in the shared checkpoint folder, names only files of tasks that
    succeeded, so leftovers of lost executors are never read. Memory is bounded by one frame.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder.rstrip('/')}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        files, path = _opened(name)
        files.create_dir(path.rsplit("/", 1)[0])
        compress = zstandard.ZstdCompressor(level=3, write_checksum=True)
        index: list[tuple] = []
        table: list[tuple[int, int]] = []
        frame: list[bytes] = []
        held = 0
        with files.open_output_stream(path, compression=None) as out:
            def close_frame() -> None:
                data = b"".join(frame)
                packed = compress.compress(data)
                out.write(packed)
                table.append((len(packed), len(data)))
                frame.clear()

            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i].as_py() for c in ("page_id", "url", "payload", "refers_to", "revisit")}
                    data = record(**row)
                    index.append((row["page_id"], name, len(table), held, len(data)))
                    frame.append(data)
                    held += len(data)
                    if held >= frame_bytes:
                        close_frame()
                        held = 0
                if index:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), (
                        pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                        ["page_id", "bundle", "frame", "start", "length"])
                    index.clear()
            if frame:
                close_frame()
            entries = b"".join(struct.pack("<II", *sizes) for sizes in table)
            out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(table), 0, SEEKABLE))

    return materialize(records.mapInArrow(run, INDEX), "warc-index")


def seek_table(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and packed size of each frame, from the footer of a bundle."""
    size = source.size()
    source.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    source.seek(size - 9 - 8 * frames)
    found, at = [], 0
    for packed, _ in struct.iter_unpack("<II", source.read(8 * frames)):
        found.append((at, packed))
        at += packed
    return found


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that an index (or any part of it) names, one frame at a time.

    Returns ``page_id, payload`` (null for revisits)``, payload_bytes, payload_digest, record_type,
    refers_to``, all taken from the archives.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, at, source, data, frames = None, None, None, b"", []
        for batch in batches:
            for part in range(0, batch.num_rows, 200):
                out = []
                for row in batch.slice(part, 200).to_pylist():
                    if row["bundle"] != bundle:
                        bundle, at = row["bundle"], None
                        files, path = _opened(bundle)
                        source = files.open_input_file(path)
                        frames = seek_table(source)
                    if row["frame"] != at:
                        at = row["frame"]
                        source.seek(frames[at][0])
                        data = zstandard.ZstdDecompressor().decompress(source.read(frames[at][1]))
                    fields, http, payload = parse_record(data[row["start"]:row["start"] + row["length"]])
                    page, response = (fields.get(k, "<urn:page:>")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    revisit = fields["WARC-Type"] == "revisit"
                    out.append((int(page) if page else None, None if revisit else payload, int(http["Content-Length"]),
                                fields["WARC-Payload-Digest"][5:], fields["WARC-Type"], int(response) if response else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return (index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "start").mapInArrow(
        run, "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page in the session's shared folder and read the archives back."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    return read_records(write_bundles(mark_revisits(pages), folder)).drop("payload")
