"""Web archives in seekable Zstandard files.

Pages become WARC records. Records are gathered into frames that decompress on
their own, and each file ends in a table of its frames' sizes (the seekable
Zstandard format). An index maps every record to its file, its frame and its
place there, so that one record costs one frame.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.config import job_dir
from cabstream.llm.common_keys import join_dealt
from cabstream.llm.stored import store

FRAME = 1 << 20
FILE = 256 << 20
LEAST_SHARED = 1000
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "page_id bigint, file string, frame int, start bigint, length bigint"


class SeekableWriter:
    """Writes byte strings into frames of about ``frame`` bytes and closes with the seek table."""

    def __init__(self, sink, frame: int = FRAME):
        self.sink, self.frame = sink, frame
        self.compressor = zstandard.ZstdCompressor()
        self.held, self.size, self.table, self.written = [], 0, [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its place there."""
        if self.held and self.size + len(record) > self.frame:
            self._flush()
        place = len(self.table), self.size
        self.held.append(record)
        self.size += len(record)
        return place

    def _flush(self) -> None:
        packed = self.compressor.compress(b"".join(self.held))
        self.sink.write(packed)
        self.table.append(struct.pack("<II", len(packed), self.size))
        self.written += self.size
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self._flush()
        body = b"".join(self.table) + struct.pack("<IBI", len(self.table), 0, _SEEKABLE)
        self.sink.write(struct.pack("<II", _SKIPPABLE, len(body)) + body)
        self.sink.close()


class SeekableReader:
    """Reads single frames of a file that ends in a seek table."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        source.seek(end - 9)
        frames, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        source.seek(end - 9 - 8 * frames)
        self.places, at = [], 0
        for packed, size in struct.iter_unpack("<II", source.read(8 * frames)):
            self.places.append((at, packed, size))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, size = self.places[number]
        self.source.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=size)


def warc_record(kind: str, identifier: str, uri: str | None, date: str, payload: bytes, digest: str, size: int, extra: dict[str, str]) -> bytes:
    """A WARC record; a revisit has the HTTP head only."""
    block = _HTTP + (payload if kind == "response" else b"")
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{identifier}>", "WARC-Date": date}
    if uri is not None:
        fields["WARC-Target-URI"] = quote(uri, safe="!#$%&'()*+,/:;=?@[]~")
    fields |= {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}",
               "X-Payload-Length": str(size), **extra, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])][len(_HTTP):]


def _planned(pages: DataFrame, least: int) -> DataFrame:
    """Pages with payload, digest, size, and the page that holds a payload which several share."""
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("bigint")})
    rows = rows.withColumn("of", F.when(F.col("size") >= least, F.col("digest")))
    shared = store(rows.where("of is not null").groupBy("of").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
                   .where("copies > 1"), "shared-payloads")
    return join_dealt(rows, shared, "of", "page_id").drop("of")


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z",
                   least: int = LEAST_SHARED, frame: int = FRAME, file: int = FILE) -> DataFrame:
    """Write a record for each row of (page_id, url, html) and return the stored index of all records.

    Of pages with the same payload of at least ``least`` bytes, the one with the
    largest id holds it (all rows with that id, if it repeats), and the others'
    records refer to it. A null html is an empty payload. Files go to ``folder``,
    by default one under the checkpoint folder, which all executors must reach.
    Every attempt of a task writes files of its own, and the index names those of
    the attempt that succeeded. ``date`` stands for the time of capture.
    """
    folder = folder or job_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        system.create_dir(root, recursive=True)
        writer = name = None
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = SeekableWriter(system.open_output_stream(f"{root}/{name}", compression=None), frame)
                holder, page = row["holder"], row["page_id"]
                revisit = holder is not None and holder != page
                extra = {} if page is None else {"X-Page-ID": str(page)}
                if revisit:
                    extra |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "X-Refers-To-Page": str(holder)}
                record = warc_record("revisit" if revisit else "response", str(uuid.uuid4()), row["url"], date,
                                     row["payload"], row["digest"], row["size"], extra)
                number, start = writer.add(record)
                index.append((page, name, number, start, len(record)))
                if writer.written >= file:
                    writer.close()
                    writer = None
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in index], k) for i, k in enumerate(kinds)],
                                             ["page_id", "file", "frame", "start", "length"])
        if writer is not None:
            writer.close()

    index = store(_planned(pages, least).mapInArrow(write, INDEX), "archive-index")
    return index.withColumn("folder", F.lit(folder))


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records that ``index`` names: (page_id, uri, record_type, payload, payload_digest, payload_bytes, refers_to).

    A revisit's payload is null; its digest and size are those of the full payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = number = reader = content = None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for row in batch.slice(at, 256).to_pylist():
                    if name != (row["folder"], row["file"]):
                        folder = row["folder"]
                        system, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
                        reader, name, number = SeekableReader(system.open_input_file(f"{root}/{row['file']}")), (folder, row["file"]), None
                    if number != row["frame"]:
                        number, content = row["frame"], reader.frame(row["frame"])
                    fields, payload = parse_record(content[row["start"]:row["start"] + row["length"]])
                    refers, page = fields.get("X-Refers-To-Page"), fields.get("X-Page-ID")
                    out.append((page and int(page), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                payload if fields["WARC-Type"] == "response" else None,
                                fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"]), refers and int(refers)))
                kinds = (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)],
                    ["page_id", "uri", "record_type", "payload", "payload_digest", "payload_bytes", "refers_to"])

    by_file = index.repartition("file").sortWithinPartitions("file", "frame", "start")
    return by_file.mapInArrow(read, "page_id bigint, uri string, record_type string, payload binary, payload_digest string, "
                                    "payload_bytes bigint, refers_to bigint")
