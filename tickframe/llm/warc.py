"""Web archives that can be read record by record.

Pages are written as WARC records into ``.warc.zst`` bundles. Each record
group is a Zstandard frame of its own, so it can be unpacked alone, and the
bundle ends with a seek table that lists the frames' sizes (the published
seekable format: a skippable frame that ordinary readers pass over). The
returned index tells each record's bundle, frame and place in the unpacked
frame.

Of records with equal payloads of at least ``LEAST_SHARED`` bytes, the one
with the largest page id holds the payload and the others refer to it.
Smaller payloads are always stored. A missing html is an empty payload, and a
missing url an empty address. Rows without an id are left out; repeated rows
of one id become one record.

Every try of a task writes bundles under new names, and only those that the
index names are read, so a lost executor leaves at most unused files.
"""

from __future__ import annotations

import datetime as dt
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.staging import staged

LEAST_SHARED = 1000              # bytes
FRAME_BYTES = 1 << 18            # of records, before compression
BUNDLE_BYTES = 1 << 27
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, offset int, size int"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and folder of a path or URI that all executors reach."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)
    return fs.LocalFileSystem(), path


def record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with the page as an HTTP response.

    A revisit names the record that holds its payload and has only the HTTP head itself.
    """
    kind = "response" if refers_to is None else "revisit"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", "WARC-Target-URI: " + "".join(c for c in url if c >= " "), f"WARC-Payload-Digest: sha1:{digest}",
            f"X-Payload-Length: {len(payload)}"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    else:
        block += payload
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields and its block."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


class _Bundle:
    """Writes one bundle; keeps the place of each record."""

    def __init__(self, folder: str):
        self.store, path = open_folder(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = self.store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.filled = self.written = 0
        self.places: list[tuple[int, str, int, int, int]] = []

    def add(self, page_id: int, data: bytes) -> None:
        self.places.append((page_id, self.name, len(self.frames), self.filled, len(data)))
        self.waiting.append(data)
        self.filled += len(data)
        if self.filled >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        if self.waiting:
            packed = zstandard.compress(b"".join(self.waiting))
            self.file.write(packed)
            self.frames.append((len(packed), self.filled))
            self.written += len(packed)
            self.waiting, self.filled = [], 0

    def close(self) -> list[tuple[int, str, int, int, int]]:
        self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table) + 9) + table
                        + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE))
        self.file.close()
        return self.places


def frames(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """(position, packed size, unpacked size) of each frame, from the table at the end."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * count)
    found, at = [], 0
    for packed, unpacked in struct.iter_unpack("<II", file.read(8 * count)):
        found.append((at, packed, unpacked))
        at += packed
    return found


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


_INDEX_NAMES = ["page_id", "bundle", "frame", "offset", "size"]
_INDEX_KINDS = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages (page_id, url, html) into bundles; returns their index."""
    page = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).filter("page_id is not null")
    page = page.withColumn("digest", F.sha1("payload"))
    shared = (page.filter(F.length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.min("page_id").alias("least")).filter("holder > least"))
    refers = (page.filter(F.length("payload") >= LEAST_SHARED).select("page_id", "digest")
              .join(shared, "digest").filter("page_id < holder").select("page_id", "holder").dropDuplicates(["page_id"]))
    records = page.dropDuplicates(["page_id"]).join(refers, "page_id", "left")
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)

    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for row in batch.to_pylist():
                bundle = bundle or _Bundle(folder)
                bundle.add(row["page_id"], record(row["page_id"], row["url"], row["payload"], row["digest"], row["holder"], date))
                if bundle.written >= BUNDLE_BYTES:
                    yield _batch(bundle.close(), _INDEX_NAMES, _INDEX_KINDS)
                    bundle = None
        if bundle:
            yield _batch(bundle.close(), _INDEX_NAMES, _INDEX_KINDS)

    return staged(records.mapInArrow(pack, INDEX))


def read(index: DataFrame, folder: str) -> DataFrame:
    """The records (page_id, url, type, digest, length, refers_to, content) that an index names.

    Each frame is fetched by its place in the seek table and unpacked once.
    """
    fields = [("page_id", "long", pa.int64()), ("url", "string", pa.string()), ("type", "string", pa.string()),
              ("digest", "string", pa.string()), ("length", "long", pa.int64()),
              ("refers_to", "long", pa.int64()), ("content", "binary", pa.binary())]
    names, kinds = [f[0] for f in fields], [f[2] for f in fields]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['bundle']}") as file:
                    at, packed, unpacked = frames(file)[row["frame"]]
                    file.seek(at)
                    data = zstandard.decompress(file.read(packed), max_output_size=unpacked)
                rows = []
                for place in row["records"]:
                    head, block = parse(data[place["offset"]:place["offset"] + place["size"]])
                    holder = head.get("WARC-Refers-To")
                    rows.append((int(head["WARC-Record-ID"][10:-1]), head["WARC-Target-URI"], head["WARC-Type"],
                                 head["WARC-Payload-Digest"][5:], int(head["X-Payload-Length"]),
                                 int(holder[10:-1]) if holder else None, block.partition(b"\r\n\r\n")[2]))
                yield _batch(rows, names, kinds)

    # A frame holds a bounded number of bytes, so its list of records is short.
    by_frame = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "size")).alias("records"))
    return by_frame.mapInArrow(unpack, ", ".join(f"{n} {k}" for n, k, _ in fields))
