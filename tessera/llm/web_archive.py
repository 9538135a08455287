"""Web archives in seekable Zstandard bundles.

Pages are written as WARC records. Records are grouped into frames that decompress on their own,
and each bundle ends with a seek table (a skippable frame that lists the size of every frame, in the
public seekable format), so a reader gets at any record with one seek and one small frame. An index
table maps record identifiers to bundle, frame and offset within the frame.

A page whose payload equals that of another is written as a ``revisit`` of the one with the smallest
id, with the headers but without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.llm import remote
from tessera.llm.stored import stored
from tessera.session import output_path

FRAME_BYTES = 1 << 20  # uncompressed records per frame
TASK_FRAMES = 512  # frames that one task reads back, if there are enough of them for all cores
# Magic numbers of the seekable format: the skippable frame that holds the table, and the file's end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

_INDEX = "page_id bigint, bundle string, frame int, frame_start bigint, frame_size bigint, offset bigint, size bigint"


def write_archive(pages: DataFrame, date: str, folder: str | None = None) -> DataFrame:
    """Write one record per page and return the index table.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``date`` is the capture time, such as
    ``2024-05-01T00:00:00Z``. A null html is an empty payload, a null url leaves out its header.
    Among pages with equal payloads the one with the smallest id holds the payload; rows that repeat
    that id hold it too. Pages without an id are responses only if no page with an id has their
    payload. Tasks write bundles under names of their own; only finished ones are in the index.
    """
    ship_by_value(remote.__name__)
    ship_by_value(__name__)
    folder = folder or output_path(pages.sparkSession, "web-archive")
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    digests = stored(pages.select("page_id", "url", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("n_bytes")),
                     "page-digests")
    # The repartition lets Spark split the rows of a digest that very many pages share.
    first = digests.groupBy("sha1").agg(F.min("page_id").alias("first_id")).repartition("sha1")
    named = digests.join(first, "sha1")
    holds = F.col("page_id").eqNullSafe(F.col("first_id"))
    # Each task sends one copy of a payload at most, and only responses are joined with theirs.
    bodies = pages.select(F.sha1(payload).alias("sha1"), payload.alias("payload")).groupBy("sha1").agg(
        F.first("payload").alias("payload"))
    columns = ["page_id", "url", "payload", "n_bytes", "sha1", "first_id"]
    records = (named.where(holds).join(bodies, "sha1").select(*columns)
               .union(named.where(~holds).withColumn("payload", F.lit(None).cast("binary")).select(*columns)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for row in _rows(batch):
                bundle = bundle or Bundle(f"{folder}/pages-{uuid.uuid4().hex}.warc.zst")
                bundle.add(row[0], record(*row, date))
        if bundle:
            yield from bundle.close()

    return stored(records.mapInArrow(write, _INDEX), "archive-index")


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def record(page_id: int | None, url: str | None, payload: bytes | None, n_bytes: int, sha1: str, first_id: int | None,
           date: str) -> bytes:
    """One WARC record: a response, or without a payload a revisit of the response with ``first_id``."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    revisit = payload is None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page_id)}",
               f"WARC-Date: {date}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: {_urn(first_id)}"]
    headers += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
                f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:"):-1]
    return int(number) if number else None


class Bundle:
    """A bundle being written."""

    def __init__(self, path: str):
        self.path, self.file = path, remote.create(path)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.position, self.frames, self.index = 0, [], []
        self.open_records: list[tuple[int | None, bytes]] = []
        self.open_bytes = 0

    def add(self, page_id: int | None, data: bytes) -> None:
        self.open_records.append((page_id, data))
        self.open_bytes += len(data)
        if self.open_bytes >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(data for _, data in self.open_records))
        self.file.write(packed)
        offset = 0
        for page_id, data in self.open_records:
            self.index.append((page_id, self.path, len(self.frames), self.position, len(packed), offset, len(data)))
            offset += len(data)
        self.frames.append((len(packed), offset))
        self.position += len(packed)
        self.open_records, self.open_bytes = [], 0

    def close(self) -> Iterator[pa.RecordBatch]:
        """Write the seek table and return the index rows."""
        if self.open_records:
            self._end_frame()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.file.close()
        names = [c.split()[0] for c in _INDEX.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*self.index), kinds)], names=names)


def frames(path: str) -> list[tuple[int, int]]:
    """Start and compressed size of every frame of a bundle, from its seek table."""
    with remote.open_at(path) as file:
        end = file.size()
        n, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = [size for size, _ in struct.iter_unpack("<II", file.read_at(8 * n, end - 9 - 8 * n))]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def read_archive(index: DataFrame) -> DataFrame:
    """Read the records listed in an index table, or in any part of it.

    Each frame is read and decompressed once, and only frames that hold a listed record. Returns per
    record: ``page_id``, ``url``, ``record_type`` (response or revisit), ``refers_to`` (the page whose
    payload a revisit shares), ``payload_bytes`` and ``payload_digest`` (of the full payload, also for
    revisits) and ``payload`` (null for revisits).
    """
    ship_by_value(remote.__name__)
    ship_by_value(__name__)
    # The index is small beside the archives, so the number of tasks follows the frames, not its size.
    n_frames = index.select("bundle", "frame").distinct().count()
    cores = index.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_frames, 4 * cores), n_frames // TASK_FRAMES, 1)
    wanted = index.repartition(n_tasks, "bundle", "frame").groupBy("bundle", "frame").agg(F.array_sort(F.collect_list(F.struct("offset", "size"))).alias("records"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, list[tuple[int, int]]] = {}
        for batch in batches:
            for path, frame, records in _rows(batch):
                if path not in tables:
                    tables = {path: frames(path)}
                start, size = tables[path][frame]
                with remote.open_at(path) as file:
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
                rows = [parse(data[r["offset"]:r["offset"] + r["size"]]) for r in records]
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return wanted.mapInArrow(read, "page_id bigint, url string, record_type string, refers_to bigint, "
                                   "payload_bytes bigint, payload_digest string, payload binary")


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("payload", pa.binary())])


def parse(data: bytes) -> dict:
    """The fields of one record. A response's payload must match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
    return {"page_id": _page_id(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
            "record_type": headers["WARC-Type"], "refers_to": _page_id(headers.get("WARC-Refers-To")),
            "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}
