"""Web archives in ZIP packages, written by Spark tasks and read in place by byte ranges.

A package is a ZIP file with two members, both stored without compression of their own:
``archive/data.warc.gz`` has the WARC records, each compressed by itself, and
``indexes/index.jsonl`` says where each of them lies. A reader finds the members through the
ZIP directory at the end of the file, reads the index, and then only the records it wants.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.storage import stored
from runway.session import scratch_path
from runway.sources.tables import read_table

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 256 << 20  # a task begins a new package beyond this size
RANGE_BYTES = 8 << 20  # records that lie together are read together, up to this size
TASK_BYTES = 64 << 20  # of packages that one task reads
SHORTEST_REPEAT = 100  # payload bytes from which a repeat is stored as a reference
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"  # a page's record id is this and its page_id

_CONTROL = re.compile("[\x00-\x20\x7f<>]")


def refer_to_first(records: DataFrame, shortest: int = SHORTEST_REPEAT) -> DataFrame:
    """Add ``digest`` (SHA-256 in hex) and ``refers_to`` to rows with ``record_id`` and ``payload``.

    Of rows with equal payloads of at least ``shortest`` bytes, all but the one with the smallest
    ``record_id`` refer to that one. Rows that repeat its id, rows without an id, and shorter
    payloads refer to none. A null payload is empty. The first ids are found before payloads
    move, one row a task for each payload, and the join can split a payload of many rows.
    """
    rows = records.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("digest", F.sha2("payload", 256))
    firsts = (
        rows.where(F.length("payload") >= shortest)
        .groupBy("digest")
        .agg(F.min("record_id").alias("first_id"), F.max("record_id").alias("last_id"))
        .where("first_id < last_id")
        .select("digest", "first_id")
    )
    later = F.when(F.col("record_id") > F.col("first_id"), F.col("first_id"))
    return rows.join(firsts, "digest", "left").withColumn("refers_to", later).drop("first_id")


def _header(fields: Iterable[tuple[str, str | int | None]]) -> bytes:
    """Named header lines without those whose value is null, and the blank line after them."""
    return "".join([*(f"{name}: {value}\r\n" for name, value in fields if value is not None), "\r\n"]).encode()


def _quoted(text: str | None) -> str | None:
    """``text`` with blanks, angle brackets and control characters written as %XX."""
    return text and _CONTROL.sub(lambda found: f"%{ord(found[0]):02X}", text)


def warc_record(row: dict[str, Any], date: str) -> bytes:
    """One record: the whole payload, or a reference with the headers of the payload left out."""
    repeat = row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\n" + _header(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(row["payload"]))]
    )
    body = http if repeat else http + row["payload"]
    fields = [
        ("WARC-Type", "revisit" if repeat else "response"),
        ("WARC-Record-ID", f"<{_quoted(row['record_id']) or uuid.uuid4().urn}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", _quoted(row["url"])),
        ("WARC-Payload-Digest", f"sha256:{row['digest']}"),
        ("WARC-Refers-To", f"<{_quoted(row['refers_to'])}>" if repeat else None),
        ("WARC-Profile", SAME_PAYLOAD if repeat else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(body)),
    ]
    return b"WARC/1.1\r\n" + _header(fields) + body + b"\r\n\r\n"


def read_record(record: bytes) -> dict[str, Any]:
    """The fields of a record as :func:`read_records` returns them; a damaged payload fails."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    whole = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if whole and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have its digest")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "url": fields.get("WARC-Target-URI"),
        "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload if whole else None,
    }


class _Package:
    """A package that is being written: records go straight to the file, the index at the end."""

    def __init__(self, folder: str):
        self.path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.zip"
        system, path = FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0])
        self._file = system.open_output_stream(path)
        self._zip = zipfile.ZipFile(self._file, "w", zipfile.ZIP_STORED)
        self._records = self._zip.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True)
        self._index: list[str] = []
        self.size = 0

    def add(self, row: dict[str, Any], date: str) -> None:
        record = gzip.compress(warc_record(row, date), 6, mtime=0)
        self._records.write(record)
        self._index.append(json.dumps({"url": row["url"], "offset": self.size, "length": len(record)}))
        self.size += len(record)

    def close(self) -> pa.RecordBatch:
        self._records.close()
        self._zip.writestr(zipfile.ZipInfo(INDEX), "\n".join(self._index))
        self._zip.close()
        self._file.close()
        return pa.RecordBatch.from_pylist([{"path": self.path, "records": len(self._index), "bytes": self.size}])


def write_packages(records: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write rows with ``record_id, url, payload, digest, refers_to``; ``path, records, bytes`` of each package.

    ``folder`` lies in a store that all tasks share and pyarrow can open. Each task writes
    packages of its own. The returned table is written as well and lists only those of tasks that
    ended well, so a task that is lost and run again leaves no record twice. Ids and urls are
    text; blanks, angle brackets and control characters in them are written as %XX. A record
    without an id gets a random one, and one without a url has none.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None
        for batch in batches:
            for row in chain.from_iterable(batch.slice(at, 100).to_pylist() for at in range(0, batch.num_rows, 100)):
                package = package or _Package(folder)
                package.add(row, date)
                if package.size >= package_bytes:
                    yield package.close()
                    package = None
        if package:
            yield package.close()

    rows = records.select("record_id", "url", "payload", "digest", "refers_to")
    return stored(rows.mapInArrow(write, "path string, records bigint, bytes bigint"), "packages")


class Member(NamedTuple):
    """Where the bytes of a stored member begin in the ZIP file, and how many there are."""

    offset: int
    size: int


_END, _END64, _LOCATOR, _ENTRY = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2"
_FULL = 0xFFFFFFFF  # says that the number is in the ZIP64 part


def _read(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def _directory(file: BinaryIO) -> bytes:
    """The central directory of a ZIP or ZIP64 file."""
    length = file.seek(0, 2)
    start = max(0, length - (1 << 16) - 42)
    tail = _read(file, start, length - start)
    end = tail.rfind(_END)
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(_END, 0, end)  # these bytes belong to the comment
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    size, offset = struct.unpack_from("<2L", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == _LOCATOR:
        record = _read(file, *struct.unpack_from("<Q", tail, end - 12), 56)
        if record[:4] != _END64:
            raise ValueError("damaged ZIP file: no ZIP64 end of central directory where it should be")
        size, offset = struct.unpack_from("<2Q", record, 40)
    return _read(file, offset, size)


def zip_members(file: BinaryIO) -> dict[str, Member]:
    """The members of a ZIP file by name, from its directory alone; all must be stored as they are."""
    entries, at, found = _directory(file), 0, {}
    while entries[at : at + 4] == _ENTRY:
        method, packed, size, *lengths, offset = struct.unpack_from("<10xH8x2L3H8xL", entries, at)
        name_end = at + 46 + lengths[0]
        name, extra = entries[at + 46 : name_end].decode(), entries[name_end : name_end + lengths[1]]
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed in the ZIP file, so no range of it can be read")
        large = _zip64_numbers(extra)
        size = next(large) if size == _FULL else size
        packed = next(large) if packed == _FULL else packed
        offset = next(large) if offset == _FULL else offset
        before_data = struct.unpack("<26x2H", _read(file, offset, 30))
        found[name] = Member(offset + 30 + sum(before_data), size)
        at = name_end + sum(lengths[1:])
    return found


def _zip64_numbers(extra: bytes) -> Iterator[int]:
    """The 8-byte numbers of the ZIP64 field among the extra fields of a directory entry."""
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<2H", extra)
        if kind == 1:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]


def read_index(packages: DataFrame) -> DataFrame:
    """``path, url, offset, length`` of every record of the packages with the given ``path``.

    ``offset`` counts from the beginning of the ZIP file. Of each package, only its directory and
    its index are read.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", "string"), ("url", "string"), ("offset", "int64"), ("length", "int64")])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with _open(path) as file:
                    members = zip_members(file)
                    lines = _read(file, *members[INDEX]).splitlines()
                rows = [json.loads(line) for line in lines]
                for row in rows:
                    row |= {"path": path, "offset": members[RECORDS].offset + row["offset"]}
                yield pa.RecordBatch.from_pylist(rows, schema)

    return packages.select("path").mapInArrow(index, "path string, url string, offset bigint, length bigint")


def _open(path: str) -> BinaryIO:
    system, inner = FileSystem.from_uri(path)
    return system.open_input_file(inner)


def _ranges(rows: list[dict[str, Any]]) -> Iterator[list[dict[str, Any]]]:
    """Rows in order, grouped where their records lie side by side in one file."""
    group: list[dict[str, Any]] = []
    for row in rows:
        if group and (
            row["path"] != group[0]["path"]
            or row["offset"] != group[-1]["offset"] + group[-1]["length"]
            or row["offset"] - group[0]["offset"] >= RANGE_BYTES
        ):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


RECORD_FIELDS = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def read_records(index: DataFrame) -> DataFrame:
    """The records that rows of :func:`read_index` point to, read as byte ranges.

    ``record_type`` is ``response``, or ``revisit`` for a record that refers to another one with
    the same payload; the latter has no ``payload``, but its digest and size. Reading is dealt
    out by ranges, so several tasks share a large package.
    """
    index = stored(index, "archive-index")
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(name, {"bigint": "int64"}.get(kind, kind)) for name, kind in map(str.split, RECORD_FIELDS.split(", "))]
        )
        for batch in batches:
            for group in _ranges(batch.to_pylist()):
                start = group[0]["offset"]
                with _open(group[0]["path"]) as file:
                    data = _read(file, start, group[-1]["offset"] + group[-1]["length"] - start)
                records = (data[row["offset"] - start :][: row["length"]] for row in group)
                yield pa.RecordBatch.from_pylist([read_record(gzip.decompress(record)) for record in records], schema)

    ranges = F.floor(F.col("offset") / RANGE_BYTES)
    return (
        index.repartition(int(tasks), "path", ranges)
        .sortWithinPartitions("path", "offset")
        .mapInArrow(read, RECORD_FIELDS)
    )


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` to packages in ``folder``; returns what :func:`write_packages` does.

    Of pages with the same text of at least 100 bytes, only the one with the smallest ``page_id``
    is stored whole.
    """
    records = refer_to_first(
        pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"))
    )
    names = {name: F.concat(F.lit(PAGE), F.col(name).cast("string")) for name in ("record_id", "refers_to")}
    return write_packages(records.withColumns(names), folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to web archives and describe each of them as read back from there."""
    packages = archive_pages(read_table(spark, folder, "pages"), scratch_path(spark, "archives"))

    def page(name: str) -> Column:
        return F.regexp_extract(name, f"^{PAGE}(-?[0-9]+)$", 1).try_cast("bigint")

    return read_records(read_index(packages)).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
