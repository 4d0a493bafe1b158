"""Web archives: a writer that stores equal payloads once, and a reader that survives damage.

Archives are WARC 1.1 files with one gzip member a record. The reader checks every
member's check sum, every record's length and every payload's digest. Where a check
fails it looks for the next member (or, in plain files, the next version line) from
which a whole record can be read, goes on there, and reports the bytes it left out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.columns import small_batches
from leadlens.llm.components import saved
from leadlens.llm.files import located, new_path, read_each, write_file
from leadlens.session import scratch_path

#: A new archive is begun after so many compressed bytes.
ARCHIVE_BYTES = 16_000_000
#: Bytes read at a time.
BLOCK = 1 << 18
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."

RECORDS = (
    "path string, start long, end long, damaged boolean, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One uncompressed record: a response, or a revisit that names the record which holds the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {' '.join(uri.split())}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response",
    ]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


@dataclass
class Found:
    """What stands between two places of an archive: a record, or bytes that could not be read."""

    start: int
    end: int
    fields: dict[str, str] | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None


def _headers(raw: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def parse(raw: bytes, start: int, end: int) -> Found | None:
    """The record that ``raw`` holds from its first to its last byte, or nothing if a check fails."""
    cut = raw.find(b"\r\n\r\n")
    if not raw.startswith(VERSION) or cut < 0:
        return None
    fields = _headers(raw[:cut])
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(raw) != cut + 8 + int(length) or not raw.endswith(b"\r\n\r\n"):
        return None
    block = raw[cut + 4 : -4]
    if fields.get("warc-type") not in ("response", "revisit") or not block.startswith(b"HTTP/"):
        return Found(start, end, fields, block, len(block))
    http, _, payload = block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        size = _headers(http).get("content-length", "")
        return Found(start, end, fields, None, int(size) if size.isdecimal() else None)
    named = fields.get("warc-payload-digest", "")
    if named.startswith("sha1:") and named[5:] != digest(payload):
        return None
    return Found(start, end, fields, payload, len(payload))


class Archive:
    """Reads records from any place of a seekable file, a block at a time."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size

    def read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(max(0, min(length, self.size - start)))

    def find(self, start: int) -> int:
        """The next place from ``start`` on at which a member or a version line may begin, or the end."""
        while start < self.size:
            block = self.read(start, BLOCK)
            places = [p for p in (block.find(MEMBER), block.find(VERSION)) if p >= 0]
            if places:
                return start + min(places)
            if start + len(block) >= self.size:
                break
            start += len(block) - len(VERSION) + 1
        return self.size

    def at(self, start: int) -> Found | None:
        """The whole and undamaged record that begins at ``start``, if there is one."""
        first = self.read(start, BLOCK)
        if first.startswith(MEMBER):
            opened, parts, place = zlib.decompressobj(31), [], start
            try:
                while first:
                    parts.append(opened.decompress(first))
                    place += len(first)
                    if opened.eof:
                        end = place - len(opened.unused_data)
                        return parse(b"".join(parts), start, end)
                    if len(parts) == 1 and not parts[0].startswith(VERSION[: len(parts[0])]):
                        return None
                    first = self.read(place, BLOCK)
            except zlib.error:
                pass
            return None
        cut = first.find(b"\r\n\r\n")
        if not first.startswith(VERSION) or cut < 0:
            return None
        length = _headers(first[:cut]).get("content-length", "")
        if not length.isdecimal() or start + cut + 8 + int(length) > self.size:
            return None
        end = start + cut + 8 + int(length)
        return parse(self.read(start, end - start), start, end)

    def records(self) -> Iterator[Found]:
        """All records that can be read, and the gaps between them."""
        place = 0
        while place < self.size:
            start, found = place, self.at(place)
            while found is None and (place := self.find(place + 1)) < self.size:
                found = self.at(place)
            if place > start:
                yield Found(start, place)
            if found is None:
                return
            yield found
            place = found.end


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id``, ``target_uri``, ``payload`` (binary) and ``refers_to`` as archives.

    A row whose ``refers_to`` is null becomes a response, any other a revisit
    without its payload. Null URIs and payloads count as empty. Returns ``path``
    and ``records`` of every archive; an empty table makes none.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(members: list[bytes]) -> pa.RecordBatch:
            write_file(path := new_path(folder, ".warc.gz"), b"".join(members))
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(members)], pa.int64())], ["path", "records"])

        members, size = [], 0
        for batch in batches:
            for columns in zip(*batch.columns, strict=True):
                name, uri, payload, refers_to = (c.as_py() for c in columns)
                members.append(gzip.compress(record(name or "", uri or "", payload or b"", refers_to), 3, mtime=0))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield close(members)
                    members, size = [], 0
        if members:
            yield close(members)

    small_batches()
    chosen = records.select("record_id", "target_uri", "payload", "refers_to")
    return saved(chosen.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in column ``path``, and every gap, as a row with ``damaged`` true.

    ``start`` and ``end`` are places in the file. A revisit has no payload, but
    the size and digest of the one it stands for.
    """

    def read(row: dict) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
        names = [part.split()[0] for part in RECORDS.split(",")]
        bare = lambda value: value.strip("<>") if value else None

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        system, name = located(row["path"])
        with system.open_input_file(name) as file:
            rows, size = [], 0
            for found in Archive(file, file.size()).records():
                f = found.fields or {}
                rows.append((
                    row["path"], found.start, found.end, found.fields is None, f.get("warc-type"), bare(f.get("warc-record-id")),
                    f.get("warc-target-uri"), bare(f.get("warc-refers-to")), found.payload_bytes,
                    f.get("warc-payload-digest", "").removeprefix("sha1:") or None, found.payload,
                ))
                size += len(found.payload or b"")
                if size >= 4_000_000 or len(rows) >= 5000:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)

    return read_each(archives.select("path"), read, RECORDS)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page as a record, equal payloads once; returns the archives.

    Of pages with equal html the one with the largest page_id is the response
    and the others revisit it. Rows that repeat that page_id are responses too,
    and so are all rows of a payload whose pages have no id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = rows.groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1").drop("n")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    first = F.col("largest").isNull() | F.col("page_id").eqNullSafe(F.col("largest"))
    return write_archives(
        rows.join(repeated, "digest", "left").select(
            urn("page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload",
            F.when(~first, urn("largest")).alias("refers_to"),
        ),
        folder,
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's record says."""
    archives = archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), scratch_path(spark, "warc"))
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return read_archives(archives).where(~F.col("damaged")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"),
    )
