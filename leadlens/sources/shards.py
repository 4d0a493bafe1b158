"""CSV shard files: the exporter's byte format, written and read back.

Shards are small, bounded files (a few thousand rows each), so one task per
file is the natural unit (``spark.sql.execution.arrow.maxBytesPerBatch``
bounds how many whole files travel to a Python worker at once): ``shard_records`` turns each file's bytes into one
row per CSV record with ``mapInPandas`` (Python's C ``csv`` parser inside the
task), and everything after that -- typing, de-duplication, audits -- is
ordinary Spark over those rows.
"""

from __future__ import annotations

import csv
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.clean import _ISO, _ISO_FORMAT

BOM = "﻿"
# Stands in for a lone CR while Python's csv module splits records, because
# records end only at CRLF or LF; restored in every field afterwards.
_LONE_CR = "﷐"

RECORD_SCHEMA = (
    "file_name string, entity string, line long, n_fields int, fields array<string>, header array<string>"
)
STATS_SCHEMA = (
    "file_name string, entity string, has_bom boolean, nul_bytes long, valid_utf8 boolean, crlf long, "
    "bare_lf long, lf long, bytes long, logical_rows long, rows_by_lines long, sha256 string, "
    "n_columns int, fingerprint string"
)

CONTACT_COLUMNS = [
    "ContactId", "LocationId", "FirstName", "LastName", "FullName", "Email", "Phone", "ContactType", "Source",
    "AssignedToUserId", "Address1", "City", "State", "PostalCode", "Country", "DateOfBirth", "Tags",
    "DateAddedUtc", "DateUpdatedUtc", "SourceSystem", "SourceSystemId", "ExtractedAtUtc",
]
MESSAGE_COLUMNS = [
    "MessageId", "ConversationId", "ContactId", "LocationId", "Direction", "MessageType", "Status", "Body",
    "HasAttachment", "DateAddedUtc", "SourceSystem", "SourceSystemId", "ExtractedAtUtc",
]
ENTITY_KEYS = {"Contacts": "ContactId", "ConversationMessages": "MessageId"}


def decode(content: bytes) -> str:
    """UTF-8 text of a shard, invalid bytes as U+FFFD, one leading BOM dropped."""
    text = content.decode("utf-8", errors="replace")
    return text[1:] if text.startswith(BOM) else text


def parse_records(text: str) -> list[list[str]]:
    """CSV records: end at CRLF or LF outside double quotes, quotes doubled
    inside quoted fields; an empty line is a record with no fields."""
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))  # a field may be as long as its file
    protected = _protect_lone_cr(text) if "\r" in text else text
    rows = list(csv.reader(io.StringIO(protected, newline="")))
    if _LONE_CR in protected:
        rows = [[f.replace(_LONE_CR, "\r") for f in r] for r in rows]
    return rows


def _protect_lone_cr(text: str) -> str:
    out = []
    n = len(text)
    i = 0
    while True:
        j = text.find("\r", i)
        if j < 0:
            out.append(text[i:])
            break
        out.append(text[i:j])
        out.append("\r" if j + 1 < n and text[j + 1] == "\n" else _LONE_CR)
        i = j + 1
    return "".join(out)


def _file_records(file_name: str, entity: str, content: bytes) -> Iterator[tuple]:
    records = parse_records(decode(content))
    header = records[0] if records else []
    for i, r in enumerate(records, start=1):
        yield (file_name, entity, i, len(r), r, header)


def _records_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # One output batch per file, so a worker holds one file's records at a time.
    for pdf in batches:
        for name, entity, content in zip(pdf["file_name"], pdf["entity"], pdf["content"]):
            rows = list(_file_records(name, entity, bytes(content)))
            yield pd.DataFrame(rows, columns=["file_name", "entity", "line", "n_fields", "fields", "header"])


def shard_records(shards: DataFrame) -> DataFrame:
    """One row per CSV record of each shard (record 1 is the header):
    ``line``, ``n_fields``, ``fields`` and the file's ``header``."""
    return shards.select("file_name", "entity", "content").mapInPandas(_records_batches, RECORD_SCHEMA)


def _file_stats(name: str, entity: str, content: bytes) -> tuple:
    try:
        content.decode("utf-8")
        valid = True
    except UnicodeDecodeError:
        valid = False
    records = parse_records(decode(content))
    header = records[0] if records else []
    lf = content.count(b"\n")
    crlf = content.count(b"\r\n")
    lines = lf + (1 if content and not content.endswith(b"\n") else 0)
    fingerprint = hashlib.sha256("\n".join(header).encode("utf-8")).hexdigest()
    return (
        name, entity, content.startswith(b"\xef\xbb\xbf"), content.count(b"\x00"), valid, crlf, lf - crlf, lf,
        len(content), len(records), max(lines - 1, 0), hashlib.sha256(content).hexdigest(), len(header), fingerprint,
    )


def _stats_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [c.split()[0] for c in STATS_SCHEMA.split(", ")]
    for pdf in batches:
        rows = [_file_stats(n, e, bytes(c)) for n, e, c in zip(pdf["file_name"], pdf["entity"], pdf["content"])]
        yield pd.DataFrame(rows, columns=cols)


def shard_file_stats(shards: DataFrame) -> DataFrame:
    """Per shard: byte-level facts (BOM, NUL bytes, UTF-8 validity, line
    endings, size, digest) and header facts (column count, fingerprint)."""
    return shards.select("file_name", "entity", "content").mapInPandas(_stats_batches, STATS_SCHEMA)


def read_shard_files(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Shard files on storage as (file_name, entity, modified_at, content)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.lit(entity).alias("entity"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


# ---------------------------------------------------------------------------
# Typed loads
# ---------------------------------------------------------------------------


def field(name: str):
    """The value of header column ``name`` in a record ('' as NULL)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    v = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
    return F.when(v != "", v)


def iso_timestamp(c):
    """ISO 8601 text as a timestamp (no zone means UTC), NULL when it does not parse."""
    return F.when(c.rlike(_ISO), F.try_to_timestamp(F.translate(c, " ", "T"), F.lit(_ISO_FORMAT)))


def split_records(records: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Data records of the right width, and the quarantined wrong-width ones."""
    data = records.filter(F.col("line") > 1)
    width = F.size("header")
    good = data.filter(F.col("n_fields") == width)
    bad = data.filter(F.col("n_fields") != width).select(
        F.col("file_name").alias("FileName"), F.col("line").alias("Line"), F.col("n_fields").alias("Fields"),
        width.alias("Expected"),
    )
    return good.filter(field(key).isNotNull()), bad


def _first_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    order = F.struct("file_name", "line")
    return df.groupBy(key).agg(*[F.min_by(F.col(c), order).alias(c) for c in cols if c != key]).select(*cols)


# Warehouse column types of the two exported tables, in table order.
CONTACT_TYPES = {c: "string" for c in CONTACT_COLUMNS} | {
    "DateOfBirth": "date", "DateAddedUtc": "timestamp", "DateUpdatedUtc": "timestamp", "ExtractedAtUtc": "timestamp",
}
MESSAGE_TYPES = {c: "string" for c in MESSAGE_COLUMNS} | {
    "HasAttachment": "boolean", "DateAddedUtc": "timestamp", "ExtractedAtUtc": "timestamp",
}


def coerce(value, dtype: str):
    """CSV text to a warehouse type: empty is NULL; a bit only from 1 or 0;
    integers, decimals, ISO timestamps and yyyy-MM-dd dates that do not
    parse are NULL; text is kept as written."""
    v = F.when(value != "", value)
    if dtype == "string":
        return v
    if dtype == "boolean":
        return F.when(v == "1", F.lit(True)).when(v == "0", F.lit(False))
    if dtype == "timestamp":
        return iso_timestamp(v)
    if dtype == "date":
        return F.when(v.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(v, F.lit("yyyy-MM-dd")).cast("date"))
    if dtype in ("int", "bigint"):
        return F.when(v.rlike("^[+-]?[0-9]+$"), v.try_cast(dtype))
    return v.try_cast(dtype)


def coerce_types(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """Typed columns, by header name, from parsed CSV records."""
    return records.select("file_name", "line", *[coerce(field(c), t).alias(c) for c, t in types.items()])


def load_contacts(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed Contacts from exported shards (first record per id wins) and the
    quarantined wrong-width records."""
    good, bad = split_records(records.filter(F.col("entity") == "Contacts"), "ContactId")
    return _first_per_key(coerce_types(good, CONTACT_TYPES), "ContactId", CONTACT_COLUMNS), bad


def load_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed Messages from exported shards (first record per id wins) and the
    quarantined wrong-width records."""
    good, bad = split_records(records.filter(F.col("entity") == "ConversationMessages"), "MessageId")
    return _first_per_key(coerce_types(good, MESSAGE_TYPES), "MessageId", MESSAGE_COLUMNS), bad


def load_table(records: DataFrame, entity: str, warehouse_dir: str, name: str) -> DataFrame:
    """Replace the warehouse table with an entity's exported records (truncate and load).

    Wrong-width records are kept beside it with file and line, and a report counts
    the records ``Loaded`` and ``Skipped``, the latter also by reason. Returns the
    table read back."""
    spark, root, key = records.sparkSession, warehouse_dir.rstrip("/"), ENTITY_KEYS[entity]
    loaded, quarantined = (load_contacts if entity == "Contacts" else load_messages)(records)
    loaded.write.mode("overwrite").parquet(f"{root}/{name}")
    quarantined.write.mode("overwrite").parquet(f"{root}/_quarantine/{name}")
    table = spark.read.parquet(f"{root}/{name}")
    fits = F.col("n_fields") == F.size("header")
    found = records.filter((F.col("entity") == entity) & (F.col("line") > 1)).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~fits).alias("width"), F.count_if(fits & field(key).isNull()).alias("empty")
    ).first()
    n = table.count()
    counts = [(n, found.records - n, found.width, found.empty, found.records - n - found.width - found.empty)]
    report = spark.createDataFrame(counts, "Loaded long, Skipped long, WrongWidth long, EmptyKey long, Repeated long")
    report.coalesce(1).write.mode("overwrite").json(f"{root}/_reports/{name}_load_counts")
    return table


# ---------------------------------------------------------------------------
# Export
# ---------------------------------------------------------------------------


def csv_text(df: DataFrame) -> DataFrame:
    """Every column as its CSV text: booleans 1/0, timestamps
    yyyy-MM-ddTHH:mm:ss.SSSZ in UTC, dates yyyy-MM-dd, NULL as NULL."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType.typeName()
        if t == "boolean":
            c = F.when(c, F.lit("1")).when(~c, F.lit("0"))
        elif t == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
        elif t == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def write_csv_shards(df: DataFrame, path: str, shard_size: int = 5000) -> None:
    """Write ``df`` as CSV shards: UTF-8, one BOM and one header per file,
    CRLF line ends, fields quoted only when they hold a comma, quote, CR or
    LF (quotes doubled), NULL as an empty field, at most ``shard_size`` rows
    per file (0: a single file).  A rerun replaces the folder's files."""
    text = csv_text(df)
    first = text.columns[0]
    text = text.withColumnRenamed(first, BOM + first)
    if shard_size == 0:
        # One file was asked for (small dimension tables only).
        text = text.coalesce(1)
    writer = (
        text.write.mode("overwrite")
        .option("header", True)
        .option("lineSep", "\r\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("quoteAll", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )
    if shard_size > 0:
        writer = writer.option("maxRecordsPerFile", shard_size)
    writer.csv(path)


def rows_as_written(records: DataFrame, columns: list[str]) -> DataFrame:
    """Data records read back as strings by header name, empty fields NULL."""
    data = records.filter(F.col("line") > 1)
    return data.select(*[field(c).alias(c) for c in columns])
