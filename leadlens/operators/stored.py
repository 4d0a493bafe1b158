"""Tables that jobs keep current: immutable folders of rows and a log of commits.

Every change writes a new folder and then one record that lists the folders which make
up the table. Nothing that a reader may hold is changed or replaced, so a crash at any
moment leaves the last published state readable. Upserted rows wait in a folder of their
own, which readers put in place of older rows, so that a small batch never rewrites the
table. Once they are many they are folded in: rows lie in buckets by a hash of the key, and
only the buckets that they touch are rewritten. Appends add a folder.
Counts and audits are taken while the rows are written, not in a pass of their own.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlens.operators.quality import AuditGateError, field_issues
from leadlens.session import scratch_path

#: Buckets of an upserted table. More make a batch of few keys rewrite less.
BUCKETS = 32
#: Up to so many rows, a batch's keys are sent to every part of the table instead of shuffling the table.
SMALL_BATCH = 1_000_000
#: Upserted rows are folded into the table when they are more than this share of it (or ``SMALL_BATCH``).
WAITING_SHARE = 0.25
#: Small batches leave small files; the first fold after every so many versions packs all touched buckets anew.
PACK_EVERY = 10
#: Most columns are ids, which quicker codecs don't shrink.
CODEC = "zstd"


class Merged(NamedTuple):
    """Rows that a merge added, and rows that it replaced."""

    inserted: int = 0
    updated: int = 0


@dataclass(frozen=True)
class Commit:
    """One published state: the batch that made it, the last run it holds, its columns, and rows by folder.

    The ``waiting`` rows of the folder ``newer`` stand in place of rows of the same ``key``
    in the other folders; in ``parts`` it counts for the rows by which it makes the table longer."""

    number: int
    batch: str
    run: int | None
    columns: str
    parts: dict[str, int] = field(default_factory=dict)
    newer: str | None = None
    waiting: int = 0
    key: str | None = None

    def older(self) -> dict[str, int]:
        """The folders that rows are folded into."""
        return {p: n for p, n in self.parts.items() if p != self.newer}


def new_rows(table: DataFrame, batch: DataFrame, key: str, small: bool) -> DataFrame:
    """The rows of a batch whose key a table lacks; for a ``small`` batch the table isn't shuffled."""
    known = table.select(key)
    if small:
        known = F.broadcast(known.join(F.broadcast(batch.select(key)), key, "left_semi"))
    return batch.join(known, key, "left_anti").select(*batch.columns)


def with_replaced(table: DataFrame, batch: DataFrame, key: str, small: bool, pack: bool = False) -> DataFrame:
    """A table's rows with those of a batch in place of rows of the same key, laid out to be written by ``_bucket``.

    For a ``small`` batch, rows that stay go from file to file without a shuffle, unless files are to be packed."""
    replaced = batch.select(key)
    kept = table.join(F.broadcast(replaced) if small else replaced, key, "left_anti").select(*batch.columns)
    by_bucket = F.col("_bucket")
    if small and not pack:
        return kept.unionByName(batch.hint("rebalance", by_bucket))
    return kept.unionByName(batch).hint("rebalance", by_bucket)


def replaced_by(table: DataFrame, newer: DataFrame, key: str, small: bool = True) -> DataFrame:
    """A table's rows with newer ones in place of rows of the same key; for a ``small`` number the table isn't shuffled."""
    keys = newer.select(key)
    return table.join(F.broadcast(keys) if small else keys, key, "left_anti").select(*newer.columns).unionByName(newer)


class StoredTable:
    """A table under ``root``; every change names its batch, and repeating the last batch changes nothing."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS) -> None:
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _file(self, name: str):
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{name}")
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def last(self, number: int | None = None) -> Commit | None:
        """The newest commit, or a certain one; an unreachable store is an error, not an empty table."""
        system, folder = self._file("")
        if not system.exists(folder):
            return None
        numbers = [int(f.getPath().getName()) for f in system.listStatus(folder) if f.getPath().getName().isdigit()]
        if not numbers:
            return None
        stream = system.open(self._file(str(max(numbers) if number is None else number))[1])
        try:
            return Commit(**json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def before(self, batch: str | int) -> DataFrame | None:
        """The table as it was before a batch, whether that is merged by now or not."""
        last = self.last()
        if last and last.batch == str(batch):
            last = self.last(last.number - 1) if last.number else None
        return self._read(last) if last else None

    def added(self, batch: str | int) -> DataFrame | None:
        """The rows that the last append added, if it was this batch and there are any."""
        last = self.last()
        part = f"version={last.number}" if last else ""
        return self._read(last, [part]) if last and last.batch == str(batch) and last.parts.get(part) else None

    def rows(self) -> int:
        """How many rows the table has."""
        last = self.last()
        return sum(last.parts.values()) if last else 0

    def _commit(self, commit: Commit) -> None:
        system, draft = self._file(f"{commit.number}.draft")
        stream = system.create(draft, True)
        stream.write(bytearray(json.dumps(asdict(commit)).encode()))
        stream.close()
        if not system.rename(draft, self._file(str(commit.number))[1]):
            raise RuntimeError(f"{self.root}: another job published version {commit.number}")

    def _read(self, commit: Commit, parts: list[str] | None = None) -> DataFrame:
        """A state, or some of its parts; known columns spare a look into the files."""
        if parts is None and commit.newer:
            return replaced_by(self._read(commit, [*commit.older()]), self._read(commit, [commit.newer]), commit.key)
        columns = StructType.fromJson(json.loads(commit.columns))
        return self.spark.read.schema(columns).parquet(*(f"{self.root}/{p}" for p in (commit.parts if parts is None else parts)))

    def read(self) -> DataFrame | None:
        """The table as last published, or None before anything was."""
        last = self.last()
        return self._read(last) if last else None

    def current_version(self) -> str | None:
        last = self.last()
        return last.batch if last else None

    def last_run(self) -> int | None:
        """The newest extraction run whose records the table holds."""
        last = self.last()
        return last.run if last else None

    def _write(self, rows: DataFrame, path: str, audit: bool, bucketed: bool) -> dict[int, int]:
        """Write rows and return how many there are by bucket (0: without buckets); a failed audit raises."""
        seen = Observation()
        bucket = F.col("_bucket") if bucketed else F.lit(0)
        counts = [F.count_if(bucket == b).alias(str(b)) for b in range(self.buckets if bucketed else 1)]
        issues = field_issues(rows) if audit else F.lit(0)
        writer = rows.withColumn("_issues", issues).observe(seen, F.sum("_issues").alias("issues"), *counts).drop("_issues").write.mode("overwrite").option("compression", CODEC)
        (writer.partitionBy("_bucket") if bucketed else writer).parquet(path)
        found = seen.get
        if found.pop("issues", None):
            raise AuditGateError(f"{self.root}: field values break the cleaning rules; nothing was published")
        return {int(b): n for b, n in found.items()}

    def publish(self, rows: DataFrame, batch: str | int, run: int | None = None, audit: bool = False) -> bool:
        """Replace the whole table."""
        last = self.last()
        if last and last.batch == str(batch):
            return False
        number = last.number + 1 if last else 0
        count = self._write(rows, f"{self.root}/version={number}", audit, False)
        self._commit(Commit(number, str(batch), run, rows.schema.json(), {f"version={number}": count.get(0, 0)}))
        return True

    def append(self, rows: DataFrame, key: str, batch: str | int, run: int | None = None, audit: bool = False) -> Merged:
        """Add the rows whose key the table lacks; what is there never changes."""
        last = self.last()
        if last and last.batch == str(batch):
            return Merged()
        if last:
            rows = new_rows(self._read(last), rows, key, rows.select(key).count() <= SMALL_BATCH)
        number = last.number + 1 if last else 0
        count = self._write(rows, f"{self.root}/version={number}", audit, False).get(0, 0)
        parts = last.parts if last else {}
        parts = {**parts, f"version={number}": count} if count or not parts else parts
        newer = (last.newer, last.waiting, last.key) if last else ()
        self._commit(Commit(number, str(batch), run, rows.schema.json(), parts, *newer))
        return Merged(count)

    def upsert(
        self, rows: DataFrame, key: str, batch: str | int, run: int | None = None, audit: bool = False, written: bool = False
    ) -> Merged:
        """Replace the rows whose key the table has, nulls included, and add the others.

        ``rows`` has each key once. They are written on their own first, as they are read
        several times, unless they come straight from files (``written``)."""
        last = self.last()
        if last and last.batch == str(batch):
            return Merged()
        number = last.number + 1 if last else 0
        folder = f"version={number}"
        named = lambda counts: {f"{folder}/_bucket={b}": n for b, n in counts.items() if n}
        placed = lambda df: df.withColumn("_bucket", self._bucket(key))
        commit = lambda *state: self._commit(Commit(number, str(batch), run, rows.schema.json(), *state))
        if not last or not any(last.parts.values()):
            counts = self._write(placed(rows).hint("rebalance", F.col("_bucket")), f"{self.root}/{folder}", audit, True)
            # A table without rows keeps a folder that tells its columns.
            commit(named(counts) or self._without_rows(rows, folder))
            return Merged(sum(counts.values()))
        if written:
            fresh, given = rows, rows.count()
        else:
            staged = scratch_path(self.spark, "batch")
            given = self._write(rows, staged, audit, False).get(0, 0)
            fresh = self.spark.read.schema(rows.schema).parquet(staged)
        if not given:
            commit(last.parts, last.newer, last.waiting, last.key)
            return Merged()
        older, before = last.older(), sum(last.parts.values())
        few = last.waiting + given <= min(SMALL_BATCH, WAITING_SHARE * before)
        if last.newer:
            waiting = self._read(last, [last.newer])
            fresh = replaced_by(waiting, fresh, key, given <= SMALL_BATCH)
        if few:
            newer = f"{folder}/newer"
            waiting = self._write(fresh.hint("rebalance"), f"{self.root}/{newer}", audit and written, False)[0]
            keys = self.spark.read.schema(rows.select(key).schema).parquet(f"{self.root}/{newer}")
            gone = self._read(last, [*older]).join(F.broadcast(keys), key, "left_semi").count()
            parts = {**older, newer: waiting - gone}
            commit(parts, newer, waiting, key)
        else:
            fresh = placed(fresh)
            touched = {r["_bucket"] for r in fresh.select("_bucket").distinct().collect()}
            old = [p for p in older if "_bucket=" not in p or int(p.rpartition("=")[2]) in touched]
            kept = placed(self._read(last, old)) if old else fresh.limit(0)
            folded = max(int(p.partition("/")[0].removeprefix("version=")) for p in older)
            merged = with_replaced(kept, fresh, key, last.waiting + given <= SMALL_BATCH, pack=number // PACK_EVERY > folded // PACK_EVERY)
            parts = {p: n for p, n in older.items() if p not in old} | named(self._write(merged, f"{self.root}/{folder}", audit and written, True))
            commit(parts)
        inserted = sum(parts.values()) - before
        return Merged(inserted, given - inserted)

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _without_rows(self, rows: DataFrame, folder: str) -> dict[str, int]:
        self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{self.root}/{folder}/none")
        return {f"{folder}/none": 0}
