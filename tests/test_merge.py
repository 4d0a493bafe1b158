"""Stored tables and merges: counts, untouched buckets, audits, crashes, stream restarts."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyarrow.parquet import ParquetFile
from pyspark.sql import functions as F

from leadlens.operators.quality import AuditGateError, field_issues
from leadlens.operators.stored import StoredTable, new_rows, with_replaced
from leadlens.plans.refresh import daily_refresh, merge_runs
from leadlens.plans.tables import CrmTables, PublishedTables
from leadlens.sources.landed import current_rows, read_landed, with_key
from leadlens.streaming.ingest import stream_ingest_messages, stream_upsert_conversations


def _scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="leadlens-test-"), name)


def _sequential(spark, landing: str, entity: str, updates: bool) -> dict:
    """Inserted, updated and skipped records of each run, counted with a set of known ids."""
    records = with_key(read_landed(spark, landing, entity)).select("run_id", "_key").toPandas()
    seen: set = set()
    expected = {}
    for run, part in records.groupby("run_id", sort=True):
        ids = set(part["_key"].dropna())
        inserted, updated = len(ids - seen), len(ids & seen) if updates else 0
        expected[run] = (inserted, updated, len(part) - inserted - updated)
        seen |= ids
    return expected


@pytest.mark.parametrize(("entity", "table"), [("message", "messages"), ("conversation", "conversations"), ("opportunity", "opportunities")])
def test_merging_run_by_run_builds_the_ingested_table(spark, data_root, entity, table):
    t, warehouse = CrmTables(spark, f"{data_root}/sf0.001"), _scratch("warehouse")
    expected = _sequential(spark, t.landing_dir, entity, entity != "message")
    assert {r.RunId: (r.Inserted, r.Updated, r.Skipped) for r in merge_runs(t, entity, warehouse).collect()} == expected
    stored = StoredTable(spark, f"{warehouse}/{table.title()}")
    rows, last = getattr(t, table), stored.last()
    got = stored.read().select(*rows.columns)
    assert sum(last.parts.values()) == got.count() == rows.count() and got.exceptAll(rows).count() == 0
    # A second merge of the same runs inserts and changes nothing.
    again = {r.RunId: (r.Inserted, r.Updated, r.Skipped) for r in merge_runs(t, entity, warehouse).collect()}
    assert again == {run: (0, 0, sum(n)) for run, n in expected.items()} and stored.last() == last


def _rows(frame) -> list[tuple]:
    return sorted((r.k, r.v) for r in frame.collect())


def test_upserts_rewrite_only_the_buckets_they_touch(spark):
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "k string, v int")
    table = StoredTable(spark, _scratch("upserts"), buckets=16)
    assert table.read() is None and table.last_run() is None
    assert table.upsert(rows, "k", "first", 1) == (200, 0)
    before, held = table.last(), table.read()
    change = spark.createDataFrame([("k7", -7), ("new", None)], "k string, v int")
    assert table.upsert(change, "k", "second", 2) == (1, 1)
    assert table.upsert(change, "k", "second", 2) == (0, 0)
    after = table.last()
    assert len(before.parts) == 16 and len(set(after.parts) - set(before.parts)) <= 2 and after.run == 2
    expected = sorted([(f"k{i}", -7 if i == 7 else i) for i in range(200)] + [("new", None)])
    assert _rows(table.read()) == expected
    assert len(_rows(held)) == 200  # who reads the old version still can

    # A crash after the data and before the record leaves the published version as it is.
    change.write.parquet(f"{table.root}/version={after.number + 1}/_bucket=0")
    assert _rows(table.read()) == expected
    assert table.upsert(change.limit(0), "k", "third", 3) == (0, 0) and table.last_run() == 3
    assert table.upsert(change, "k", "fourth", 4) == (0, 2) and _rows(table.read()) == expected


def test_small_upserts_write_their_own_rows_only(spark):
    table = StoredTable(spark, _scratch("upserts"), buckets=4)
    table.upsert(spark.range(100).selectExpr("concat('k', id) k", "int(id) v"), "k", 0)
    expected, written = {f"k{i}": i for i in range(100)}, []
    for run in range(1, 9):  # each changes five old rows and one of the run before, and adds one
        change = {f"k{i}": -run for i in range(5 * run, 5 * run + 5)} | {f"k{5 * run - 1}": run, f"new{run}": run}
        assert table.upsert(spark.createDataFrame([*change.items()], "k string, v int"), "k", run, run) == (1, 6)
        expected |= change
        assert _rows(table.read()) == sorted(expected.items()) and table.rows() == len(expected)
        written.append(sum(ParquetFile(f).metadata.num_rows for f in Path(f"{table.root}/version={run}").rglob("*.parquet")))
    # New rows wait until they are a quarter of the table, and are then folded in.
    assert written[:3] == [7, 13, 19] and max(written) > 100 and sum(n > 50 for n in written) <= 2
    assert table.append(spark.createDataFrame([("k1", 0), ("last", 9)], "k string, v int"), "k", 9) == (1, 0)
    assert _rows(table.read()) == sorted((expected | {"last": 9}).items()) and table.rows() == len(expected) + 1


def test_empty_tables_and_appends(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    table = StoredTable(spark, _scratch("empty"))
    assert table.upsert(rows.limit(0), "k", 1) == (0, 0) and table.read().columns == ["k", "v"]
    assert table.upsert(rows, "k", 2) == (2, 0) and _rows(table.read()) == [("a", 1), ("b", 2)]
    table = StoredTable(spark, _scratch("appends"))
    assert table.append(rows.limit(0), "k", 0) == (0, 0) and table.read().count() == 0
    assert table.append(rows, "k", 1) == (2, 0)
    later = spark.createDataFrame([("b", 20), ("c", 3)], "k string, v int")
    assert table.append(later, "k", 2) == (1, 0) and table.append(later, "k", 2) == (0, 0) and table.append(later, "k", 3) == (0, 0)
    assert _rows(table.read()) == [("a", 1), ("b", 2), ("c", 3)]


def test_failed_audit_publishes_nothing(spark):
    good = spark.createDataFrame([("a", "plain"), ("b", "Café"), ("c", None)], "k string, v string")
    for value in ("tab\there", "line\nbreak", "edge ", "\x01", "Cafe\u0301"):  # made-up values that cleaning would mend
        bad = spark.createDataFrame([("d", "fine"), ("e", value)], "k string, v string")
        table = StoredTable(spark, _scratch("audited"))
        table.publish(good, 1, audit=True)
        for change in (lambda t=table, b=bad: t.publish(b, 2, audit=True), lambda t=table, b=bad: t.upsert(b, "k", 2, audit=True), lambda t=table, b=bad: t.append(b, "k", 2, audit=True)):
            with pytest.raises(AuditGateError):
                change()
            assert table.current_version() == "1" and table.read().count() == 3


def _stage(spark, landing, entity, folder, runs):
    raw = read_landed(spark, landing, entity)
    for run in runs:
        raw.filter(F.col("run_id") == run).coalesce(1).write.mode("overwrite").parquet(f"{folder}/run={run}")


def test_stream_stop_and_restart_equals_batch(spark, data_root):
    landing = f"{data_root}/sf0.001"
    runs = [r[0] for r in read_landed(spark, landing, "message").select("run_id").distinct().orderBy("run_id").collect()]
    half = len(runs) // 2
    for entity in ("message", "conversation"):
        folder, table_root, ckpt = _scratch("runs"), _scratch("table"), _scratch("ckpt")
        _stage(spark, landing, entity, folder, runs[:half])
        path = f"{folder}/run=*"
        if entity == "message":
            conv = read_landed(spark, landing, "conversation")
            stream_ingest_messages(spark, path, conv, table_root, ckpt)
            _stage(spark, landing, entity, folder, runs[half:])
            table = stream_ingest_messages(spark, path, conv, table_root, ckpt)
            stream_ingest_messages(spark, path, conv, table_root, ckpt)
            expected = CrmTables(spark, landing).messages
        else:
            stream_upsert_conversations(spark, path, table_root, ckpt)
            _stage(spark, landing, entity, folder, runs[half:])
            table = stream_upsert_conversations(spark, path, table_root, ckpt)
            stream_upsert_conversations(spark, path, table_root, ckpt)
            expected = CrmTables(spark, landing).conversations
        got = table.read()
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0
        # A new checkpoint reads everything again and loses nothing.
        if entity == "message":
            got = stream_ingest_messages(spark, path, conv, table_root, _scratch("ckpt")).read()
        else:
            got = stream_upsert_conversations(spark, path, table_root, _scratch("ckpt")).read()
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0


def test_refresh_twice_and_after_a_stream(spark, data_root):
    landing, warehouse = f"{data_root}/sf0.001", _scratch("warehouse")
    runs = _scratch("runs")
    _stage(spark, landing, "conversation", runs, [r[0] for r in read_landed(spark, landing, "conversation").select("run_id").distinct().orderBy("run_id").limit(3).collect()])
    stream_upsert_conversations(spark, f"{runs}/run=*", f"{warehouse}/Conversations", _scratch("ckpt"), files_per_batch=10)

    state = lambda: {name: StoredTable(spark, f"{warehouse}/{name}").last() for name in PublishedTables.NAMES.values()}
    first = {r.Name: r.Rows for r in daily_refresh(spark, landing, warehouse).collect()}
    versions = state()
    assert first == {r.Name: r.Rows for r in daily_refresh(spark, landing, warehouse).collect()} and versions == state()
    t, published = CrmTables(spark, landing), PublishedTables(spark, warehouse)
    for attr, name in PublishedTables.NAMES.items():
        expected = getattr(t, attr)
        assert first.get(name, expected.count()) == expected.count()
        assert getattr(published, attr).select(*expected.columns).exceptAll(expected).count() == 0


def test_gate_stops_dirty_shards(spark):
    import pytest

    from leadlens.operators.quality import AuditGateError, audit_gate, enforce_gate

    # A made-up shard whose second row holds a tab.
    content = "ContactId,FullName\r\nc1,Ann\r\nc2,Tab\there\r\n".encode()
    shards = spark.createDataFrame([("a.csv", "Contacts", content)], "file_name string, entity string, content binary")
    with pytest.raises(AuditGateError):
        enforce_gate(audit_gate(shards))
    with pytest.raises(AuditGateError):
        enforce_gate(audit_gate(shards, entity="ConversationMessages"))


def _shuffles(frame) -> int:
    """Shuffles in a frame's plan; broadcasts don't count."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange " in line and "BroadcastExchange" not in line for line in plan.splitlines())


def test_small_batches_do_not_shuffle_the_table(spark):
    path = _scratch("table")
    spark.range(1000).selectExpr("concat('k', id) k", "int(id) v", "int(id % 4) _bucket").write.parquet(path)
    table, batch = spark.read.parquet(path), spark.createDataFrame([("k7", -7, 3), ("new", 1, 0)], "k string, v int, _bucket int")
    assert _shuffles(new_rows(table, batch, "k", small=True)) == 0
    assert _shuffles(with_replaced(table, batch, "k", small=True)) == 1  # the batch itself
    for small in (True, False):
        assert _rows(new_rows(table, batch, "k", small)) == [("new", 1)]
        merged = dict(_rows(with_replaced(table, batch, "k", small)))
        assert len(merged) == 1001 and (merged["k7"], merged["k8"], merged["new"]) == (-7, 8, 1)


def test_choosing_current_rows_ships_the_order_once(spark):
    raw = spark.createDataFrame(
        [("a", "old", 1, "f1", 0), ("a", None, 2, "f2", 1), ("a", "late", 2, "f3", 0), ("b", "only", 1, "f1", 1), (None, "none", 2, "f2", 2)],
        "id string, name string, run_id long, landing_file string, record_pos int",
    )
    latest, first, by_run = current_rows(raw), current_rows(raw, "first"), current_rows(raw, by_run=True)
    assert {(r._key, r.name) for r in latest.collect()} == {("a", None), ("b", "only")}
    assert {(r._key, r.name) for r in first.collect()} == {("a", "old"), ("b", "only")}
    assert {(r._key, r.run_id, r.name) for r in by_run.collect()} == {("a", 1, "old"), ("a", 2, None), ("b", 1, "only")}
    # Every value would carry its own copy of the order columns in an aggregation.
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "min_by" not in plan


def test_audit_looks_closely_at_odd_values_only(spark):
    values = ["plain words", "Caf\u00e9", "", None, "line\n", " edge", "a\tb", "a\x01b", "Cafe\u0301"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r.n for r in rows.select(field_issues(rows).alias("n")).collect()] == [0, 0, 0, 0, 1, 1, 1, 1, 1]
    assert "CASE WHEN" in str(field_issues(rows))


def test_tables_are_stored_small(spark):
    root = _scratch("table")
    StoredTable(spark, root).upsert(spark.range(100).selectExpr("uuid() k"), "k", 1)
    files = list(Path(root).rglob("*.parquet"))
    assert {ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
