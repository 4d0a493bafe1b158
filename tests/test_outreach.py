"""Reach, replies to texts and the landing check against their SQL."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pytest

from leadlens import catalog
from leadlens.operators.quality import VERIFY_LANDING_SQL, verify_landing
from leadlens.plans.outreach import OUTBOUND_TEXT_REPLIES_SQL, REACH_CUBE_SQL, outbound_text_replies, reach_cube
from leadlens.plans.tables import CrmTables


@pytest.fixture(scope="module")
def published(spark, landing, tmp_path_factory):
    """The cleaned tables as files, a handle over them for Spark, and a DuckDB connection that sees them."""
    folder, t, db = tmp_path_factory.mktemp("published"), CrmTables(spark, landing), duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for attr, name in (("contacts", "Contacts"), ("conversations", "Conversations"), ("messages", "Messages")):
        getattr(t, attr).write.parquet(f"{folder}/{name}")
        t.__dict__[attr] = spark.read.parquet(f"{folder}/{name}")
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}/*.parquet'")
    return t, db


def same(found, db, sql: str) -> None:
    columns = ", ".join(f"{c}::TIMESTAMP AS {c}" if kind == "timestamp" else c for c, kind in found.dtypes)
    expected = db.execute(f"SELECT {columns} FROM ({sql})").fetchall()
    plain = lambda row: tuple(round(v, 9) if isinstance(v, float) else v for v in row)
    assert expected
    assert Counter(map(plain, found.collect())) == Counter(map(plain, expected))


def test_reach_cube(published):
    t, db = published
    same(reach_cube(t), db, REACH_CUBE_SQL)


def test_outbound_text_replies(published):
    t, db = published
    same(outbound_text_replies(t), db, OUTBOUND_TEXT_REPLIES_SQL)


def test_replies_at_the_limit(spark):
    """Made-up messages: an answer counts up to the last millisecond, and only if it is later than the text."""
    start, hour = datetime(2026, 6, 1, 23, 30), timedelta(hours=1)
    sent = lambda body, conversation, at: (conversation, body, at, "Outbound")
    heard = lambda conversation, at: (conversation, "ok", at, "inbound")
    rows = [
        sent("exact", "a", start), heard("a", start + 24 * hour), sent("late", "b", start), heard("b", start + 24 * hour + timedelta(milliseconds=1)),
        sent("same time", "c", start), heard("c", start), sent("nobody", None, start), heard(None, start + hour),
        sent("twice", "d", start), sent("twice", "d", start + hour), heard("d", start + 2 * hour), sent("undated", "d", None),
    ]
    t = CrmTables(spark, "")
    t.__dict__["messages"] = spark.createDataFrame(rows, "ConversationId string, Body string, DateAddedUtc timestamp, Direction string")
    found = {r.Body: (r.Sends, r.Conversations, r.Answered) for r in outbound_text_replies(t).collect()}
    assert found == {"exact": (1, 1, 1), "late": (1, 1, 0), "same time": (1, 1, 0), "nobody": (1, 0, 0), "twice": (2, 1, 2)}


def test_verify_landing(spark, landing):
    db = duckdb.connect()
    for path in Path(landing).glob("*.parquet"):
        db.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}{'/*.parquet' if path.is_dir() else ''}'")
    same(catalog.verify_landing(spark, landing), db, VERIFY_LANDING_SQL)


def test_incomplete_and_unlisted_files(spark):
    manifests = spark.createDataFrame(
        [("m1", "contacts", ["a", "a", None], 2), ("m2", "contacts", ["a", "gone"], 2), ("m3", "contacts", [], 0), ("m4", "ghosts", ["a"], 1), ("m5", "contacts", None, 0)],
        "manifest_file string, entity string, files array<string>, claimed_rows long",
    )
    records = spark.createDataFrame([("a", 0), ("a", 1), ("a", 1), ("b", 0)], "landing_file string, record_pos int")
    found = {(r.ManifestFile or r.LandingFile): (r.ClaimedRows, r.LandedRows, r.MissingFiles, r.Complete) for r in verify_landing(manifests, {"contacts": records}).collect()}
    assert found == {
        "m1": (2, 2, 0, True), "m2": (2, 2, 1, False), "m3": (0, 0, 0, True), "m4": (1, 0, 1, False), "m5": (0, 0, 0, True), "b": (None, 1, 0, False),
    }
