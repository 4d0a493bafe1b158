"""Masking, paging, backfill selection, contact search and first replies on small rows."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

from leadlens.operators import merge as M
from leadlens.operators.mask import mask_pii
from leadlens.plans.reports import find_contact
from leadlens.plans.views import first_responses


def test_mask_pii(spark):
    # Made-up contact details for the test.
    df = spark.createDataFrame(
        [("c1", "anna.lee@example.test", "+15551234567", "1 Main St", "x" * 100, None),
         ("c2", "a@b", None, "12345", "short", datetime(2026, 1, 1))],
        "ContactId string, Email string, Phone string, Address1 string, Notes string, DateAddedUtc timestamp",
    )
    rows = {r.ContactId: r for r in mask_pii(df).collect()}
    assert rows["c1"].Email == "anna" + "*" * 12
    assert rows["c1"].Phone == "+155" + "*" * 8
    assert rows["c1"].Address1 == "1 Ma" + "*" * 5
    assert rows["c1"].Notes == "x" * 80 + "..."
    assert rows["c2"].Email == "a@b" and rows["c2"].Phone is None and rows["c2"].Address1 == "1234*"
    assert rows["c2"].DateAddedUtc == datetime(2026, 1, 1)


def test_keyset_page(spark):
    t = datetime(2026, 1, 1)
    df = spark.createDataFrame(
        [("b", t), ("a", t), ("c", datetime(2026, 1, 2)), ("z", None)], "ContactId string, DateAddedUtc timestamp"
    )
    assert [r.ContactId for r in M.keyset_page(df, limit=2).collect()] == ["a", "b"]
    assert [r.ContactId for r in M.keyset_page(df, after_ts="2026-01-01T00:00:00Z", after_id="a").collect()] == ["b", "c"]


def test_referenced_users(spark):
    contacts = spark.createDataFrame([("u1",), (None,), ("U1",)], "AssignedToUserId string")
    opps = spark.createDataFrame([("u2",), ("u1",)], "AssignedToUserId string")
    users = spark.createDataFrame([("u1",)], "UserId string")
    got = {r.UserId: r.Resolved for r in M.referenced_users(contacts, opps, users).collect()}
    assert got == {"u1": True, "U1": False, "u2": False}


def test_backfill_window_ranks(spark):
    conv = spark.createDataFrame(
        [("v1", datetime(2026, 6, 29)), ("v2", datetime(2026, 6, 29)), ("v3", datetime(2026, 1, 1)), ("v4", None)],
        "ConversationId string, LastMessageDateUtc timestamp",
    )
    full = [(r.ConversationId, r.Rank) for r in M.backfill_window(conv).orderBy("Rank").collect()]
    assert full == [("v1", 1), ("v2", 2)]
    capped = [(r.ConversationId, r.Rank) for r in M.backfill_window(conv, cap=1).collect()]
    assert capped == [("v1", 1)]


def test_first_reply_of_a_conversation_that_holds_most_messages(spark):
    at = lambda day, second: datetime(2026, 3, day, 12, 0, second)
    busy = [("busy", "outbound", at(1, 0)), ("busy", "inbound", at(2, 10)), ("busy", "outbound", at(2, 10)), ("busy", "inbound", at(2, 30))]
    busy += [("busy", "outbound", at(d, s)) for d in range(2, 20) for s in range(20, 50)]
    others = [
        ("next day", "outbound", at(4, 1)), ("next day", "inbound", at(4, 2)), ("next day", "outbound", at(6, 9)), ("next day", "outbound", at(5, 3)),
        ("silent", "inbound", at(7, 0)), ("silent", "outbound", at(6, 0)),
        ("no inbound", "outbound", at(7, 0)), (None, "inbound", at(7, 0)), ("undated", "inbound", None),
    ]
    messages = spark.createDataFrame(busy + others, "ConversationId string, Direction string, DateAddedUtc timestamp")
    found = {r.ConversationId: (r.FirstInboundUtc, r.FirstOutboundAfterUtc) for r in first_responses(messages).collect()}
    assert found == {"busy": (at(2, 10), at(2, 20)), "next day": (at(4, 2), at(5, 3)), "silent": (at(7, 0), None)}


def test_find_contact_by_backslash_wildcard_and_case(spark):
    names = ["Ann\\Lee", "ANN Lee", "Bob", None]
    rows = [(f"c{i}", n, None, None, None, None, None, "u1" if i == 1 else None, datetime(2026, 1, 1 + i % 2)) for i, n in enumerate(names)]
    columns = ["ContactId", "FullName", "Email", "Phone", "Source", "City", "State", "AssignedToUserId"]
    contacts = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + ", DateAddedUtc timestamp")
    tables = SimpleNamespace(contacts=contacts, users=spark.createDataFrame([("u1", "Agent One")], "UserId string, FullName string"))
    found = lambda text, limit=10: [(r.ContactId, r.Agent) for r in find_contact(tables, text, limit).collect()]
    assert found("\\") == [("c0", None)]
    assert found(" ann_lee ") == [("c1", "Agent One"), ("c0", None)]
    assert found("n%e", 1) == [("c1", "Agent One")]
