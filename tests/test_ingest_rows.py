"""Published rows of every entity, worked out by hand for small made-up records."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from leadlens.operators import normalize as N
from leadlens.sources.landed import RAW_SCHEMAS

SEEN = {1: datetime(2026, 6, 1, 2), 2: datetime(2026, 6, 2, 2), 3: datetime(2026, 6, 3, 2)}


def landed(spark, entity: str, *records: dict):
    """Landed records; ``run`` (default 1), ``file`` and ``pos`` say where each stood."""
    names = RAW_SCHEMAS[entity].names
    rows = []
    for i, r in enumerate(records):
        run = r.pop("run", 1)
        r |= {"run_id": run, "extracted_at": SEEN[run], "landing_file": r.pop("file", "a"), "record_pos": r.pop("pos", i)}
        assert set(r) <= set(names)
        rows.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(rows, RAW_SCHEMAS[entity])


def published(frame, key: str) -> dict:
    """Rows by key, each without its null columns."""
    rows = {r[key]: {n: v for n, v in r.asDict().items() if v is not None and n not in (key, "SourceSystem")} for r in frame.collect()}
    assert all(r.pop("SourceSystemId") == k for k, r in rows.items())
    return rows


def test_contacts(spark):
    raw = landed(
        spark, "contact",
        {"id": " c1 ", "firstName": "Ann", "lastName": "Lee", "email": "OLD@x.io", "run": 1},
        {"id": "c1", "firstName": " Ann ", "lastName": "null", "email": "A@X.io", "phone": "+1 (202) 555", "tags": ["Hot", None, " vip "],
         "dateOfBirth": "1980-02-03T00:00:00Z", "dateAdded": "1767225600", "run": 2, "file": "b"},
        {"id": "c1", "firstName": "Late copy", "run": 2, "file": "c"},
        {"id": "c2", "contactName": "", "firstName": "", "lastName": "Poe", "source": "Zillow", "assignedTo": "u 1", "country": "United States"},
        {"id": "??"}, {"id": None},
    )
    assert published(N.normalize_contacts(raw), "ContactId") == {
        "c1": {"FirstName": "Ann", "FullName": "Ann null", "Email": "a@x.io", "Phone": "+1202555", "Tags": "Hot|vip",
               "DateOfBirth": date(1980, 2, 3), "DateAddedUtc": datetime(2026, 1, 1), "ExtractedAtUtc": SEEN[2]},
        "c2": {"LastName": "Poe", "FullName": "Poe", "Source": "Zillow", "AssignedToUserId": "u1", "Country": "United S", "ExtractedAtUtc": SEEN[1]},
    }


def test_conversations(spark):
    raw = landed(
        spark, "conversation",
        {"id": "v1", "contactId": "c1", "fullName": "", "contactName": "Ann", "unreadCount": "2", "starred": "Yes"},
        {"id": "v2", "contactId": "c2", "unreadCount": "2.7", "starred": "0", "lastMessageDate": "1767225600123"},
        {"id": "v2", "contactId": None, "unreadCount": "0", "run": 3},
    )
    assert published(N.normalize_conversations(raw), "ConversationId") == {
        "v1": {"ContactId": "c1", "ContactName": "Ann", "IsUnread": True, "UnreadCount": 2, "IsStarred": True, "ExtractedAtUtc": SEEN[1]},
        "v2": {"IsUnread": False, "UnreadCount": 0, "ExtractedAtUtc": SEEN[3]},
    }


def test_messages_keep_the_first_record_and_the_parent_of_its_time(spark):
    conversations = landed(
        spark, "conversation", {"id": "v1", "contactId": "old", "locationId": "l1"}, {"id": "v1", "contactId": "new", "run": 3},
    )
    raw = landed(
        spark, "message",
        {"id": "m1", "page_conversation_id": "v1", "direction": " Inbound", "type": "SMS", "body": "hi\nthere", "run": 2},
        {"id": "m1", "page_conversation_id": "v1", "direction": "outbound", "run": 3},
        {"id": "m2", "page_conversation_id": "v1", "conversationId": "v9", "contactId": "own", "messageType": "TYPE_CALL", "type": "SMS", "attachments": ["x"], "run": 3},
        {"id": "m3", "page_conversation_id": "v7", "attachments": []},
    )
    assert published(N.normalize_messages(raw, conversations), "MessageId") == {
        "m1": {"ConversationId": "v1", "ContactId": "old", "LocationId": "l1", "Direction": "Inbound", "MessageType": "SMS", "Body": "hi there",
               "HasAttachment": False, "ExtractedAtUtc": SEEN[2]},
        "m2": {"ConversationId": "v9", "ContactId": "own", "MessageType": "TYPE_CALL", "HasAttachment": True, "ExtractedAtUtc": SEEN[3]},
        "m3": {"ConversationId": "v7", "HasAttachment": False, "ExtractedAtUtc": SEEN[1]},
    }


def test_opportunities(spark):
    raw = landed(
        spark, "opportunity",
        {"id": "o1", "pipelineStageId": "", "stageId": "s1", "contactId": None, "contact": ("c1", "Ann"), "monetaryValue": "1200.75", "status": "Won",
         "createdAt": None, "dateAdded": "2026-01-02", "lastStatusChangeAt": "2026-01-03T04:05:06+01:00"},
        {"id": "o2", "monetaryValue": "1,250", "contactId": "c2", "contact": ("c1", "Ann"), "closedAt": "never"},
    )
    rows = published(N.normalize_opportunities(raw), "OpportunityId")
    assert rows == {
        "o1": {"PipelineStageId": "s1", "ContactId": "c1", "MonetaryValue": 1200, "Status": "Won", "DateAddedUtc": datetime(2026, 1, 2),
               "DateLastStageChangeUtc": datetime(2026, 1, 3, 3, 5, 6), "ExtractedAtUtc": SEEN[1]},
        "o2": {"ContactId": "c2", "ExtractedAtUtc": SEEN[1]},
    }


@pytest.mark.parametrize(("users", "agent"), [
    ('["u1", "u2"]', "u1"), ('[{"id": "u3"}]', "u3"), ('[{"name": "x"}]', "own"), ("[]", "own"), (None, "own"), ("[", "own"), ("[7]", "own"),
])
def test_appointments_take_their_first_user(spark, users, agent):
    raw = landed(spark, "appointment", {"id": "p1", "users": users, "assignedUserId": "own", "appointmentStatus": "", "status": "showed"})
    assert published(N.normalize_appointments(raw), "AppointmentId") == {"p1": {"AssignedToUserId": agent, "AppointmentStatus": "showed", "ExtractedAtUtc": SEEN[1]}}


@pytest.mark.parametrize(("roles", "expected"), [
    ('{"role": "admin", "type": "account"}', ("admin", "account")), ('["agent"]', ("user", "agency")), ('"agent"', ("user", "agency")),
    ("{}", (None, None)), ("[]", (None, None)), (None, (None, None)), ("admin", (None, None)),
])
def test_users_roles(spark, roles, expected):
    raw = landed(spark, "user", {"id": "u1", "name": None, "firstName": "Bo", "lastName": "Ray", "roles": roles, "role": "user", "type": "agency", "deleted": "TRUE"})
    (row,) = N.normalize_users(raw).collect()
    assert (row.Role, row.RoleType) == expected
    assert (row.FullName, row.IsActive) == ("Bo Ray", False)


def test_pipelines_and_stages(spark):
    stage = lambda *values: dict(zip(("id", "name", "position", "order", "showInFunnel", "showInPieChart"), values, strict=True))
    raw = landed(
        spark, "pipeline",
        {"id": "p2", "name": "Buyers", "locationId": "l1", "stages": [stage("s1", "Twice", "9", None, None, None), stage("s2", "Won", "", "0", "true", "no")]},
        {"id": "p1", "name": "Sellers", "stages": [stage("s1", "New", "1", "5", None, None), stage("", "Nameless", None, None, None, None)]},
        {"id": "p3", "name": "Empty"},
    )
    assert {k: r["Name"] for k, r in published(N.normalize_pipelines(raw), "PipelineId").items()} == {"p1": "Sellers", "p2": "Buyers", "p3": "Empty"}
    assert published(N.normalize_pipeline_stages(raw, "main"), "PipelineStageId") == {
        "s1": {"PipelineId": "p1", "LocationId": "main", "Name": "New", "Position": 1, "ExtractedAtUtc": SEEN[1]},
        "s2": {"PipelineId": "p2", "LocationId": "l1", "Name": "Won", "Position": 0, "ShowInFunnel": True, "ShowInPieChart": False, "ExtractedAtUtc": SEEN[1]},
    }


def test_custom_fields(spark):
    raw = landed(spark, "custom_field", {"id": "f1", "fieldKey": "", "key": "contact.budget", "dataType": "TEXT", "position": "50.0", "isRequired": "f"})
    assert published(N.normalize_custom_fields(raw), "CustomFieldId") == {
        "f1": {"FieldKey": "contact.budget", "DataType": "TEXT", "Position": 50, "IsRequired": False, "ExtractedAtUtc": SEEN[1]},
    }
