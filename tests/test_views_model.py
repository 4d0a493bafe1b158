"""The analytic views equal a plain pandas computation over the published tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pandas as pd
import pytest

from leadlens.plans import views as V
from leadlens.plans.tables import CrmTables

AS_OF = datetime(2026, 6, 30, 2, 0, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def world(spark, data_root):
    t = CrmTables(spark, f"{data_root}/sf0.01")

    def plain(v):
        if isinstance(v, datetime):
            return v.replace(tzinfo=timezone.utc)
        return int(v) if isinstance(v, Decimal) else v

    def frame(table) -> pd.DataFrame:
        return pd.DataFrame([{n: plain(v) for n, v in r.asDict().items()} for r in table.collect()])

    return t, {n: frame(getattr(t, n)) for n in ("contacts", "conversations", "messages", "opportunities", "appointments")}


def _d(ts):
    return None if ts is None or (isinstance(ts, float) and math.isnan(ts)) else ts.date()


def _isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def _low(v):
    return None if _isnull(v) else v.lower()


def engaged_set(m):
    inbound = {c for c, d in zip(m["messages"]["ConversationId"], m["messages"]["Direction"]) if _low(d) == "inbound"}
    conv = m["conversations"]
    return {ct for cid, ct in zip(conv["ConversationId"], conv["ContactId"]) if cid in inbound and not _isnull(ct)}


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) < 1e-9
    return a == b


def test_daily_lead_funnel(world):
    t, m = world
    engaged = engaged_set(m)
    appts, opps = m["appointments"], m["opportunities"]
    booked = {c for c, d in zip(appts["ContactId"], appts["DateAddedUtc"]) if not _isnull(d)}
    showed = {
        c for c, s, st in zip(appts["ContactId"], appts["AppointmentStatus"], appts["StartTimeUtc"])
        if _low(s) in ("showed", "confirmed", "completed") and not _isnull(st)
    }
    opp = {c for c, d in zip(opps["ContactId"], opps["DateAddedUtc"]) if not _isnull(d)}
    won = {
        c for c, s, d in zip(opps["ContactId"], opps["Status"], opps["DateClosedUtc"])
        if _low(s) == "won" and not _isnull(d)
    }
    exp: dict = {}
    for c, added, src in zip(m["contacts"]["ContactId"], m["contacts"]["DateAddedUtc"], m["contacts"]["Source"]):
        if _isnull(added):
            continue
        k = (added.date(), "(unknown)" if _isnull(src) else src)
        e = exp.setdefault(k, [0, 0, 0, 0, 0, 0])
        for i, s in enumerate([None, engaged, booked, showed, opp, won]):
            e[i] += 1 if s is None or c in s else 0
    got = _rows(V.daily_lead_funnel(t), ["LeadDate", "LeadSource"])
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        assert [g["LeadsCreated"], g["EngagedContacts"], g["ApptsBooked"], g["ApptsShowed"], g["OppsCreated"], g["OppsWon"]] == e
        assert _close(g["EngagedPct"], 100.0 * e[1] / e[0])


def test_response_time(world):
    t, m = world
    msgs = m["messages"]
    per: dict = {}
    for cid, d, ts in zip(msgs["ConversationId"], msgs["Direction"], msgs["DateAddedUtc"]):
        if _isnull(cid) or _isnull(ts):
            continue
        per.setdefault(cid, []).append((_low(d), ts))
    exp = {}
    conv = set(m["conversations"]["ConversationId"])
    for cid, events in per.items():
        ins = [ts for d, ts in events if d == "inbound"]
        if not ins or cid not in conv:
            continue
        first = min(ins)
        outs = [ts for d, ts in events if d == "outbound" and ts > first]
        reply = min(outs) if outs else None
        secs = None if reply is None else int(reply.timestamp() // 1) - int(first.timestamp() // 1)
        exp[cid] = (first, reply, secs)
    got = _rows(V.response_time(t), ["ConversationId"])
    assert set(k[0] for k in got) == set(exp)
    for cid, (first, reply, secs) in exp.items():
        g = got[(cid,)]
        assert g["ResponseSeconds"] == secs
        if secs is None:
            assert g["ResponseBucket"] == "no_reply"


def test_activity_decay(world):
    t, m = world
    last: dict = {}

    def bump(c, ts):
        if _isnull(c) or _isnull(ts):
            return
        last[c] = max(last.get(c, ts), ts)

    for c, ts in zip(m["contacts"]["ContactId"], m["contacts"]["DateUpdatedUtc"]):
        bump(c, ts)
    for c, ts in zip(m["conversations"]["ContactId"], m["conversations"]["LastMessageDateUtc"]):
        bump(c, ts)
    o = m["opportunities"]
    for c, u, a in zip(o["ContactId"], o["DateUpdatedUtc"], o["DateAddedUtc"]):
        bump(c, a if _isnull(u) else u)
    for c, ts in zip(m["appointments"]["ContactId"], m["appointments"]["StartTimeUtc"]):
        bump(c, ts)
    got = _rows(V.activity_decay(t), ["ContactId"])
    for c in m["contacts"]["ContactId"]:
        g = got[(c,)]
        ts = last.get(c)
        if ts is None:
            assert g["DecayBucket"] == "NoActivity" and g["DaysSinceActivity"] is None
            continue
        days = (AS_OF.date() - ts.date()).days
        assert g["DaysSinceActivity"] == days
        exp = "Hot" if days <= 7 else "Warm" if days <= 30 else "Cooling" if days <= 90 else "Cold" if days <= 180 else "Dormant"
        assert g["DecayBucket"] == exp


def test_tag_engagement_and_bridge(world):
    t, m = world
    engaged = engaged_set(m)
    bridge = set()
    for c, tags in zip(m["contacts"]["ContactId"], m["contacts"]["Tags"]):
        if _isnull(tags):
            continue
        for piece in tags.split("|"):
            slug = piece.lower().strip(" ")
            if slug:
                bridge.add((c, slug))
    got_bridge = {(r.ContactId, r.TagSlug) for r in t.contact_tags.collect()}
    assert got_bridge == bridge
    o = m["opportunities"]
    won_by: dict = {}
    has_opp = set()
    for c, s in zip(o["ContactId"], o["Status"]):
        if _isnull(c):
            continue
        has_opp.add(c)
        if _low(s) == "won":
            won_by[c] = won_by.get(c, 0) + 1
    exp: dict = {}
    for c, slug in bridge:
        e = exp.setdefault(slug, [0, 0, 0, 0])
        e[0] += 1
        e[1] += c in engaged
        e[2] += c in has_opp
        e[3] += won_by.get(c, 0)
    got = _rows(V.tag_engagement(t), ["TagSlug"])
    assert {k[0] for k in got} == set(exp)
    for slug, e in exp.items():
        g = got[(slug,)]
        assert [g["Contacts"], g["EngagedContacts"], g["OppsContacts"], g["WonOpps"]] == e


def test_funnel_cohort(world):
    t, m = world
    msgs, conv = m["messages"], m["conversations"]
    first_in: dict = {}
    for cid, d, ts in zip(msgs["ConversationId"], msgs["Direction"], msgs["DateAddedUtc"]):
        if _low(d) == "inbound" and not _isnull(ts):
            first_in[cid] = min(first_in.get(cid, ts), ts)
    engaged_at: dict = {}
    for cid, c in zip(conv["ConversationId"], conv["ContactId"]):
        if cid in first_in and not _isnull(c):
            engaged_at[c] = min(engaged_at.get(c, first_in[cid]), first_in[cid])
    exp: dict = {}
    for c, added in zip(m["contacts"]["ContactId"], m["contacts"]["DateAddedUtc"]):
        if _isnull(added):
            continue
        d = added.date()
        week = d - timedelta(days=(d.weekday() + 1) % 7)
        e = exp.setdefault(week, [0, 0])
        e[0] += 1
        if c in engaged_at and (engaged_at[c].date() - d).days <= 7:
            e[1] += 1
    got = _rows(V.funnel_cohort(t), ["LeadWeek"])
    assert {k[0] for k in got} == set(exp)
    for w, e in exp.items():
        g = got[(w,)]
        assert isinstance(w, date) and w.weekday() == 6
        assert [g["LeadsInCohort"], g["Engaged_7d"]] == e


def test_lead_source_roi(world):
    t, m = world
    engaged = engaged_set(m)
    appts = {c for c in m["appointments"]["ContactId"] if not _isnull(c)}
    o = m["opportunities"]
    opp = {c for c in o["ContactId"] if not _isnull(c)}
    won_n: dict = {}
    won_v: dict = {}
    for c, s, v in zip(o["ContactId"], o["Status"], o["MonetaryValue"]):
        if _isnull(c) or _low(s) != "won":
            continue
        won_n[c] = won_n.get(c, 0) + 1
        won_v[c] = won_v.get(c, 0) + (0 if _isnull(v) else int(v))
    since = AS_OF - timedelta(days=30)
    exp: dict = {}
    for c, src, added in zip(m["contacts"]["ContactId"], m["contacts"]["Source"], m["contacts"]["DateAddedUtc"]):
        e = exp.setdefault("(unknown)" if _isnull(src) else src, [0, 0, 0, 0, 0, 0, 0])
        e[0] += 1
        e[1] += (not _isnull(added)) and added >= since
        e[2] += c in engaged
        e[3] += c in appts
        e[4] += c in opp
        e[5] += won_n.get(c, 0)
        e[6] += won_v.get(c, 0)
    got = _rows(V.lead_source_roi(t), ["LeadSource"])
    assert {k[0] for k in got} == set(exp)
    for src, e in exp.items():
        g = got[(src,)]
        assert [g["LeadsTotal"], g["LeadsLast30"], g["EngagedContacts"], g["ApptsBookedContacts"],
                g["OppsCreatedContacts"], g["OppsWon"], int(g["PipelineValueWon"])] == e
        assert _close(g["WinRatePct"], 100.0 * e[5] / e[0])


def test_agent_leaderboard(world):
    t, m = world
    since7 = AS_OF - timedelta(days=7)
    exp: dict = {}

    def row(u):
        return exp.setdefault(u, {"LeadsAssigned": 0, "LeadsLast7": 0, "MsgsOutbound": 0, "MsgsInbound": 0,
                                  "MsgsOutLast7": 0, "ApptsBooked": 0, "OppsTotal": 0, "OppsWon": 0, "PipelineValueOpen": 0})

    owner = {}
    for c, u, added in zip(m["contacts"]["ContactId"], m["contacts"]["AssignedToUserId"], m["contacts"]["DateAddedUtc"]):
        if _isnull(u):
            continue
        owner[c] = u
        r = row(u)
        r["LeadsAssigned"] += 1
        r["LeadsLast7"] += (not _isnull(added)) and added >= since7
    conv_owner = {cid: owner[c] for cid, c in zip(m["conversations"]["ConversationId"], m["conversations"]["ContactId"]) if c in owner}
    for cid, d, ts in zip(m["messages"]["ConversationId"], m["messages"]["Direction"], m["messages"]["DateAddedUtc"]):
        if cid not in conv_owner:
            continue
        r = row(conv_owner[cid])
        if _low(d) == "outbound":
            r["MsgsOutbound"] += 1
            r["MsgsOutLast7"] += (not _isnull(ts)) and ts >= since7
        elif _low(d) == "inbound":
            r["MsgsInbound"] += 1
    for u in m["appointments"]["AssignedToUserId"]:
        if not _isnull(u):
            row(u)["ApptsBooked"] += 1
    o = m["opportunities"]
    for u, s, v in zip(o["AssignedToUserId"], o["Status"], o["MonetaryValue"]):
        if _isnull(u):
            continue
        r = row(u)
        r["OppsTotal"] += 1
        r["OppsWon"] += _low(s) == "won"
        if _low(s) not in ("won", "lost", "abandoned"):
            r["PipelineValueOpen"] += 0 if _isnull(v) else int(v)
    got = _rows(V.agent_leaderboard(t), ["UserId"])
    assert {k[0] for k in got} == set(exp)
    for u, e in exp.items():
        g = got[(u,)]
        assert {k: int(g[k]) for k in e} == e


def test_message_heatmap(world):
    t, m = world
    msgs = m["messages"]
    exp: dict = {}
    for cid, ct, d, ts, mt in zip(msgs["ConversationId"], msgs["ContactId"], msgs["Direction"], msgs["DateAddedUtc"], msgs["MessageType"]):
        if _isnull(ts) or _isnull(d):
            continue
        key = (d.lower(), (ts.weekday() + 1) % 7 + 1, ts.hour, None if _isnull(mt) else mt)
        e = exp.setdefault(key, [0, set(), set()])
        e[0] += 1
        if not _isnull(cid):
            e[1].add(cid)
        if not _isnull(ct):
            e[2].add(ct)
    got = _rows(V.message_heatmap(t), ["Direction", "DayOfWeek", "HourOfDay", "MessageType"])
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        assert (g["MsgCount"], g["DistinctConvs"], g["DistinctContacts"]) == (e[0], len(e[1]), len(e[2]))


def test_tag_taxonomy(world):
    import re
    import unicodedata

    t, m = world
    c = m["contacts"].sort_values("ContactId")
    exp: dict = {}
    for cid, tags, added in zip(c["ContactId"], c["Tags"], c["DateAddedUtc"]):
        if _isnull(tags):
            continue
        for piece in tags.split("|"):
            name = piece.strip()
            if name.lower() in ("", "none", "null", "nan", "undefined"):
                continue
            tag_id = re.sub(r"^-+|-+$", "", "".join(ch if ch.isalnum() else "-" for ch in name.lower()))
            if not tag_id:
                continue
            e = exp.setdefault(tag_id, [name, 0, None, None])
            e[1] += 1
            if not _isnull(added):
                e[2] = added if e[2] is None else min(e[2], added)
                e[3] = added if e[3] is None else max(e[3], added)
    assert unicodedata.is_normalized("NFC", "".join(exp))
    got = _rows(V.tag_taxonomy(t.contacts), ["TagId"])
    assert {k[0] for k in got} == set(exp)
    for k, e in exp.items():
        g = got[(k,)]
        assert (g["TagName"], g["ContactsCount"]) == (e[0], e[1])


def test_response_distribution_and_percentiles(world):
    from leadlens.plans import profiles as P

    t, m = world
    msgs = m["messages"]
    per: dict = {}
    for cid, d, ts in zip(msgs["ConversationId"], msgs["Direction"], msgs["DateAddedUtc"]):
        if _isnull(cid) or _isnull(ts):
            continue
        per.setdefault(cid, []).append((_low(d), ts))
    since = AS_OF - timedelta(days=30)
    secs = []
    counts = dict.fromkeys(["<1min", "<5min", "<1hr", "<1day", ">=1day", "no_reply"], 0)
    for cid, events in per.items():
        ins = [ts for d, ts in events if d == "inbound"]
        if not ins or min(ins) < since:
            continue
        first = min(ins)
        outs = [ts for d, ts in events if d == "outbound" and ts > first]
        if not outs:
            counts["no_reply"] += 1
            continue
        s = int((min(outs) - first).total_seconds() // 1)
        secs.append(s)
        label = "<1min" if s < 60 else "<5min" if s < 300 else "<1hr" if s < 3600 else "<1day" if s < 86400 else ">=1day"
        counts[label] += 1
    got = {r.ResponseBucket: r.Convs for r in P.response_distribution(t).collect()}
    assert got == counts
    secs.sort()
    n = len(secs)
    row = P.response_percentiles(t).first()
    assert row.Replied == n
    if n:
        assert (row.P50, row.P90, row.P99) == (secs[int(n * 0.5)], secs[int(n * 0.9)], secs[int(n * 0.99)])
