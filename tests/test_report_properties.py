"""Cross-checks between reports that must agree by construction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from leadlens.plans import profiles as P
from leadlens.plans.tables import CrmTables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return CrmTables(spark, f"{data_root}/sf0.01")


def test_time_profile_totals(t):
    rows = P.message_time_profile(t).collect()
    assert len(rows) == 31
    hours = sum(r.Messages for r in rows if r.Dimension == "hour")
    days = sum(r.Messages for r in rows if r.Dimension == "weekday")
    dated = t.messages.filter(F.col("DateAddedUtc").isNotNull()).count()
    assert hours == days == dated


def test_board_health_status_sums(t):
    per_pipeline = {
        r.PipelineId: r.n for r in t.opportunities.groupBy("PipelineId").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    status = {}
    for r in P.board_health(t).filter(F.col("Section") == "status").collect():
        status[r.PipelineId] = status.get(r.PipelineId, 0) + r.Opps
    assert status == per_pipeline


def test_funnel_rollup_total_row(t):
    rows = P.funnel_rollup(t).collect()
    total = [r for r in rows if r.IsTotal]
    assert len(total) == 1
    assert total[0].LeadsCreated == sum(r.LeadsCreated for r in rows if not r.IsTotal)


def test_profiles_agree_with_tables(t):
    cp = {(r.Dimension, r.Label): r for r in P.contact_profile(t).collect()}
    assert cp[("summary", "total")].Contacts == t.contacts.count()
    assert sum(1 for k in cp if k[0] == "source") <= 10
    conv = {(r.Dimension, r.Label): r for r in P.conversation_profile(t).collect()}
    assert conv[("summary", "total")].Value == t.conversations.count()
    assert sum(r.Value for k, r in conv.items() if k[0] == "type") == t.conversations.count()
    mp = {(r.Dimension, r.Label): r for r in P.message_profile(t).collect()}
    assert mp[("summary", "total")].Value == t.messages.count()
    assert abs(sum(r.Pct for k, r in mp.items() if k[0] == "direction") - 100.0) < 1e-6
