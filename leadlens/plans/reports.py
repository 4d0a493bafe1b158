"""Parameterised reports: the views re-sorted, filtered and cut for a caller.

Limits are clamped to each report's range and sort keys must come from a
fixed list, so a caller can never ask for an unbounded or arbitrary scan.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.measures import DECAY_LABELS, order_index
from leadlens.functions.ranking import clamp, top_k
from leadlens.plans import views as V
from leadlens.plans.tables import CrmTables

AGENT_SORT_KEYS = [
    "OppsWon", "OppsLost", "OppsTotal", "PipelineValueWon", "PipelineValueOpen",
    "LeadsAssigned", "LeadsLast30", "MsgsOutbound", "ReplyRatePct", "ApptsBooked",
]
SOURCE_SORT_KEYS = [
    "LeadsTotal", "PipelineValueWon", "LeadsLast30", "OppsWon", "WinRatePct", "EngagedPct", "AvgValuePerLead",
]
TAG_SORT_KEYS = ["Contacts", "EngagedContacts", "OppsContacts", "WonOpps", "WonValue", "EngagedPct", "WinPct"]

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _check_key(order_by: str, allowed: list[str]) -> str:
    if order_by not in allowed:
        raise ValueError(f"order_by must be one of {', '.join(allowed)}; got {order_by!r}")
    return order_by


def _check_date(value: str | None, name: str) -> str | None:
    if value is None:
        return None
    if not isinstance(value, str) or not _ISO_DATE.match(value):
        raise ValueError(f"{name} must be an ISO date yyyy-MM-dd; got {value!r}")
    datetime.strptime(value, "%Y-%m-%d")
    return value


def top_agents(
    t: CrmTables, order_by: str = "OppsWon", limit: int = 20, as_of: str | datetime | None = None
) -> DataFrame:
    """Agent leaderboard with names, sorted by a chosen measure."""
    key = _check_key(order_by, AGENT_SORT_KEYS)
    board = V.agent_leaderboard(t, as_of).join(
        t.users.select("UserId", F.col("FullName").alias("Agent")), "UserId", "left"
    )
    out = board.select(
        "Agent", "UserId", "LeadsAssigned", "LeadsLast30", "MsgsOutbound", "ReplyRatePct",
        "OppsTotal", "OppsWon", "OppsLost", "PipelineValueOpen", "PipelineValueWon",
        F.col(key).alias("_key"),
    )
    return top_k(out, clamp(limit, 1, 100, 20), F.desc("_key"), F.asc("UserId")).drop("_key")


def top_sources(
    t: CrmTables,
    order_by: str = "LeadsTotal",
    limit: int = 25,
    min_leads: int = 0,
    as_of: str | datetime | None = None,
) -> DataFrame:
    """Lead sources above a size floor, sorted by a chosen measure."""
    key = _check_key(order_by, SOURCE_SORT_KEYS)
    roi = V.lead_source_roi(t, as_of).filter(F.col("LeadsTotal") >= max(0, int(min_leads or 0)))
    out = roi.select(
        "LeadSource", "LeadsTotal", "LeadsLast30", "EngagedContacts", "OppsCreatedContacts", "OppsWon",
        "PipelineValueWon", "AvgValuePerLead", "WinRatePct", "EngagedPct", F.col(key).alias("_key"),
    )
    return top_k(out, clamp(limit, 1, 200, 25), F.desc("_key"), F.asc("LeadSource")).drop("_key")


def funnel_report(
    t: CrmTables,
    since: str | None = None,
    until: str | None = None,
    source: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Daily funnel rows in an inclusive date range, optionally one source."""
    since, until = _check_date(since, "since"), _check_date(until, "until")
    f = V.daily_lead_funnel(t)
    if since is not None:
        f = f.filter(F.col("LeadDate") >= F.lit(since).cast("date"))
    if until is not None:
        f = f.filter(F.col("LeadDate") <= F.lit(until).cast("date"))
    if source is not None:
        f = f.filter(F.col("LeadSource") == source)
    out = f.select(
        "LeadDate", "LeadSource", "LeadsCreated", "EngagedContacts", "ApptsBooked", "OppsCreated",
        "OppsWon", "EngagedPct", "BookedPct", "WonPct",
    )
    return top_k(out, clamp(limit, 1, 500, 100), F.desc("LeadDate"), F.desc("LeadsCreated"), F.asc("LeadSource"))


def cohort_report(t: CrmTables, weeks: int = 12) -> DataFrame:
    """The most recent weekly cohorts, newest first."""
    c = V.funnel_cohort(t).select(
        "LeadWeek", "LeadsInCohort", "Engaged_7d", "Engaged_30d", "Booked_30d", "Opp_30d", "Opp_90d",
        "Won_30d", "Won_90d", "Engaged_7d_Pct", "Won_90d_Pct",
    )
    return top_k(c, clamp(weeks, 1, 104, 12), F.desc("LeadWeek"))


def response_time_summary(t: CrmTables) -> DataFrame:
    """Per first-response bucket: conversations and mean, min, max seconds."""
    r = V.response_time(t)
    g = r.groupBy("ResponseBucket").agg(
        F.count(F.lit(1)).alias("Conversations"),
        F.sum("ResponseSeconds").alias("_sum"),
        F.count("ResponseSeconds").alias("_n"),
        F.min("ResponseSeconds").cast("long").alias("MinSeconds"),
        F.max("ResponseSeconds").cast("long").alias("MaxSeconds"),
    )
    avg = F.when(F.col("_n") > 0, F.expr("cast(_sum div _n as bigint)"))
    return g.select("ResponseBucket", "Conversations", avg.alias("AvgSeconds"), "MinSeconds", "MaxSeconds").orderBy(
        F.asc_nulls_first("AvgSeconds"), "ResponseBucket"
    )


def busiest_slots(t: CrmTables, direction: str | None = None, limit: int = 50) -> DataFrame:
    """The busiest weekday-hour slots, optionally for one direction."""
    h = V.message_heatmap(t)
    if direction is not None:
        h = h.filter(F.col("Direction") == direction.strip().lower())
    g = h.groupBy("Direction", "DayOfWeek", "HourOfDay").agg(F.sum("MsgCount").cast("long").alias("MsgCount"))
    return top_k(g, clamp(limit, 1, 500, 50), F.desc("MsgCount"), "Direction", "DayOfWeek", "HourOfDay")


def top_tags(t: CrmTables, order_by: str = "Contacts", limit: int = 25) -> DataFrame:
    """Tag engagement sorted by a chosen measure."""
    key = _check_key(order_by, TAG_SORT_KEYS)
    e = V.tag_engagement(t).withColumn("_key", F.col(key))
    return top_k(e, clamp(limit, 1, 200, 25), F.desc("_key"), F.asc("TagSlug")).drop("_key")


def activity_decay_summary(t: CrmTables, as_of: str | datetime | None = None) -> DataFrame:
    """Contacts and day range per freshness bucket, in bucket order."""
    d = V.activity_decay(t, as_of)
    g = d.groupBy("DecayBucket").agg(
        F.count(F.lit(1)).alias("Contacts"),
        F.min("DaysSinceActivity").alias("MinDays"),
        F.max("DaysSinceActivity").alias("MaxDays"),
    )
    return g.orderBy(order_index(F.col("DecayBucket"), DECAY_LABELS)).select("DecayBucket", "Contacts", "MinDays", "MaxDays")


def find_contact(t: CrmTables, query: str = "a", limit: int = 10) -> DataFrame:
    """Contacts whose name, email or phone contains ``query`` (ignoring case;
    '%' and '_' inside it stay wildcards), newest first, with their agent."""
    text = (query or "").strip().replace("\\", "\\\\")  # a backslash stands for itself
    pattern = f"%{text}%"
    c = t.contacts.filter(
        F.col("FullName").ilike(pattern) | F.col("Email").ilike(pattern) | F.col("Phone").ilike(pattern)
    )
    hits = top_k(
        c.select("ContactId", "FullName", "Email", "Phone", "Source", "City", "State", "AssignedToUserId", "DateAddedUtc"),
        clamp(limit, 1, 100, 10),
        F.desc_nulls_last("DateAddedUtc"),
        F.asc("ContactId"),
    )
    agents = t.users.select(F.col("UserId").alias("AssignedToUserId"), F.col("FullName").alias("Agent"))
    return hits.join(agents, "AssignedToUserId", "left").select(
        "ContactId", "FullName", "Email", "Phone", "Source", "City", "State", "Agent", "DateAddedUtc"
    ).orderBy(F.desc_nulls_last("DateAddedUtc"), "ContactId")


def recent_conversations(t: CrmTables, limit: int = 10) -> DataFrame:
    """The most recently active conversations."""
    c = t.conversations.select(
        "ConversationId", "ContactName", "ContactEmail", "ContactPhone", "LastMessageDirection",
        "LastMessageType", "LastMessageDateUtc", "LastMessageBody",
    )
    return top_k(c, clamp(limit, 1, 100, 10), F.desc_nulls_last("LastMessageDateUtc"), F.asc("ConversationId"))


def recent_messages(t: CrmTables, limit: int = 20, direction: str | None = None) -> DataFrame:
    """The latest messages, named by the message's own contact."""
    m = t.messages
    if direction is not None:
        m = m.filter(F.lower("Direction") == direction.lower())
    latest = top_k(
        m.select("MessageId", "DateAddedUtc", "Direction", "MessageType", "ContactId", "Body"),
        clamp(limit, 1, 200, 20),
        F.desc_nulls_last("DateAddedUtc"),
        F.asc("MessageId"),
    )
    names = t.contacts.select("ContactId", F.col("FullName").alias("Contact"))
    return latest.join(names, "ContactId", "left").select(
        "MessageId", "DateAddedUtc", "Direction", "MessageType", "Contact", "Body"
    ).orderBy(F.desc_nulls_last("DateAddedUtc"), "MessageId")


def list_boards(t: CrmTables) -> DataFrame:
    """Pipelines by name with their stage and deal counts (empty ones kept)."""
    stages = t.pipeline_stages.groupBy("PipelineId").agg(F.count_distinct("PipelineStageId").alias("s"))
    opps = t.opportunities.groupBy("PipelineId").agg(F.count_distinct("OpportunityId").alias("o"))
    p = t.pipelines.select("PipelineId", "Name").join(stages, "PipelineId", "left").join(opps, "PipelineId", "left")
    return p.groupBy(F.col("Name").alias("Pipeline")).agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("Stages"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("Opportunities"),
    ).orderBy("Pipeline")


def opportunities_by_stage(t: CrmTables, pipeline: str | None = None, status: str | None = None) -> DataFrame:
    """Deal counts and total value per stage, optionally one pipeline and status."""
    from leadlens.plans.executive import _staged

    o = t.opportunities
    if status is not None:
        o = o.filter(F.lower("Status") == status.lower())
    s = _staged(t, o)
    if pipeline is not None:
        s = s.filter(F.col("Pipeline") == pipeline)
    g = s.groupBy("Pipeline", "Stage", "Position").agg(
        F.count(F.lit(1)).alias("Opps"),
        F.sum("MonetaryValue").cast("decimal(28,2)").alias("TotalValue"),
    )
    return g.orderBy("Pipeline", "Position", "Stage")


def recent_opportunities(t: CrmTables, limit: int = 10, status: str | None = None) -> DataFrame:
    """The newest deals with contact, pipeline and stage names."""
    o = t.opportunities
    if status is not None:
        o = o.filter(F.lower("Status") == status.lower())
    latest = top_k(
        o.select("OpportunityId", "Name", "Status", "MonetaryValue", "ContactId", "PipelineId",
                 "PipelineStageId", "DateAddedUtc"),
        clamp(limit, 1, 200, 10),
        F.desc_nulls_last("DateAddedUtc"),
        F.asc("OpportunityId"),
    )
    out = (
        latest.join(t.contacts.select("ContactId", F.col("FullName").alias("Contact")), "ContactId", "left")
        .join(t.pipelines.select("PipelineId", F.col("Name").alias("Pipeline")), "PipelineId", "left")
        .join(t.pipeline_stages.select("PipelineStageId", F.col("Name").alias("Stage")), "PipelineStageId", "left")
    )
    return out.select(
        "OpportunityId", "Name", "Status", "MonetaryValue", "Contact", "Pipeline", "Stage", "DateAddedUtc"
    ).orderBy(F.desc_nulls_last("DateAddedUtc"), "OpportunityId")


def message_types(t: CrmTables, direction: str) -> DataFrame:
    """The distinct message types (NULL included) of one direction."""
    return (
        V.message_heatmap(t)
        .filter(F.col("Direction") == direction.lower())
        .select("MessageType")
        .distinct()
        .orderBy(F.asc_nulls_first("MessageType"))
    )

