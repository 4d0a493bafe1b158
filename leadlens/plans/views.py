"""Derived tables and the analytic views.

Every view aggregates each fact table to the grain it joins on *before*
joining (messages to the conversation, then to the contact), so a busy
conversation or a hot tag is collapsed by map-side partial aggregation
instead of travelling through a join.  Nothing here uses a Python UDF.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.clean import clean_text
from leadlens.functions.measures import (
    as_of_datetime,
    days_before,
    decay_bucket,
    lower_is,
    pct,
    response_bucket,
    ts_lit,
    utc_date,
)
from leadlens.plans.tables import CrmTables

SHOWED = ("showed", "confirmed", "completed")
UNKNOWN = "(unknown)"


# ---------------------------------------------------------------------------
# Tag tables
# ---------------------------------------------------------------------------


def contact_tags(contacts: DataFrame) -> DataFrame:
    """ContactTags bridge: one row per distinct (ContactId, TagSlug).

    Tags split on '|', lowercased, spaces stripped at both ends, empty pieces
    dropped.  A narrow transformation: no shuffle.
    """
    slugs = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("Tags"), "\\|"), lambda x: F.trim(F.lower(x))),
            lambda x: x != "",
        )
    )
    return contacts.filter(F.col("Tags").isNotNull()).select(
        "ContactId", F.explode(slugs).alias("TagSlug")
    )


def tag_taxonomy(contacts: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Tags dictionary: one row per TagId (lowercased, every non letter/digit
    as '-', edge dashes removed) with its occurrence count, first spelling
    (ContactId order, then position) and first and last contact dates."""
    pieces = contacts.select(
        "ContactId", "DateAddedUtc", F.posexplode(F.split(F.col("Tags"), "\\|")).alias("pos", "raw")
    )
    named = pieces.select(
        "ContactId", "DateAddedUtc", "pos", clean_text("raw").alias("TagName")
    ).filter(F.col("TagName").isNotNull())
    ids = named.withColumn(
        "TagId",
        F.regexp_replace(
            F.regexp_replace(F.lower("TagName"), "[^\\p{L}\\p{N}]", "-"), "^-+|-+$", ""
        ),
    ).filter(F.col("TagId") != "")
    return ids.groupBy("TagId").agg(
        F.min_by("TagName", F.struct("ContactId", "pos")).alias("TagName"),
        F.count(F.lit(1)).alias("ContactsCount"),
        F.min("DateAddedUtc").alias("FirstSeenAtUtc"),
        F.max("DateAddedUtc").alias("LastSeenAtUtc"),
    ).select(
        "TagId",
        "TagName",
        "ContactsCount",
        "FirstSeenAtUtc",
        "LastSeenAtUtc",
        F.lit("crm").alias("SourceSystem"),
        F.col("TagId").alias("SourceSystemId"),
        ts_lit(as_of_datetime(as_of)).alias("ExtractedAtUtc"),
    )


# ---------------------------------------------------------------------------
# Per-contact milestones shared by the funnel views
# ---------------------------------------------------------------------------


def inbound_by_conversation(messages: DataFrame) -> DataFrame:
    """Per ConversationId with an inbound message: its earliest dated inbound."""
    return (
        messages.filter(lower_is("Direction", "inbound") & F.col("ConversationId").isNotNull())
        .groupBy("ConversationId")
        .agg(F.min("DateAddedUtc").alias("FirstInboundUtc"))
    )


def messages_by_conversation(messages: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Per ConversationId: outbound, inbound, and outbound messages of the last seven days."""
    outbound = lower_is("Direction", "outbound")
    return (
        messages.filter(F.col("ConversationId").isNotNull())
        .groupBy("ConversationId")
        .agg(
            F.count_if(outbound).alias("Outbound"),
            F.count_if(lower_is("Direction", "inbound")).alias("Inbound"),
            F.count_if(outbound & (F.col("DateAddedUtc") >= days_before(as_of, 7))).alias("OutboundLast7"),
        )
    )


def engagement_by_contact(t: CrmTables) -> DataFrame:
    """Contacts with an inbound message in one of their conversations, and
    the earliest dated such message (NULL when none is dated)."""
    conv = t.conversations.select("ConversationId", "ContactId").filter(F.col("ContactId").isNotNull())
    return (
        t.first_inbound
        .join(conv, "ConversationId")
        .groupBy("ContactId")
        .agg(F.min("FirstInboundUtc").alias("FirstEngagedUtc"))
        .withColumn("Engaged", F.lit(True))
    )


def appointments_by_contact(t: CrmTables) -> DataFrame:
    a = t.appointments.filter(F.col("ContactId").isNotNull())
    return a.groupBy("ContactId").agg(
        F.lit(True).alias("HasAppt"),
        F.min("DateAddedUtc").alias("FirstBookedUtc"),
        F.max(lower_is("AppointmentStatus", *SHOWED) & F.col("StartTimeUtc").isNotNull()).alias("Showed"),
        F.max(lower_is("AppointmentStatus", *SHOWED)).alias("ShowedAnyTime"),
    )


def opportunities_by_contact(t: CrmTables) -> DataFrame:
    o = t.opportunities.filter(F.col("ContactId").isNotNull())
    won = lower_is("Status", "won")
    return o.groupBy("ContactId").agg(
        F.lit(True).alias("HasOpp"),
        F.min("DateAddedUtc").alias("FirstOppUtc"),
        F.min(F.when(won, F.col("DateClosedUtc"))).alias("FirstWonUtc"),
        F.max(won).alias("HasWon"),
        F.count_if(won).alias("WonOpps"),
        F.coalesce(F.sum(F.when(won, F.col("MonetaryValue"))), F.lit(0).cast("decimal(28,2)")).alias("WonValue"),
    )


def contact_milestones(t: CrmTables) -> DataFrame:
    """One row per contact with every funnel flag and first-time.

    Each side is pre-aggregated to one row per ContactId, then joined on
    ContactId: all joins share one hash partitioning of the contacts.
    """
    base = t.contacts.select("ContactId", "Source", "AssignedToUserId", "DateAddedUtc")
    m = (
        base.join(engagement_by_contact(t), "ContactId", "left")
        .join(appointments_by_contact(t), "ContactId", "left")
        .join(opportunities_by_contact(t), "ContactId", "left")
    )
    return m.select(
        "ContactId",
        "Source",
        "AssignedToUserId",
        "DateAddedUtc",
        F.coalesce("Engaged", F.lit(False)).alias("Engaged"),
        "FirstEngagedUtc",
        F.coalesce("HasAppt", F.lit(False)).alias("HasAppt"),
        F.col("FirstBookedUtc").isNotNull().alias("BookedDated"),
        "FirstBookedUtc",
        F.coalesce("Showed", F.lit(False)).alias("Showed"),
        F.coalesce("ShowedAnyTime", F.lit(False)).alias("ShowedAnyTime"),
        F.coalesce("HasOpp", F.lit(False)).alias("HasOpp"),
        F.col("FirstOppUtc").isNotNull().alias("OppDated"),
        "FirstOppUtc",
        F.coalesce("HasWon", F.lit(False)).alias("HasWon"),
        F.col("FirstWonUtc").isNotNull().alias("WonClosed"),
        "FirstWonUtc",
        F.coalesce("WonOpps", F.lit(0)).alias("WonOpps"),
        F.coalesce("WonValue", F.lit(0).cast("decimal(28,2)")).alias("WonValue"),
    )


def _source_label(c: str = "Source"):
    return F.coalesce(F.col(c), F.lit(UNKNOWN))


# ---------------------------------------------------------------------------
# Views
# ---------------------------------------------------------------------------


def daily_lead_funnel(t: CrmTables) -> DataFrame:
    """Per lead date and source: leads and how many ever reached each stage."""
    m = t.milestones.filter(F.col("DateAddedUtc").isNotNull())
    g = m.groupBy(utc_date("DateAddedUtc").alias("LeadDate"), _source_label().alias("LeadSource")).agg(
        F.count(F.lit(1)).alias("LeadsCreated"),
        F.count_if("Engaged").alias("EngagedContacts"),
        F.count_if("BookedDated").alias("ApptsBooked"),
        F.count_if("Showed").alias("ApptsShowed"),
        F.count_if("OppDated").alias("OppsCreated"),
        F.count_if("WonClosed").alias("OppsWon"),
    )
    return g.select(
        "*",
        pct("EngagedContacts", "LeadsCreated").alias("EngagedPct"),
        pct("ApptsBooked", "LeadsCreated").alias("BookedPct"),
        pct("OppsWon", "LeadsCreated").alias("WonPct"),
    )


def funnel_cohort(t: CrmTables) -> DataFrame:
    """Weekly (Sunday-start) lead cohorts and stage counts within N days."""
    m = t.milestones.filter(F.col("DateAddedUtc").isNotNull())
    lead_date = utc_date("DateAddedUtc")
    m = m.select(
        F.date_sub(lead_date, F.dayofweek(lead_date) - 1).alias("LeadWeek"),
        F.datediff(F.to_date("FirstEngagedUtc"), lead_date).alias("lag_e"),
        F.datediff(F.to_date("FirstBookedUtc"), lead_date).alias("lag_b"),
        F.datediff(F.to_date("FirstOppUtc"), lead_date).alias("lag_o"),
        F.datediff(F.to_date("FirstWonUtc"), lead_date).alias("lag_w"),
    )

    def within(lag: str, n: int, name: str):
        return F.count_if(F.col(lag) <= n).alias(name)

    g = m.groupBy("LeadWeek").agg(
        F.count(F.lit(1)).alias("LeadsInCohort"),
        within("lag_e", 7, "Engaged_7d"),
        within("lag_e", 30, "Engaged_30d"),
        within("lag_e", 90, "Engaged_90d"),
        within("lag_b", 14, "Booked_14d"),
        within("lag_b", 30, "Booked_30d"),
        within("lag_b", 90, "Booked_90d"),
        within("lag_o", 30, "Opp_30d"),
        within("lag_o", 90, "Opp_90d"),
        within("lag_w", 30, "Won_30d"),
        within("lag_w", 90, "Won_90d"),
    )
    return g.select(
        "*",
        pct("Engaged_7d", "LeadsInCohort").alias("Engaged_7d_Pct"),
        pct("Won_90d", "LeadsInCohort").alias("Won_90d_Pct"),
    )


def lead_source_roi(t: CrmTables, as_of: str | datetime | None = None) -> DataFrame:
    """Per lead source: leads, engagement, bookings, deals, wins, won value."""
    m = t.milestones
    g = m.groupBy(_source_label().alias("LeadSource")).agg(
        F.count(F.lit(1)).alias("LeadsTotal"),
        F.count_if(F.col("DateAddedUtc") >= days_before(as_of, 30)).alias("LeadsLast30"),
        F.count_if("Engaged").alias("EngagedContacts"),
        F.count_if("HasAppt").alias("ApptsBookedContacts"),
        F.count_if("HasOpp").alias("OppsCreatedContacts"),
        F.sum("WonOpps").cast("long").alias("OppsWon"),
        F.sum("WonValue").cast("decimal(28,2)").alias("PipelineValueWon"),
    )
    return g.select(
        "*",
        (F.col("PipelineValueWon").cast("double") / F.col("LeadsTotal")).alias("AvgValuePerLead"),
        pct("OppsWon", "LeadsTotal").alias("WinRatePct"),
        pct("EngagedContacts", "LeadsTotal").alias("EngagedPct"),
    )


def _zero_long():
    return F.lit(0).cast("long")


def agent_leaderboard(t: CrmTables, as_of: str | datetime | None = None) -> DataFrame:
    """Per owner id: leads, messages on their contacts, appointments, deals.

    Four pre-aggregated branches are stacked and summed per UserId in one
    shuffle (instead of a chain of full outer joins).
    """
    since7, since30 = days_before(as_of, 7), days_before(as_of, 30)
    dec0 = F.lit(0).cast("decimal(28,2)")
    measures = [
        "LeadsAssigned", "LeadsLast7", "LeadsLast30", "MsgsOutbound", "MsgsInbound", "MsgsOutLast7",
        "ApptsBooked", "ApptsShowed", "OppsTotal", "OppsWon", "OppsLost",
    ]

    def branch(df: DataFrame, **cols) -> DataFrame:
        out = [F.col("UserId")]
        for name in measures:
            out.append((cols.get(name, _zero_long())).cast("long").alias(name))
        out.append(cols.get("PipelineValueOpen", dec0).cast("decimal(28,2)").alias("PipelineValueOpen"))
        out.append(cols.get("PipelineValueWon", dec0).cast("decimal(28,2)").alias("PipelineValueWon"))
        return df.select(*out)

    owners = t.contacts.filter(F.col("AssignedToUserId").isNotNull())
    leads = owners.groupBy(F.col("AssignedToUserId").alias("UserId")).agg(
        F.count(F.lit(1)).alias("a"),
        F.count_if(F.col("DateAddedUtc") >= since7).alias("b"),
        F.count_if(F.col("DateAddedUtc") >= since30).alias("c"),
    )
    conv_owner = t.conversations.select("ConversationId", "ContactId").join(
        owners.select("ContactId", F.col("AssignedToUserId").alias("UserId")), "ContactId"
    )
    msgs = t.message_counts(as_of).join(conv_owner, "ConversationId").groupBy("UserId").agg(
        F.sum("Outbound").alias("o"), F.sum("Inbound").alias("i"), F.sum("OutboundLast7").alias("o7")
    )
    appts = (
        t.appointments.filter(F.col("AssignedToUserId").isNotNull())
        .groupBy(F.col("AssignedToUserId").alias("UserId"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(lower_is("AppointmentStatus", *SHOWED)).alias("s"))
    )
    status = F.lower("Status")
    opps = (
        t.opportunities.filter(F.col("AssignedToUserId").isNotNull())
        .groupBy(F.col("AssignedToUserId").alias("UserId"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(status == "won").alias("w"),
            F.count_if(status == "lost").alias("l"),
            F.sum(
                F.when(status.isNull() | ~status.isin("won", "lost", "abandoned"), F.col("MonetaryValue"))
            ).alias("vo"),
            F.sum(F.when(status == "won", F.col("MonetaryValue"))).alias("vw"),
        )
    )
    stacked = (
        branch(leads, LeadsAssigned=F.col("a"), LeadsLast7=F.col("b"), LeadsLast30=F.col("c"))
        .unionByName(branch(msgs, MsgsOutbound=F.col("o"), MsgsInbound=F.col("i"), MsgsOutLast7=F.col("o7")))
        .unionByName(branch(appts, ApptsBooked=F.col("n"), ApptsShowed=F.col("s")))
        .unionByName(
            branch(
                opps,
                OppsTotal=F.col("n"),
                OppsWon=F.col("w"),
                OppsLost=F.col("l"),
                PipelineValueOpen=F.coalesce(F.col("vo"), dec0),
                PipelineValueWon=F.coalesce(F.col("vw"), dec0),
            )
        )
    )
    g = stacked.groupBy("UserId").agg(
        *[F.sum(c).cast("long").alias(c) for c in measures],
        F.sum("PipelineValueOpen").cast("decimal(28,2)").alias("PipelineValueOpen"),
        F.sum("PipelineValueWon").cast("decimal(28,2)").alias("PipelineValueWon"),
    )
    return g.select(
        "UserId", "LeadsAssigned", "LeadsLast7", "LeadsLast30", "MsgsOutbound", "MsgsInbound",
        "MsgsOutLast7", pct("MsgsInbound", "MsgsOutbound").alias("ReplyRatePct"), "ApptsBooked",
        "ApptsShowed", "OppsTotal", "OppsWon", "OppsLost", "PipelineValueOpen", "PipelineValueWon",
    )


def first_responses(messages: DataFrame) -> DataFrame:
    """Per ConversationId with a dated inbound message: the first inbound and
    the first outbound strictly after it.

    A conversation may hold a large share of all messages, so its messages never
    meet by its id alone: replies on later days come from the first outbound of
    each day, and single messages are compared only on the day of the inbound.
    """
    dated = messages.filter(F.col("ConversationId").isNotNull() & F.col("DateAddedUtc").isNotNull())
    first_in = (
        dated.filter(lower_is("Direction", "inbound"))
        .groupBy("ConversationId")
        .agg(F.min("DateAddedUtc").alias("FirstInboundUtc"))
    )
    asked = first_in.withColumn("Day", F.to_date("FirstInboundUtc"))
    outbound = dated.filter(lower_is("Direction", "outbound")).select(
        "ConversationId", F.to_date("DateAddedUtc").alias("Day"), F.col("DateAddedUtc").alias("OutUtc")
    )
    same_day = outbound.join(asked, ["ConversationId", "Day"]).filter(F.col("OutUtc") > F.col("FirstInboundUtc"))
    later = (
        outbound.groupBy("ConversationId", "Day")
        .agg(F.min("OutUtc").alias("OutUtc"))
        .join(asked.withColumnRenamed("Day", "AskedDay"), "ConversationId")
        .filter(F.col("Day") > F.col("AskedDay"))
    )
    replies = (
        same_day.select("ConversationId", "OutUtc")
        .unionByName(later.select("ConversationId", "OutUtc"))
        .groupBy("ConversationId")
        .agg(F.min("OutUtc").alias("FirstOutboundAfterUtc"))
    )
    return first_in.join(replies, "ConversationId", "left")


def response_time(t: CrmTables) -> DataFrame:
    """Per conversation: first inbound, first later outbound, seconds, bucket."""
    r = t.first_responses
    conv = t.conversations.select("ConversationId", "LocationId", "ContactId", "ConversationType")
    secs = (F.unix_seconds("FirstOutboundAfterUtc") - F.unix_seconds("FirstInboundUtc")).cast("long")
    return conv.join(r, "ConversationId").select(
        "ConversationId",
        "LocationId",
        "ContactId",
        "ConversationType",
        "FirstInboundUtc",
        "FirstOutboundAfterUtc",
        secs.alias("ResponseSeconds"),
        response_bucket(secs).alias("ResponseBucket"),
    )


def heatmap_slots(messages: DataFrame) -> DataFrame:
    """Dated messages with a direction, by direction, UTC weekday (1 = Sunday), hour and type."""
    return messages.filter(F.col("DateAddedUtc").isNotNull() & F.col("Direction").isNotNull()).select(
        F.lower("Direction").alias("Direction"),
        F.dayofweek("DateAddedUtc").alias("DayOfWeek"),
        F.hour("DateAddedUtc").alias("HourOfDay"),
        "MessageType",
        "ConversationId",
        "ContactId",
    )


def message_heatmap(t: CrmTables) -> DataFrame:
    """Messages by direction, UTC weekday (1 = Sunday), hour and type."""
    return heatmap_slots(t.messages).groupBy("Direction", "DayOfWeek", "HourOfDay", "MessageType").agg(
        F.count(F.lit(1)).alias("MsgCount"),
        F.count_distinct("ConversationId").alias("DistinctConvs"),
        F.count_distinct("ContactId").alias("DistinctContacts"),
    )


def activity_decay(t: CrmTables, as_of: str | datetime | None = None) -> DataFrame:
    """Per contact: latest activity anywhere, days since, and freshness bucket."""
    conv = (
        t.conversations.filter(F.col("ContactId").isNotNull())
        .groupBy("ContactId")
        .agg(F.max("LastMessageDateUtc").alias("c"))
    )
    opp = (
        t.opportunities.filter(F.col("ContactId").isNotNull())
        .groupBy("ContactId")
        .agg(F.max(F.coalesce("DateUpdatedUtc", "DateAddedUtc")).alias("o"))
    )
    appt = (
        t.appointments.filter(F.col("ContactId").isNotNull())
        .groupBy("ContactId")
        .agg(F.max("StartTimeUtc").alias("a"))
    )
    m = (
        t.contacts.select("ContactId", "AssignedToUserId", "Source", "DateUpdatedUtc")
        .join(conv, "ContactId", "left")
        .join(opp, "ContactId", "left")
        .join(appt, "ContactId", "left")
    )
    last = F.greatest("DateUpdatedUtc", "c", "o", "a")
    days = F.datediff(F.to_date(ts_lit(as_of_datetime(as_of))), F.to_date(last))
    return m.select(
        "ContactId",
        "AssignedToUserId",
        "Source",
        last.alias("LastActivityUtc"),
        days.alias("DaysSinceActivity"),
        decay_bucket(days).alias("DecayBucket"),
    )


def tag_engagement(t: CrmTables) -> DataFrame:
    """Per tag slug: contacts, engaged, with deals, won deals and value."""
    m = t.milestones.select("ContactId", "Engaged", "HasOpp", "WonOpps", "WonValue")
    g = t.contact_tags.join(m, "ContactId").groupBy("TagSlug").agg(
        F.count(F.lit(1)).alias("Contacts"),
        F.count_if("Engaged").alias("EngagedContacts"),
        F.count_if("HasOpp").alias("OppsContacts"),
        F.sum("WonOpps").cast("long").alias("WonOpps"),
        F.sum("WonValue").cast("decimal(28,2)").alias("WonValue"),
    )
    return g.select(
        "*",
        pct("EngagedContacts", "Contacts").alias("EngagedPct"),
        pct("WonOpps", "Contacts").alias("WinPct"),
    )

