"""Profiles and cross-checks: data-base summaries in long form, a funnel
that needs no stage timestamps, first-response distribution and percentiles,
pipeline health and tag extremes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.measures import (
    RESPONSE_LABELS,
    days_before,
    lower_is,
    order_index,
    pct,
    response_bucket,
    utc_date,
)
from leadlens.functions.ranking import top_k, with_global_rank
from leadlens.plans import views as V
from leadlens.plans.tables import CrmTables

UNKNOWN = "(unknown)"


def _labels(spark: SparkSession, values: list[str], name: str) -> DataFrame:
    """A fixed list of display labels (bucket names, slots) to zero-fill on."""
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def _top_labels(df: DataFrame, dimension: str, label: Column, k: int, value_name: str) -> DataFrame:
    g = df.groupBy(label.alias("Label")).agg(F.count(F.lit(1)).alias(value_name))
    return top_k(g, k, F.desc(value_name), F.asc("Label")).select(F.lit(dimension).alias("Dimension"), "*")


def contact_profile(t: CrmTables, k: int = 10) -> DataFrame:
    """Size, date range and most common sources, states and agents."""
    c = t.contacts
    state = F.substring(F.upper("State"), 1, 50)
    s = c.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("Source").alias("distinct_sources"),
        F.count_distinct(F.upper("State")).alias("distinct_states"),
        F.count("AssignedToUserId").alias("assigned_contacts"),
        F.count_distinct("AssignedToUserId").alias("distinct_agents"),
        F.min("DateAddedUtc").alias("FirstAddedUtc"),
        F.max("DateAddedUtc").alias("LastAddedUtc"),
    )
    labels = ["total", "distinct_sources", "distinct_states", "assigned_contacts", "distinct_agents"]
    summary = s.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("Label"), F.col(n).cast("long").alias("Contacts")) for n in labels])
        ).alias("x"),
        "FirstAddedUtc",
        "LastAddedUtc",
    ).select(
        F.lit("summary").alias("Dimension"),
        "x.Label",
        "x.Contacts",
        F.when(F.col("x.Label") == "total", F.col("FirstAddedUtc")).alias("FirstAddedUtc"),
        F.when(F.col("x.Label") == "total", F.col("LastAddedUtc")).alias("LastAddedUtc"),
    )
    none = [F.lit(None).cast("timestamp").alias("FirstAddedUtc"), F.lit(None).cast("timestamp").alias("LastAddedUtc")]
    parts = [
        _top_labels(c, "source", F.coalesce("Source", F.lit(UNKNOWN)), k, "Contacts"),
        _top_labels(c.filter(F.col("State").isNotNull()), "state", state, k, "Contacts"),
        _top_labels(c.filter(F.col("AssignedToUserId").isNotNull()), "agent", F.col("AssignedToUserId"), k, "Contacts"),
    ]
    out = summary
    for p in parts:
        out = out.unionByName(p.select("Dimension", "Label", "Contacts", *none))
    return out


def conversation_profile(t: CrmTables) -> DataFrame:
    """Count, last-message range, unread total, starred count, counts by type."""
    c = t.conversations
    s = c.agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.sum("UnreadCount"), F.lit(0)).cast("long").alias("unread"),
        F.count_if(F.col("IsStarred")).alias("starred"),
        F.min("LastMessageDateUtc").alias("FirstUtc"),
        F.max("LastMessageDateUtc").alias("LastUtc"),
    )
    summary = s.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("Label"), F.col(n).cast("long").alias("Value")) for n in ["total", "unread", "starred"]])
        ).alias("x"),
        "FirstUtc",
        "LastUtc",
    ).select(
        F.lit("summary").alias("Dimension"),
        "x.Label",
        "x.Value",
        F.when(F.col("x.Label") == "total", F.col("FirstUtc")).alias("FirstUtc"),
        F.when(F.col("x.Label") == "total", F.col("LastUtc")).alias("LastUtc"),
    )
    types = c.groupBy(F.coalesce("ConversationType", F.lit(UNKNOWN)).alias("Label")).agg(
        F.count(F.lit(1)).alias("Value")
    ).select(
        F.lit("type").alias("Dimension"), "Label", "Value",
        F.lit(None).cast("timestamp").alias("FirstUtc"), F.lit(None).cast("timestamp").alias("LastUtc"),
    )
    return summary.unionByName(types)


def message_profile(t: CrmTables, k: int = 8) -> DataFrame:
    """Count, range, attachments, share of conversations with an inbound,
    and the direction, type and status mix."""
    m = t.messages
    total = m.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("HasAttachment")).alias("attachments"),
        F.min("DateAddedUtc").alias("FirstUtc"),
        F.max("DateAddedUtc").alias("LastUtc"),
    )
    with_inbound = V.inbound_by_conversation(m).agg(F.count(F.lit(1)).alias("convs_with_inbound"))
    conv_rows = t.conversations.agg(F.count(F.lit(1)).alias("conv_rows"))
    no_ts = F.lit(None).cast("timestamp")
    summary = (
        total.select(F.lit("total").alias("Label"), F.col("total").alias("Value"), F.lit(None).cast("double").alias("Pct"), "FirstUtc", "LastUtc")
        .unionByName(total.select(F.lit("attachments").alias("Label"), F.col("attachments").alias("Value"), F.lit(None).cast("double").alias("Pct"), no_ts.alias("FirstUtc"), no_ts.alias("LastUtc")))
    )
    inbound_row = _one_row_ratio(with_inbound, conv_rows).select(
        F.lit("convs_with_inbound").alias("Label"), "Value", "Pct", no_ts.alias("FirstUtc"), no_ts.alias("LastUtc")
    )
    summary = summary.unionByName(inbound_row).select(F.lit("summary").alias("Dimension"), "*")
    directions = m.groupBy(F.coalesce(F.lower("Direction"), F.lit(UNKNOWN)).alias("Label")).agg(
        F.count(F.lit(1)).alias("Value")
    )
    directions = directions.select(
        F.lit("direction").alias("Dimension"), "Label", "Value",
        pct(F.col("Value"), F.sum("Value").over(_whole())).alias("Pct"),
        no_ts.alias("FirstUtc"), no_ts.alias("LastUtc"),
    )
    parts = [
        _top_labels(m, "type", F.coalesce("MessageType", F.lit(UNKNOWN)), k, "Value"),
        _top_labels(m, "status", F.coalesce("Status", F.lit(UNKNOWN)), k, "Value"),
    ]
    out = summary.unionByName(directions)
    for p in parts:
        out = out.unionByName(
            p.select("Dimension", "Label", "Value", F.lit(None).cast("double").alias("Pct"), no_ts.alias("FirstUtc"), no_ts.alias("LastUtc"))
        )
    return out


def _one_row_ratio(num: DataFrame, den: DataFrame) -> DataFrame:
    """Combine two one-row aggregates (no cross join): stack and sum."""
    stacked = num.select(F.col("convs_with_inbound").alias("n"), F.lit(0).cast("long").alias("d")).unionByName(
        den.select(F.lit(0).cast("long").alias("n"), F.col("conv_rows").alias("d"))
    )
    agg = stacked.agg(F.sum("n").cast("long").alias("Value"), F.sum("d").alias("d"))
    return agg.select("Value", pct(F.col("Value"), F.greatest(F.col("d"), F.lit(1))).alias("Pct"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


def message_time_profile(t: CrmTables) -> DataFrame:
    """Zero-filled message counts per UTC hour (0-23) and weekday (0 = Monday)."""
    spark = t.spark
    m = t.messages.filter(F.col("DateAddedUtc").isNotNull())
    hours = m.groupBy(F.hour("DateAddedUtc").alias("Slot")).agg(F.count(F.lit(1)).alias("Messages"))
    days = m.groupBy(F.weekday("DateAddedUtc").alias("Slot")).agg(F.count(F.lit(1)).alias("Messages"))
    hour_slots = spark.range(24).select(F.col("id").cast("int").alias("Slot"))
    day_slots = spark.range(7).select(F.col("id").cast("int").alias("Slot"))

    def fill(slots: DataFrame, counts: DataFrame, name: str) -> DataFrame:
        return slots.join(counts, "Slot", "left").select(
            F.lit(name).alias("Dimension"), F.col("Slot").cast("int").alias("Slot"),
            F.coalesce("Messages", F.lit(0)).cast("long").alias("Messages"),
        )

    return fill(hour_slots, hours, "hour").unionByName(fill(day_slots, days, "weekday")).orderBy("Dimension", "Slot")


def message_contacts(t: CrmTables) -> DataFrame:
    """Each message's contact: its conversation's ContactId, else its own."""
    conv = t.conversations.select("ConversationId", F.col("ContactId").alias("_conv_contact"))
    pairs = t.messages.select("MessageId", "ConversationId", "ContactId", "Direction", "DateAddedUtc")
    return pairs.join(conv, "ConversationId", "left").select(
        "MessageId", "ConversationId", "Direction", "DateAddedUtc",
        F.coalesce("_conv_contact", "ContactId").alias("ContactId"),
    )


def engaged_by_fallback(t: CrmTables) -> DataFrame:
    """Contacts of some inbound message (conversation's contact, else own).

    Inbound messages are first reduced to distinct (conversation, own
    contact) pairs, so a busy conversation is one row before the join.
    """
    inbound = (
        t.messages.filter(lower_is("Direction", "inbound"))
        .select("ConversationId", "ContactId")
        .distinct()
    )
    conv = t.conversations.select("ConversationId", F.col("ContactId").alias("_conv_contact"))
    return (
        inbound.join(conv, "ConversationId", "left")
        .select(F.coalesce("_conv_contact", "ContactId").alias("ContactId"))
        .filter(F.col("ContactId").isNotNull())
        .distinct()
        .withColumn("Engaged", F.lit(True))
    )


def funnel_rollup(
    t: CrmTables, as_of: str | datetime | None = None, days: int = 90, by_source: bool = False
) -> DataFrame:
    """Six-stage funnel of recent leads per day (optionally per source), with
    a grand-total row; needs no stage timestamps."""
    leads = t.contacts.filter(F.col("DateAddedUtc") >= days_before(as_of, days)).select(
        "ContactId", utc_date("DateAddedUtc").alias("LeadDate"),
        F.coalesce("Source", F.lit(UNKNOWN)).alias("LeadSource"),
    )
    appts = V.appointments_by_contact(t).select("ContactId", "HasAppt", "ShowedAnyTime")
    opps = V.opportunities_by_contact(t).select("ContactId", "HasOpp", "HasWon")
    m = (
        leads.join(engaged_by_fallback(t), "ContactId", "left")
        .join(appts, "ContactId", "left")
        .join(opps, "ContactId", "left")
    )
    flags = {
        "Engaged": "Engaged", "Booked": "HasAppt", "Showed": "ShowedAnyTime",
        "OppsCreated": "HasOpp", "OppsWon": "HasWon",
    }
    aggs = [F.count(F.lit(1)).alias("LeadsCreated")] + [
        F.count_if(F.coalesce(F.col(src), F.lit(False))).alias(name) for name, src in flags.items()
    ]
    keys = ["LeadDate", "LeadSource"] if by_source else ["LeadDate"]
    g = m.groupingSets([keys, []], *keys).agg(*aggs, F.grouping_id().alias("_gid"))
    return g.select(
        (F.col("_gid") > 0).alias("IsTotal"),
        "LeadDate",
        (F.col("LeadSource") if by_source else F.lit(None).cast("string")).alias("LeadSource"),
        "LeadsCreated", "Engaged", "Booked", "Showed", "OppsCreated", "OppsWon",
        pct("Engaged", "LeadsCreated").alias("EngPct"),
    ).orderBy("IsTotal", "LeadDate", "LeadSource")


def replied_in_window(t: CrmTables, as_of: str | datetime | None = None, days: int = 30) -> DataFrame:
    """Per message ConversationId (no conversation lookup) whose first dated
    inbound falls in the window: whole elapsed seconds to the first later
    outbound (NULL when none)."""
    r = V.first_responses(t.messages).filter(F.col("FirstInboundUtc") >= days_before(as_of, days))
    micros = F.unix_micros("FirstOutboundAfterUtc") - F.unix_micros("FirstInboundUtc")
    return r.select("ConversationId", micros.alias("_us")).select(
        "ConversationId", F.expr("_us div 1000000").cast("long").alias("Seconds")
    )


def response_distribution(t: CrmTables, as_of: str | datetime | None = None, days: int = 30) -> DataFrame:
    """All six first-response buckets, zero-filled, with their share."""
    r = replied_in_window(t, as_of, days)
    g = r.groupBy(response_bucket(F.col("Seconds")).alias("ResponseBucket")).agg(F.count(F.lit(1)).alias("Convs"))
    filled = _labels(t.spark, RESPONSE_LABELS, "ResponseBucket").join(g, "ResponseBucket", "left").select(
        "ResponseBucket", F.coalesce("Convs", F.lit(0)).cast("long").alias("Convs")
    )
    return filled.select(
        "ResponseBucket", "Convs", pct(F.col("Convs"), F.sum("Convs").over(_whole())).alias("Pct")
    ).orderBy(order_index(F.col("ResponseBucket"), RESPONSE_LABELS))


def response_percentiles(t: CrmTables, as_of: str | datetime | None = None, days: int = 30) -> DataFrame:
    """p50, p90, p99 of replied first-response seconds: the sorted value at
    0-based index floor(n * p).  Ranks come from a distributed sort, so no
    task holds all values."""
    replied = replied_in_window(t, as_of, days).filter(F.col("Seconds").isNotNull())
    ranked = with_global_rank(replied.select("Seconds", "ConversationId"), [F.col("Seconds"), F.col("ConversationId")], "r")
    n = replied.agg(F.count(F.lit(1)).alias("n"))
    # Keep only the rows at the three wanted ranks: rank r (1-based) is index r - 1.
    # The three wanted ranks (1-based rank r is index r - 1), one row each,
    # so picking them is an equi-join on the rank.
    targets = n.select(
        "n",
        F.explode(
            F.array(
                F.struct(F.lit("p50").alias("which"), (F.floor(F.col("n") * 0.5) + 1).cast("long").alias("r")),
                F.struct(F.lit("p90").alias("which"), (F.floor(F.col("n") * 0.9) + 1).cast("long").alias("r")),
                F.struct(F.lit("p99").alias("which"), (F.floor(F.col("n") * 0.99) + 1).cast("long").alias("r")),
            )
        ).alias("t"),
    ).select("n", "t.which", "t.r")
    picks = ranked.join(F.broadcast(targets.select("which", "r")), "r").select(
        F.when(F.col("which") == "p50", F.col("Seconds")).alias("p50"),
        F.when(F.col("which") == "p90", F.col("Seconds")).alias("p90"),
        F.when(F.col("which") == "p99", F.col("Seconds")).alias("p99"),
        F.lit(0).cast("long").alias("n"),
    )
    stacked = picks.unionByName(
        n.select(
            F.lit(None).cast("long").alias("p50"), F.lit(None).cast("long").alias("p90"),
            F.lit(None).cast("long").alias("p99"), F.col("n"),
        )
    )
    return stacked.agg(
        F.sum("n").cast("long").alias("Replied"),
        F.max("p50").cast("long").alias("P50"),
        F.max("p90").cast("long").alias("P90"),
        F.max("p99").cast("long").alias("P99"),
    )


def board_health(t: CrmTables, k: int = 25) -> DataFrame:
    """Per pipeline id: deals by status, and the busiest stages, with labels
    for references to unknown pipelines and stages."""
    names = t.pipelines.select("PipelineId", F.col("Name").alias("_pname"), F.lit(True).alias("_pknown"))
    pname = F.when(F.col("_pknown").isNull(), F.lit("(unknown pipeline)")).otherwise(F.col("_pname"))
    o = t.opportunities
    status = o.groupBy("PipelineId", F.coalesce("Status", F.lit("(empty)")).alias("Label")).agg(
        F.count(F.lit(1)).alias("Opps")
    ).join(names, "PipelineId", "left").select(
        F.lit("status").alias("Section"), "PipelineId", pname.alias("PipelineName"), "Label",
        F.lit(None).cast("string").alias("StageId"), F.lit(None).cast("string").alias("StageName"), "Opps",
    )
    per_stage = o.groupBy("PipelineId", F.col("PipelineStageId").alias("StageId")).agg(F.count(F.lit(1)).alias("Opps"))
    busiest = top_k(per_stage, k, F.desc("Opps"), F.asc_nulls_first("PipelineId"), F.asc_nulls_first("StageId"))
    stages = t.pipeline_stages.select(F.col("PipelineStageId").alias("StageId"), F.col("Name").alias("_sname"), F.lit(True).alias("_sknown"))
    stage = busiest.join(names, "PipelineId", "left").join(stages, "StageId", "left").select(
        F.lit("stage").alias("Section"), "PipelineId", pname.alias("PipelineName"),
        F.lit(None).cast("string").alias("Label"), "StageId",
        F.when(F.col("_sknown").isNull(), F.lit("(unknown stage)")).otherwise(F.col("_sname")).alias("StageName"),
        "Opps",
    )
    return status.unionByName(stage)


def tag_extremes(t: CrmTables, min_contacts: int = 200, top: int = 30) -> DataFrame:
    """Best and worst tags by engagement rate among tags with enough contacts."""
    slugs = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("Tags"), "\\|"), lambda x: F.lower(F.regexp_replace(x, "(?U)^\\s+|\\s+$", ""))),
            lambda x: x != "",
        )
    )
    ct = t.contacts.filter(F.col("Tags").isNotNull()).select("ContactId", F.explode(slugs).alias("TagSlug"))
    g = ct.join(engaged_by_fallback(t), "ContactId", "left").groupBy("TagSlug").agg(
        F.count(F.lit(1)).alias("Contacts"),
        F.count_if(F.coalesce("Engaged", F.lit(False))).alias("Engaged"),
    ).filter(F.col("Contacts") >= min_contacts)
    g = g.withColumn("EngagedPct", pct("Engaged", "Contacts"))

    def side(name: str, order: Column) -> DataFrame:
        best = top_k(g, top, order, F.asc("TagSlug"))
        from pyspark.sql import Window

        w = Window.orderBy(order, F.asc("TagSlug"))  # at most ``top`` rows
        return best.select(
            F.lit(name).alias("Side"), F.row_number().over(w).cast("int").alias("Rank"),
            "TagSlug", "Contacts", "Engaged", "EngagedPct",
        )

    return side("best", F.desc("EngagedPct")).unionByName(side("worst", F.asc("EngagedPct")))
