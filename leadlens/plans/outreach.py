"""Who was reached by outbound messages, and which texts get answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.plans.tables import CrmTables

CUBE = ("AgentId", "LeadSource", "MessageType", "Month")


def _sent(messages: DataFrame) -> DataFrame:
    return messages.where((F.lower("Direction") == "outbound") & F.col("DateAddedUtc").isNotNull())


def reach_cube(t: CrmTables) -> DataFrame:
    """Messages sent, and conversations and contacts reached, for every combination of agent, lead source, type and month.

    Distinct counts over message types and months can't be added up, but a conversation
    has one contact, and a contact one agent and one source. So types and months are combined
    within each conversation, then each contact; from there on plain sums give exact counts,
    and no group ever holds its ids.
    """
    month = F.trunc("DateAddedUtc", "month").alias("Month")
    slots = _sent(t.messages).where("ConversationId is not null").groupBy("ConversationId", "MessageType", month).agg(F.count(F.lit(1)).alias("Sent"))
    over = ("MessageType", "Month")
    sets = [["ConversationId", *kept] for kept in ([], ["MessageType"], ["Month"], [*over])]
    within = slots.groupingSets(sets, "ConversationId", *over).agg(F.sum("Sent").alias("Sent"), *(F.grouping(c).alias(f"All{c}") for c in over))
    slot = [*over, *(f"All{c}" for c in over)]
    owners = t.conversations.select("ConversationId", "ContactId")
    by_contact = within.join(owners, "ConversationId").groupBy("ContactId", *slot).agg(F.sum("Sent").alias("Sent"), F.count(F.lit(1)).alias("Conversations"))
    people = t.contacts.select("ContactId", F.col("AssignedToUserId").alias("AgentId"), F.coalesce("Source", F.lit("(unknown)")).alias("LeadSource"))
    whose = ("AgentId", "LeadSource")
    sets = [[*slot, *kept] for kept in ([], ["AgentId"], ["LeadSource"], [*whose])]
    cube = by_contact.join(people, "ContactId").groupingSets(sets, *slot, *whose).agg(
        *(F.grouping(c).alias(f"All{c}") for c in whose),
        F.sum("Sent").alias("SentMessages"), F.sum("Conversations").alias("ReachedConversations"), F.count(F.lit(1)).alias("ReachedContacts"),
    )
    grouped = F.concat_ws(",", *(F.when(F.col(f"All{c}") == 0, c) for c in CUBE))
    return cube.select(grouped.alias("GroupedBy"), *CUBE, "SentMessages", "ReachedConversations", "ReachedContacts")


def outbound_text_replies(t: CrmTables, reply_hours: int = 24) -> DataFrame:
    """Per text sent, how often it went out and how often the contact wrote back within ``reply_hours``.

    Conversations are cut into spans as long as the time to reply, so that a very busy one is
    spread over tasks: an answer comes in the span of the text or is the next span's first.
    """
    span = reply_hours * 3_600_000
    at = F.unix_millis("DateAddedUtc")
    dated = t.messages.where("DateAddedUtc is not null").select(
        "ConversationId", "Body", "DateAddedUtc", at.alias("At"), F.floor(at / max(span, 1)).alias("Span"), F.lower("Direction").alias("Direction")
    )
    received = dated.where("Direction = 'inbound' and ConversationId is not null")
    first_in_next = received.groupBy("ConversationId", (F.col("Span") - 1).alias("Span")).agg(F.min("At").alias("NextSpan"))
    later = Window.partitionBy("ConversationId", "Span").orderBy("At").rangeBetween(1, Window.unboundedFollowing)
    # Texts without a conversation have no answers; keeping them apart spares them one common group.
    sent = dated.where("Direction = 'outbound' and Body is not null")
    placed = sent.where("ConversationId is not null").unionByName(received).withColumn("SameSpan", F.min(F.when(F.col("Direction") == "inbound", F.col("At"))).over(later))
    replied = F.coalesce(F.coalesce("SameSpan", "NextSpan") - F.col("At") <= span, F.lit(False))
    texts = placed.where("Direction = 'outbound'").join(first_in_next, ["ConversationId", "Span"], "left").select("Body", "ConversationId", "DateAddedUtc", replied.alias("Replied"))
    texts = texts.unionByName(sent.where("ConversationId is null").select("Body", "ConversationId", "DateAddedUtc", F.lit(False).alias("Replied")))
    figures = texts.groupBy("Body", "ConversationId").agg(
        F.count(F.lit(1)).alias("Sends"), F.count_if("Replied").alias("Answered"), F.min("DateAddedUtc").alias("First"), F.max("DateAddedUtc").alias("Last")
    )
    return figures.groupBy("Body").agg(
        F.sum("Sends").alias("Sends"), F.count("ConversationId").alias("Conversations"), F.sum("Answered").alias("Answered"),
        (100 * F.sum("Answered") / F.sum("Sends")).alias("AnsweredPct"), F.min("First").alias("FirstSentUtc"), F.max("Last").alias("LastSentUtc"),
    )


#: What :func:`reach_cube` returns, for DuckDB over the published tables.
REACH_CUBE_SQL = """
WITH sent AS (
    SELECT AssignedToUserId AS AgentId, coalesce(Source, '(unknown)') AS LeadSource, MessageType,
        date_trunc('month', m.DateAddedUtc)::DATE AS Month, ConversationId, v.ContactId
    FROM Messages m JOIN Conversations v USING (ConversationId) JOIN Contacts c ON c.ContactId = v.ContactId
    WHERE lower(Direction) = 'outbound' AND m.DateAddedUtc IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(AgentId) = 0 THEN 'AgentId' END, CASE WHEN grouping(LeadSource) = 0 THEN 'LeadSource' END,
        CASE WHEN grouping(MessageType) = 0 THEN 'MessageType' END, CASE WHEN grouping(Month) = 0 THEN 'Month' END) AS GroupedBy,
    AgentId, LeadSource, MessageType, Month, count(*) AS SentMessages,
    count(DISTINCT ConversationId) AS ReachedConversations, count(DISTINCT ContactId) AS ReachedContacts
FROM sent GROUP BY CUBE (AgentId, LeadSource, MessageType, Month)
"""

#: What :func:`outbound_text_replies` returns for 24 hours, for DuckDB over the published tables.
OUTBOUND_TEXT_REPLIES_SQL = """
WITH sends AS (
    SELECT Body, ConversationId, DateAddedUtc, EXISTS (
        SELECT 1 FROM Messages r WHERE r.ConversationId = s.ConversationId AND lower(r.Direction) = 'inbound'
            AND r.DateAddedUtc > s.DateAddedUtc AND r.DateAddedUtc <= s.DateAddedUtc + INTERVAL 24 HOUR
    ) AS Replied
    FROM Messages s WHERE lower(Direction) = 'outbound' AND Body IS NOT NULL AND DateAddedUtc IS NOT NULL
)
SELECT Body, count(*) AS Sends, count(DISTINCT ConversationId) AS Conversations, count(*) FILTER (Replied) AS Answered,
    100.0::DOUBLE * count(*) FILTER (Replied) / count(*) AS AnsweredPct, min(DateAddedUtc) AS FirstSentUtc, max(DateAddedUtc) AS LastSentUtc
FROM sends GROUP BY Body
"""
