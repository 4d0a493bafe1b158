"""Planning of incremental loads: what to read next, what to load again, and in which order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.clean import clean_time
from leadlens.functions.measures import as_of_datetime, days_before, ts_lit
from leadlens.functions.ranking import top_k, with_global_rank

ENTITY_NAMES = [
    "contacts", "conversations", "messages", "opportunities", "appointments", "pipelines", "users", "custom_fields",
]


# ---------------------------------------------------------------------------
# Delta planning
# ---------------------------------------------------------------------------


# The high-water marks in DuckDB SQL over the ``extract_manifests`` table, for
# the default reporting instant and look-back (2026-06-30T02:00Z minus 2 days).
HIGH_WATERMARK_SQL = """
WITH entities(Entity, pos) AS (
  VALUES ('contacts', 0), ('conversations', 1), ('messages', 2), ('opportunities', 3),
         ('appointments', 4), ('pipelines', 5), ('users', 6), ('custom_fields', 7)
),
parsed AS (
  SELECT entity,
         CASE WHEN regexp_full_match(trim(extracted_at), '-?[0-9]+') THEN
                make_timestamp(CAST(CASE WHEN abs(CAST(trim(extracted_at) AS HUGEINT)) >= 1000000000000
                                         THEN floor(CAST(trim(extracted_at) AS HUGEINT) / 1000.0)
                                         ELSE CAST(trim(extracted_at) AS HUGEINT) END AS BIGINT) * 1000000)
              ELSE make_timestamp(epoch_us(try_cast(trim(extracted_at) AS TIMESTAMPTZ)))
         END AS ts
  FROM extract_manifests
  WHERE kind IN ('base', 'inc')
)
SELECT e.Entity, coalesce(max(p.ts), TIMESTAMP '2026-06-28 02:00:00') AS Since
FROM entities e LEFT JOIN parsed p ON p.entity = e.Entity
GROUP BY e.Entity, e.pos
ORDER BY e.pos
"""


def high_watermark(
    spark: SparkSession, manifests: DataFrame, as_of: str | datetime | None = None, lookback_days: int = 2
) -> DataFrame:
    """Per entity, the latest parsed manifest extraction time, else
    ``as_of`` minus ``lookback_days``."""
    latest = (
        manifests.filter(F.col("entity").isin(ENTITY_NAMES) & F.col("kind").isin("base", "inc"))
        .groupBy(F.col("entity").alias("Entity"))
        .agg(F.max(clean_time("extracted_at")).alias("_latest"))
    )
    entities = spark.createDataFrame([(e, i) for i, e in enumerate(ENTITY_NAMES)], "Entity string, _pos int")
    return (
        entities.join(latest, "Entity", "left")
        .select("Entity", F.coalesce("_latest", days_before(as_of, lookback_days)).alias("Since"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def changed_since(
    conversations: DataFrame,
    opportunities: DataFrame,
    appointments: DataFrame,
    since: str | datetime | None = None,
    as_of: str | datetime | None = None,
    window_days: int = 7,
) -> DataFrame:
    """Ids a delta run must re-extract: conversations and deals changed since
    the cut-off (inclusive), appointments starting within the window."""
    cut = days_before(as_of, 2) if since is None else ts_lit(as_of_datetime(since))
    end = ts_lit(as_of_datetime(as_of))
    conv = conversations.filter(F.col("LastMessageDateUtc") >= cut).select(
        F.lit("conversations").alias("Entity"), F.col("ConversationId").alias("Id")
    )
    opp = opportunities.filter(F.col("DateUpdatedUtc") >= cut).select(
        F.lit("opportunities").alias("Entity"), F.col("OpportunityId").alias("Id")
    )
    appt = appointments.filter(F.col("StartTimeUtc").between(days_before(as_of, window_days), end)).select(
        F.lit("appointments").alias("Entity"), F.col("AppointmentId").alias("Id")
    )
    return conv.unionByName(opp).unionByName(appt)


def backfill_window(
    conversations: DataFrame,
    as_of: str | datetime | None = None,
    since_days: int = 90,
    min_days: int = 0,
    cap: int | None = None,
) -> DataFrame:
    """Conversations last active in ``[as_of - since_days, as_of - min_days]``,
    ranked newest first (ties by id), optionally only the first ``cap``."""
    sel = conversations.filter(
        F.col("LastMessageDateUtc").between(days_before(as_of, since_days), days_before(as_of, min_days))
    ).select("ConversationId", "LastMessageDateUtc")
    order = [F.desc("LastMessageDateUtc"), F.asc("ConversationId")]
    if cap is not None:
        from pyspark.sql import Window

        first = top_k(sel, max(0, int(cap)), *order)
        # At most ``cap`` rows remain, so one ordered window over them is small.
        ranked = first.withColumn("Rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = with_global_rank(sel, order, "Rank")
    return ranked.select("ConversationId", "LastMessageDateUtc", F.col("Rank").cast("int").alias("Rank"))


def backfill_messages(messages: DataFrame, selected: DataFrame) -> DataFrame:
    """The messages of the selected conversations (a semi-join)."""
    return messages.join(selected.select("ConversationId"), "ConversationId", "left_semi")


def referenced_users(contacts: DataFrame, opportunities: DataFrame, users: DataFrame) -> DataFrame:
    """Every owner id contacts or deals point to, and whether a user has it."""
    ids = (
        contacts.select(F.col("AssignedToUserId").alias("UserId"))
        .unionByName(opportunities.select(F.col("AssignedToUserId").alias("UserId")))
        .filter(F.col("UserId").isNotNull())
        .distinct()
    )
    known = users.select("UserId").distinct().withColumn("Resolved", F.lit(True))
    return ids.join(known, "UserId", "left").select(
        "UserId", F.coalesce("Resolved", F.lit(False)).alias("Resolved")
    ).orderBy("UserId")


def keyset_page(
    contacts: DataFrame,
    after_ts: str | datetime | None = None,
    after_id: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """One page of contacts strictly after the (time, id) cursor."""
    c = contacts.filter(F.col("DateAddedUtc").isNotNull())
    if after_ts is not None:
        ts = ts_lit(as_of_datetime(after_ts))
        later = F.col("DateAddedUtc") > ts
        if after_id is not None:
            later = later | ((F.col("DateAddedUtc") == ts) & (F.col("ContactId") > F.lit(after_id)))
        c = c.filter(later)
    return top_k(c.select("ContactId", "DateAddedUtc"), max(1, int(limit)), "DateAddedUtc", "ContactId")
