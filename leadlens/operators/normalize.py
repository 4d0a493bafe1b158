"""Entity normalisation: landed records -> typed, cleaned warehouse tables.

Each ``normalize_*`` takes the raw landed records of one entity (all runs,
all copies) and returns the published table: one row per cleaned id, every
column cleaned by the rule of its kind, plus the three audit columns
``SourceSystem``, ``SourceSystemId`` and ``ExtractedAtUtc``.

The current row is chosen on the raw rows first (only the id is cleaned for
that), so the heavier text cleaning runs once per surviving record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.clean import (
    Sql,
    clean_date,
    clean_decimal_whole,
    clean_email,
    clean_flag,
    clean_id,
    clean_int,
    clean_list,
    clean_phone,
    clean_text,
    clean_time,
    either,
    to_ms,
)
from leadlens.sources.landed import current_rows, with_key

SOURCE_SYSTEM = "crm"


def _audit(key: str = "_key") -> list[Column]:
    return [
        F.lit(SOURCE_SYSTEM).alias("SourceSystem"),
        F.col(key).alias("SourceSystemId"),
        to_ms(F.col("extracted_at")).alias("ExtractedAtUtc"),
    ]


def _full_name(preferred: str, first: str = "firstName", last: str = "lastName") -> Sql:
    """``preferred`` / the raw non-empty first and last name joined by one space."""
    parts = Sql(f"concat_ws(' ', nullif(`{first}`, ''), nullif(`{last}`, ''))")
    return either(preferred, parts)


def dropped_id_rows(raw: DataFrame) -> DataFrame:
    """One-row count of landed records whose id cleans to NULL (left out)."""
    flagged = raw.select(clean_id("id").isNull().alias("_dropped"))
    return flagged.agg(F.count_if("_dropped").alias("DroppedRows"))


def contact_columns() -> list[Column]:
    """Cleaned Contacts columns over one raw contact row."""
    return [
        F.col("_key").alias("ContactId"),
        clean_id("locationId").alias("LocationId"),
        clean_text("firstName", 100).alias("FirstName"),
        clean_text("lastName", 100).alias("LastName"),
        clean_text(_full_name("contactName"), 200).alias("FullName"),
        clean_email("email").alias("Email"),
        clean_phone("phone").alias("Phone"),
        clean_text("type", 32).alias("ContactType"),
        clean_text("source", 100).alias("Source"),
        clean_id("assignedTo").alias("AssignedToUserId"),
        clean_text("address1", 255).alias("Address1"),
        clean_text("city", 100).alias("City"),
        clean_text("state", 50).alias("State"),
        clean_text("postalCode", 20).alias("PostalCode"),
        clean_text("country", 8).alias("Country"),
        clean_date("dateOfBirth").alias("DateOfBirth"),
        clean_list("tags").alias("Tags"),
        clean_time("dateAdded").alias("DateAddedUtc"),
        clean_time("dateUpdated").alias("DateUpdatedUtc"),
        *_audit(),
    ]


def normalize_contacts(raw: DataFrame) -> DataFrame:
    return current_rows(raw).select(*contact_columns())


def _unread(c: str) -> Column:
    """True for integer text above 0, false for integer text of 0 or less."""
    n = F.expr(
        f"CASE WHEN regexp_replace(`{c}`, r'(?U)^\\s+|\\s+$', '') RLIKE '^[+-]?[0-9]+$' "
        f"THEN try_cast(regexp_replace(`{c}`, r'(?U)^\\s+|\\s+$', '') AS DECIMAL(38,0)) END"
    )
    return F.when(n > 0, F.lit(True)).when(n <= 0, F.lit(False))


def conversation_columns() -> list[Column]:
    """Cleaned Conversations columns over one raw conversation row."""
    return [
        F.col("_key").alias("ConversationId"),
        clean_id("locationId").alias("LocationId"),
        clean_id("contactId").alias("ContactId"),
        clean_text(either("fullName", "contactName"), 200).alias("ContactName"),
        clean_email("email").alias("ContactEmail"),
        clean_phone("phone").alias("ContactPhone"),
        clean_text("lastMessageType", 64).alias("LastMessageType"),
        clean_text("lastMessageBody").alias("LastMessageBody"),
        clean_time("lastMessageDate").alias("LastMessageDateUtc"),
        clean_text("lastMessageDirection", 16).alias("LastMessageDirection"),
        _unread("unreadCount").alias("IsUnread"),
        clean_flag("starred").alias("IsStarred"),
        clean_int("unreadCount").alias("UnreadCount"),
        clean_text("type", 32).alias("ConversationType"),
        clean_time("dateAdded").alias("DateAddedUtc"),
        clean_time("dateUpdated").alias("DateUpdatedUtc"),
        *_audit(),
    ]


def normalize_conversations(raw: DataFrame) -> DataFrame:
    return current_rows(raw).select(*conversation_columns())


def message_parents(messages: DataFrame, conversations_raw: DataFrame) -> DataFrame:
    """For each (page_conversation_id, run_id) of ``messages``, the parent
    conversation record: the one with that cleaned id from the latest run not
    after the message's run (ties by landing_file, record_pos).

    An as-of lookup done per conversation over run stamps only: the window
    holds at most two rows per run of one conversation, however many
    messages the conversation has, so a busy conversation is not a hot task.
    """
    versions = (
        with_key(conversations_raw, "_cid")
        .filter(F.col("_cid").isNotNull())
        .groupBy("_cid", "run_id")
        .agg(
            F.min_by(
                F.struct(F.col("contactId").alias("pContactId"), F.col("locationId").alias("pLocationId")),
                F.struct("landing_file", "record_pos"),
            ).alias("_parent")
        )
        .withColumn("_is_msg", F.lit(0))
    )
    keys = (
        messages.select(F.col("page_conversation_id").alias("_cid"), "run_id")
        .distinct()
        .withColumn("_is_msg", F.lit(1))
    )
    ordered = Window.partitionBy("_cid").orderBy("run_id", "_is_msg").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        versions.unionByName(keys, allowMissingColumns=True)
        .withColumn("_asof", F.last("_parent", ignorenulls=True).over(ordered))
        .filter(F.col("_is_msg") == 1)
        .select(
            F.col("_cid").alias("page_conversation_id"),
            "run_id",
            F.col("_asof.pContactId").alias("pContactId"),
            F.col("_asof.pLocationId").alias("pLocationId"),
        )
    )


def message_columns() -> list[Column]:
    """Cleaned Messages columns over a raw message row joined to its parent."""
    return [
        F.col("_key").alias("MessageId"),
        clean_id(either("conversationId", "page_conversation_id")).alias("ConversationId"),
        clean_id(either("contactId", "pContactId")).alias("ContactId"),
        clean_id(either("locationId", "pLocationId")).alias("LocationId"),
        clean_text("direction", 16).alias("Direction"),
        clean_text(either("messageType", "type"), 64).alias("MessageType"),
        clean_text("status", 32).alias("Status"),
        clean_text("body").alias("Body"),
        F.coalesce(F.size("attachments") > 0, F.lit(False)).alias("HasAttachment"),
        clean_time("dateAdded").alias("DateAddedUtc"),
        *_audit(),
    ]


def with_parents(raw: DataFrame, conversations_raw: DataFrame) -> DataFrame:
    """Message records with the contact and location of their parent conversation at that time."""
    return raw.join(message_parents(raw, conversations_raw), ["page_conversation_id", "run_id"], "left")


def normalize_messages(raw: DataFrame, conversations_raw: DataFrame | None = None) -> DataFrame:
    """Messages are append-only: the first-seen record per id is kept.

    Without ``conversations_raw`` the records have their parents already."""
    first = current_rows(raw, keep="first")
    if conversations_raw is not None:
        parents = message_parents(raw, conversations_raw)  # of all records: the keys need no choice of rows
        first = first.join(parents, ["page_conversation_id", "run_id"], "left")
    return first.select(*message_columns())


def opportunity_columns() -> list[Column]:
    return [
        F.col("_key").alias("OpportunityId"),
        clean_id("locationId").alias("LocationId"),
        clean_id("pipelineId").alias("PipelineId"),
        clean_id(either("pipelineStageId", "stageId")).alias("PipelineStageId"),
        clean_id(either("contactId", "contact.id")).alias("ContactId"),
        clean_id("assignedTo").alias("AssignedToUserId"),
        clean_text("name", 255).alias("Name"),
        clean_text("status", 32).alias("Status"),
        clean_decimal_whole("monetaryValue").alias("MonetaryValue"),
        clean_text("source", 100).alias("Source"),
        clean_id("lostReasonId").alias("LostReasonId"),
        clean_time(either("createdAt", "dateAdded")).alias("DateAddedUtc"),
        clean_time(either("updatedAt", "dateUpdated")).alias("DateUpdatedUtc"),
        clean_time(either("lastStageChangeAt", "lastStatusChangeAt")).alias("DateLastStageChangeUtc"),
        clean_time(either("dateClosed", "closedAt")).alias("DateClosedUtc"),
        *_audit(),
    ]


def normalize_opportunities(raw: DataFrame) -> DataFrame:
    return current_rows(raw).select(*opportunity_columns())


def _first_user(users: str) -> Sql:
    """First entry of a JSON list of user ids or of objects with an ``id``."""
    first = f"try_variant_get(try_parse_json(`{users}`), '$[0]', 'variant')"
    return Sql(
        f"CASE WHEN schema_of_variant({first}) = 'STRING' THEN try_variant_get({first}, '$', 'string') "
        f"WHEN schema_of_variant({first}) LIKE 'OBJECT%' THEN try_variant_get({first}, '$.id', 'string') END"
    )


def appointment_columns() -> list[Column]:
    """Cleaned Appointments columns over one raw appointment row."""
    return [
        F.col("_key").alias("AppointmentId"),
        clean_id("locationId").alias("LocationId"),
        clean_id("calendarId").alias("CalendarId"),
        clean_id("contactId").alias("ContactId"),
        clean_id(either(_first_user("users"), "assignedUserId")).alias("AssignedToUserId"),
        clean_text("title", 255).alias("Title"),
        clean_text(either("appointmentStatus", "status"), 32).alias("AppointmentStatus"),
        clean_text("source", 100).alias("Source"),
        clean_time("startTime").alias("StartTimeUtc"),
        clean_time("endTime").alias("EndTimeUtc"),
        clean_time(either("dateAdded", "createdAt")).alias("DateAddedUtc"),
        clean_time(either("dateUpdated", "updatedAt")).alias("DateUpdatedUtc"),
        *_audit(),
    ]


def normalize_appointments(raw: DataFrame) -> DataFrame:
    return current_rows(raw).select(*appointment_columns())


#: Columns of the entities that change from run to run.
COLUMNS = {
    "contact": contact_columns,
    "conversation": conversation_columns,
    "message": message_columns,
    "opportunity": opportunity_columns,
    "appointment": appointment_columns,
}


def rows_by_run(raw: DataFrame, entity: str) -> DataFrame:
    """Cleaned rows of every run by itself, one per id and ``RunId``; messages come with their parents."""
    return current_rows(raw, by_run=True).select(F.col("run_id").alias("RunId"), *COLUMNS[entity]())


def normalize_pipelines(raw: DataFrame) -> DataFrame:
    cur = current_rows(raw)
    return cur.select(
        F.col("_key").alias("PipelineId"),
        clean_id("locationId").alias("LocationId"),
        clean_text("name", 200).alias("Name"),
        clean_time(either("dateAdded", "createdAt")).alias("DateAddedUtc"),
        clean_time(either("dateUpdated", "updatedAt")).alias("DateUpdatedUtc"),
        *_audit(),
    )


def normalize_pipeline_stages(raw: DataFrame, default_location: str | None = None) -> DataFrame:
    """One row per stage item of the current pipelines; a stage id listed
    twice keeps the item of the smallest PipelineId, then the first item."""
    cur = current_rows(raw)
    items = cur.select(
        F.col("_key").alias("PipelineId"),
        F.coalesce(clean_id("locationId"), F.lit(default_location).cast("string")).alias("LocationId"),
        to_ms(F.col("extracted_at")).alias("ExtractedAtUtc"),
        F.posexplode("stages").alias("_pos", "_stage"),
    )
    stages = items.select(
        clean_id("_stage.id").alias("PipelineStageId"),
        "PipelineId",
        "LocationId",
        clean_text("_stage.name", 200).alias("Name"),
        clean_int(either("_stage.position", "_stage.order")).alias("Position"),
        clean_flag("_stage.showInFunnel").alias("ShowInFunnel"),
        clean_flag("_stage.showInPieChart").alias("ShowInPieChart"),
        "ExtractedAtUtc",
        "_pos",
    ).filter(F.col("PipelineStageId").isNotNull())
    cols = ["PipelineId", "LocationId", "Name", "Position", "ShowInFunnel", "ShowInPieChart", "ExtractedAtUtc"]
    best = stages.groupBy("PipelineStageId").agg(
        F.min_by(F.struct(*cols), F.struct("PipelineId", "_pos")).alias("_s")
    )
    return best.select(
        "PipelineStageId",
        "_s.PipelineId",
        "_s.LocationId",
        "_s.Name",
        "_s.Position",
        "_s.ShowInFunnel",
        "_s.ShowInPieChart",
        F.lit(SOURCE_SYSTEM).alias("SourceSystem"),
        F.col("PipelineStageId").alias("SourceSystemId"),
        "_s.ExtractedAtUtc",
    )


def _roles(raw_roles: str, name: str) -> Sql:
    """Role or type: the member of a JSON object; the top-level field when
    ``roles`` is a non-empty JSON list or a JSON string; otherwise NULL."""
    v = f"try_parse_json(`{raw_roles}`)"
    kind = f"schema_of_variant({v})"
    size = f"coalesce(array_size(try_variant_get({v}, '$', 'array<variant>')), 0)"
    return Sql(
        f"CASE WHEN {kind} LIKE 'OBJECT%' THEN try_variant_get({v}, '$.{name}', 'string') "
        f"WHEN ({kind} LIKE 'ARRAY%' AND {size} > 0) OR {kind} = 'STRING' THEN `{name}` END"
    )


def normalize_users(raw: DataFrame) -> DataFrame:
    cur = current_rows(raw)
    return cur.select(
        F.col("_key").alias("UserId"),
        clean_id("locationId").alias("LocationId"),
        clean_text("firstName", 100).alias("FirstName"),
        clean_text("lastName", 100).alias("LastName"),
        clean_text(_full_name("name"), 200).alias("FullName"),
        clean_email("email").alias("Email"),
        clean_phone("phone").alias("Phone"),
        clean_text(_roles("roles", "role"), 50).alias("Role"),
        clean_text(_roles("roles", "type"), 50).alias("RoleType"),
        F.when(clean_flag("deleted") == F.lit(True), F.lit(False)).otherwise(F.lit(True)).alias("IsActive"),
        clean_time(either("dateAdded", "createdAt")).alias("DateAddedUtc"),
        *_audit(),
    )


def normalize_custom_fields(raw: DataFrame, default_location: str | None = None) -> DataFrame:
    cur = current_rows(raw)
    return cur.select(
        F.col("_key").alias("CustomFieldId"),
        F.coalesce(clean_id("locationId"), F.lit(default_location).cast("string")).alias("LocationId"),
        clean_text("model", 32).alias("Model"),
        clean_text(either("fieldKey", "key"), 128).alias("FieldKey"),
        clean_text("name", 255).alias("Name"),
        clean_text("dataType", 32).alias("DataType"),
        clean_text("placeholder", 255).alias("Placeholder"),
        clean_int("position").alias("Position"),
        clean_flag("isRequired").alias("IsRequired"),
        clean_time(either("dateAdded", "createdAt")).alias("DateAddedUtc"),
        *_audit(),
    )
