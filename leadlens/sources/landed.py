"""Landed CRM records: declared read schemas and the "current row" rule.

An extractor lands every API record as it was received, one row per record,
with four landing columns: ``extracted_at`` (one per entity and run),
``run_id`` (``yyyymmddHH`` stamp), ``landing_file`` (names sort in landing
order) and ``record_pos`` (position within the file).  Records are re-landed
across runs and sometimes twice within one, so every table keeps the
*current* row per cleaned id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from leadlens.functions.clean import clean_id

LANDING_FIELDS = [
    StructField("extracted_at", TimestampType()),
    StructField("run_id", LongType()),
    StructField("landing_file", StringType()),
    StructField("record_pos", IntegerType()),
]


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


def _schema(*fields: StructField) -> StructType:
    return StructType(list(fields) + LANDING_FIELDS)


STAGE_ITEM = StructType(
    _strings("id", "name", "position", "order", "showInFunnel", "showInPieChart")
)

# Declared read schemas of the landed records, one per entity.  Every leaf is a
# string exactly as received; lists and nested objects keep their shape.
RAW_SCHEMAS: dict[str, StructType] = {
    "contact": _schema(
        *_strings(
            "id", "locationId", "firstName", "lastName", "contactName", "email", "phone",
            "type", "source", "assignedTo", "address1", "city", "state", "postalCode",
            "country", "dateOfBirth",
        ),
        StructField("tags", ArrayType(StringType())),
        *_strings("dateAdded", "dateUpdated"),
    ),
    "conversation": _schema(
        *_strings(
            "id", "locationId", "contactId", "fullName", "contactName", "email", "phone",
            "lastMessageType", "lastMessageBody", "lastMessageDate", "lastMessageDirection",
            "unreadCount", "starred", "type", "dateAdded", "dateUpdated",
        )
    ),
    "message": _schema(
        *_strings(
            "id", "page_conversation_id", "conversationId", "contactId", "locationId",
            "direction", "messageType", "type", "status", "body",
        ),
        StructField("attachments", ArrayType(StringType())),
        *_strings("dateAdded"),
    ),
    "opportunity": _schema(
        *_strings("id", "locationId", "pipelineId", "pipelineStageId", "stageId", "contactId"),
        StructField("contact", StructType(_strings("id", "name"))),
        *_strings(
            "assignedTo", "name", "status", "monetaryValue", "source", "lostReasonId",
            "createdAt", "dateAdded", "updatedAt", "dateUpdated", "lastStageChangeAt",
            "lastStatusChangeAt", "dateClosed", "closedAt",
        ),
    ),
    "appointment": _schema(
        *_strings(
            "id", "locationId", "calendarId", "contactId", "users", "assignedUserId", "title",
            "appointmentStatus", "status", "source", "startTime", "endTime", "dateAdded",
            "createdAt", "dateUpdated", "updatedAt",
        )
    ),
    "pipeline": _schema(
        *_strings("id", "locationId", "name", "dateAdded", "createdAt", "dateUpdated", "updatedAt"),
        StructField("stages", ArrayType(STAGE_ITEM)),
    ),
    "user": _schema(
        *_strings(
            "id", "locationId", "firstName", "lastName", "name", "email", "phone", "roles",
            "role", "type", "deleted", "dateAdded", "createdAt",
        )
    ),
    "custom_field": _schema(
        *_strings(
            "id", "locationId", "model", "fieldKey", "key", "name", "dataType", "placeholder",
            "position", "isRequired", "dateAdded", "createdAt",
        )
    ),
}

ENTITIES = list(RAW_SCHEMAS)
#: Each entity's name in extraction manifests and landed pages.
PLURALS = {e: "opportunities" if e == "opportunity" else f"{e}s" for e in ENTITIES}


def landed_path(landing_dir: str, entity: str, fmt: str = "parquet") -> str:
    """Where an entity's landed records live under a landing folder."""
    if fmt == "parquet":
        return f"{landing_dir.rstrip('/')}/{entity}_records.parquet"
    return f"{landing_dir.rstrip('/')}/{entity}_records"


def read_landed(spark: SparkSession, landing_dir: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """Read one entity's landed records with its declared schema (never inferred).

    ``fmt`` is ``parquet`` for landed tables or ``json`` for landed JSON lines.
    """
    schema = RAW_SCHEMAS[entity]
    reader = spark.read.schema(schema)
    path = landed_path(landing_dir, entity, fmt)
    df = reader.parquet(path) if fmt == "parquet" else reader.json(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def with_key(raw: DataFrame, key: str = "_key") -> DataFrame:
    """Attach the cleaned record id as ``key``."""
    return raw.withColumn(key, clean_id("id"))


def current_rows(raw: DataFrame, keep: str = "latest", key: str = "_key", by_run: bool = False) -> DataFrame:
    """One row per cleaned id, NULL ids dropped.

    ``keep='latest'``: the row of the latest ``run_id``, ties by the smallest
    ``landing_file`` then ``record_pos``.  ``keep='first'``: the first row in
    (run_id, landing_file, record_pos) order, for append-only entities. With
    ``by_run`` every run keeps its own row per id.

    Only the first place of a window is asked for, so Spark keeps one row per id on
    the map side before the shuffle: an id landed in every run never gathers all its
    copies in one task. A row travels once, with the order columns beside it, and
    columns that a caller never uses are dropped before the shuffle.
    """
    keyed = raw if key in raw.columns else with_key(raw, key)
    keyed = keyed.filter(F.col(key).isNotNull())
    run = F.col("run_id") if keep == "first" else -F.col("run_id")
    keys = [key, "run_id"] if by_run else [key]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(run, "landing_file", "record_pos"))
    return keyed.withColumn("_place", place).filter("_place = 1").select(*keys, *(c for c in keyed.columns if c not in keys))
