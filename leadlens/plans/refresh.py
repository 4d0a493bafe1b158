"""Publishing jobs, the daily refresh and the table inventory."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import merge as M
from leadlens.operators import normalize as N
from leadlens.operators.stored import CODEC, Merged, StoredTable
from leadlens.plans import views as V
from leadlens.plans.tables import CrmTables, PublishedTables
from leadlens.session import scratch_path

TABLE_NAMES = {
    "Contacts": "contacts",
    "Conversations": "conversations",
    "Messages": "messages",
    "Opportunities": "opportunities",
    "Appointments": "appointments",
    "Users": "users",
    "Pipelines": "pipelines",
    "PipelineStages": "pipeline_stages",
    "ContactTags": "contact_tags",
}
VIEW_NAMES = [
    "daily_lead_funnel", "funnel_cohort", "lead_source_roi", "agent_leaderboard", "response_time",
    "message_heatmap", "activity_decay", "tag_engagement",
]


def view(t: CrmTables, name: str, as_of: str | datetime | None = None) -> DataFrame:
    """One of the eight analytic views by name."""
    fn = getattr(V, name)
    return fn(t, as_of) if name in ("lead_source_roi", "agent_leaderboard", "activity_decay") else fn(t)


def register_views(t: CrmTables, as_of: str | datetime | None = None) -> list[str]:
    """Expose the tables and views as temporary views for ad-hoc SQL, e.g.
    ``spark.sql("SELECT * FROM Contacts WHERE Source = :s", args={"s": "Zillow"})``."""
    names = []
    for name, attr in TABLE_NAMES.items():
        getattr(t, attr).createOrReplaceTempView(name)
        names.append(name)
    for name in VIEW_NAMES:
        view(t, name, as_of).createOrReplaceTempView(name)
        names.append(name)
    return names


def table_inventory(t: CrmTables, as_of: str | datetime | None = None) -> DataFrame:
    """Row count and latest ExtractedAtUtc of every table and view.

    One-row aggregates are stacked, one per name; each is its own scan."""
    parts = []
    for i, (name, attr) in enumerate(TABLE_NAMES.items()):
        df = getattr(t, attr)
        latest = F.max("ExtractedAtUtc") if "ExtractedAtUtc" in df.columns else F.lit(None).cast("timestamp")
        parts.append(df.agg(F.lit(name).alias("Name"), F.lit(i).alias("_pos"), F.count(F.lit(1)).alias("Rows"),
                            latest.alias("LatestExtractedAtUtc")))
    for j, name in enumerate(VIEW_NAMES, start=len(parts)):
        parts.append(view(t, name, as_of).agg(
            F.lit(name).alias("Name"), F.lit(j).alias("_pos"), F.count(F.lit(1)).alias("Rows"),
            F.lit(None).cast("timestamp").alias("LatestExtractedAtUtc"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_pos").drop("_pos")


def publish_table(df: DataFrame, warehouse_dir: str, name: str, audit: bool = True, single_file: bool = False) -> DataFrame:
    """Publish one cleaned table with a manifest of its files, and return it read back from storage.

    Field values are audited while they are written; if one breaks the rules, nothing is published."""
    table = StoredTable(df.sparkSession, f"{warehouse_dir.rstrip('/')}/{name}")
    # Small dimensions are written as one file; large tables keep their partitions.
    table.publish(df.coalesce(1) if single_file else df, uuid.uuid4().hex, audit=audit)
    published = table.read()
    files = published.select(F.col("_metadata.file_name").alias("File"), F.col("_metadata.file_size").alias("Bytes")).distinct()
    files.write.mode("overwrite").json(f"{warehouse_dir.rstrip('/')}/_manifests/{name}")
    return published


def publish_contacts(t: CrmTables, warehouse_dir: str) -> DataFrame:
    """Publish Contacts and record how many landed records were left out
    because their id cleans to NULL."""
    published = publish_table(t.contacts, warehouse_dir, "Contacts")
    N.dropped_id_rows(t.raw("contact")).write.mode("overwrite").json(
        f"{warehouse_dir.rstrip('/')}/_reports/Contacts_dropped_ids"
    )
    return published


#: Tables built by merges: entity, table, key and kind of merge, in order of merging.
MERGES = (
    ("conversation", "Conversations", "ConversationId", StoredTable.upsert),
    ("opportunity", "Opportunities", "OpportunityId", StoredTable.upsert),
    ("message", "Messages", "MessageId", StoredTable.append),
)


#: Cleaned rows of some landed records of a merged table; messages come with their parents.
CLEANED = {
    "conversation": N.normalize_conversations,
    "opportunity": N.normalize_opportunities,
    "message": N.normalize_messages,
}


def _records(t: CrmTables, entity: str, after_run: int | None = None) -> DataFrame:
    raw = t.raw(entity)
    raw = raw if after_run is None else raw.filter(F.col("run_id") > after_run)
    return N.with_parents(raw, t.raw("conversation")) if entity == "message" else raw


def cleaned_runs(t: CrmTables, entity: str, after_run: int | None = None) -> tuple[dict[int, int], Callable[[int], DataFrame]]:
    """The records of each run after ``after_run``, counted, and a reader of one run's cleaned rows.

    All runs are cleaned together, once, and written in a folder per run."""
    path = scratch_path(t.spark, f"{entity}-runs")
    rows = N.rows_by_run(_records(t, entity, after_run), entity)
    rows.hint("rebalance", F.col("RunId")).write.partitionBy("RunId").option("compression", CODEC).parquet(path)
    counts = {r.run_id: r["count"] for r in t.raw(entity).groupBy("run_id").count().collect()}  # one row per run
    written = {r.RunId for r in t.spark.read.schema(rows.schema).parquet(path).select("RunId").distinct().collect()}
    schema = rows.drop("RunId").schema

    def of(run: int) -> DataFrame:
        return t.spark.read.schema(schema).parquet(f"{path}/RunId={run}") if run in written else t.spark.createDataFrame([], schema)

    return counts, of


def merge_runs(t: CrmTables, entity: str, warehouse_dir: str) -> DataFrame:
    """Merge each landed run into the entity's table, oldest first, and report what each merge did.

    Returns ``RunId``, ``Inserted``, ``Updated`` and ``Skipped`` (the run's other
    records). Runs that the table already holds are not merged again: all of their
    records are skipped.
    """
    name, key, merge = next(m[1:] for m in MERGES if m[0] == entity)
    table = StoredTable(t.spark, f"{warehouse_dir.rstrip('/')}/{name}")
    last = table.last_run()
    counts, of = cleaned_runs(t, entity, last)
    report = []
    options = {"written": True} if merge is StoredTable.upsert else {}
    for run in sorted(counts):
        done = merge(table, of(run), key, run, run, **options) if last is None or run > last else Merged()
        report.append((run, done.inserted, done.updated, counts[run] - done.inserted - done.updated))
    return t.spark.createDataFrame(report, "RunId long, Inserted long, Updated long, Skipped long")


def update_tables(t: CrmTables, warehouse_dir: str) -> PublishedTables:
    """Bring all published tables up to date with the landed runs, in dependency order.

    Dimensions, contacts and appointments are rebuilt if a new run holds any;
    conversations and deals are upserted and messages appended from the new runs
    alone; the tags follow the contacts. Every table is audited while it is written,
    and the first failure stops the job. Without a new run nothing changes.
    """
    wh = warehouse_dir.rstrip("/")
    rebuilt = (
        ("Users", "users", "user"), ("Pipelines", "pipelines", "pipeline"),
        ("PipelineStages", "pipeline_stages", "pipeline"), ("Appointments", "appointments", "appointment"),
        ("CustomFields", "custom_fields", "custom_field"), ("Contacts", "contacts", "contact"),
    )
    for name, attr, entity in rebuilt:
        table, newest = StoredTable(t.spark, f"{wh}/{name}"), latest_run(t.raw(entity))
        if table.last() and table.last_run() == newest:
            continue
        df = getattr(t, attr)
        table.publish(df.coalesce(1) if name in ("Users", "Pipelines", "PipelineStages", "CustomFields") else df, f"run {newest}", newest, True)

    for entity, name, key, merge in MERGES:
        table, newest = StoredTable(t.spark, f"{wh}/{name}"), latest_run(t.raw(entity))
        if not table.last() or newest != table.last_run():
            merge(table, CLEANED[entity](_records(t, entity, table.last_run())), key, f"runs to {newest}", newest, True)

    contacts = StoredTable(t.spark, f"{wh}/Contacts")
    StoredTable(t.spark, f"{wh}/ContactTags").publish(V.contact_tags(contacts.read()), contacts.current_version())
    return PublishedTables(t.spark, wh)


def daily_refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    as_of: str | datetime | None = None,
) -> DataFrame:
    """The daily refresh: high-water marks and the re-extraction list, then every
    table brought up to date (``update_tables``), then every table and view counted."""
    wh = warehouse_dir.rstrip("/")
    t = CrmTables(spark, landing_dir)
    manifests = spark.read.parquet(f"{landing_dir.rstrip('/')}/extract_manifests.parquet")
    marks = M.high_watermark(spark, manifests, as_of)
    marks.write.mode("overwrite").parquet(f"{wh}/_refresh/high_watermark")
    M.changed_since(t.conversations, t.opportunities, t.appointments, as_of=as_of).write.mode("overwrite").parquet(
        f"{wh}/_refresh/changed_since"
    )
    return table_inventory(update_tables(t, wh), as_of).select("Name", "Rows")


def latest_run(raw: DataFrame) -> int | None:
    """The newest landed run stamp."""
    return raw.agg(F.max("run_id")).first()[0]
