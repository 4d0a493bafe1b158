"""Every job of the library as a function of ``(spark, landing_dir)``.

``landing_dir`` is a folder holding the landed record tables
(``<entity>_records.parquet``) and, for the file audits, ``export_shards``
and ``extract_manifests``.  Each function builds the cleaned tables lazily
and returns the job's result as a DataFrame; nothing runs until an action.
Parameters keep each report's documented defaults.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadlens.plans import dashboard as D
from leadlens.plans import executive as Q
from leadlens.plans import outreach as O
from leadlens.plans import profiles as P
from leadlens.plans import reports as R
from leadlens.plans import views as V
from leadlens.plans.tables import CrmTables
from leadlens.session import ensure_utc
from leadlens.sources.landed import PLURALS

AsOf = str | datetime | None


def tables(spark: SparkSession, landing_dir: str) -> CrmTables:
    """The cleaned CRM tables over a landing folder (UTC session)."""
    return CrmTables(ensure_utc(spark), landing_dir)


# --- published tables ------------------------------------------------------
#
# Each ingest job gates the cleaned table on the field audit, writes it under
# ``warehouse_dir`` (a fresh folder under the shared checkpoint folder when
# not given), records the written files, and returns the published table.


def _warehouse(spark: SparkSession, warehouse_dir: str | None) -> str:
    from leadlens.session import scratch_path

    return warehouse_dir or scratch_path(spark, "warehouse")


def _publish(spark, df, warehouse_dir, name, audit=True, single_file=False) -> DataFrame:
    from leadlens.plans.refresh import publish_table

    return publish_table(df, _warehouse(spark, warehouse_dir), name, audit, single_file)


def ingest_contacts(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Contacts: one cleaned, typed row per contact id (records whose id
    cleans to NULL are counted in a report beside the table)."""
    from leadlens.plans.refresh import publish_contacts

    return publish_contacts(tables(spark, landing_dir), _warehouse(spark, warehouse_dir))


def ingest_conversations(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Conversations: one cleaned row per conversation id (latest state)."""
    return _publish(spark, tables(spark, landing_dir).conversations, warehouse_dir, "Conversations")


def ingest_messages(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Messages: first-seen record per message id, ids filled from the parent."""
    return _publish(spark, tables(spark, landing_dir).messages, warehouse_dir, "Messages")


def ingest_opportunities(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Opportunities with alternate field names resolved and cents dropped."""
    return _publish(spark, tables(spark, landing_dir).opportunities, warehouse_dir, "Opportunities")


def ingest_appointments(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Appointments with the assigned agent resolved from the users list."""
    return _publish(spark, tables(spark, landing_dir).appointments, warehouse_dir, "Appointments", audit=False)


def ingest_users(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Users (agents) with name, role and active flag resolved; one file."""
    return _publish(spark, tables(spark, landing_dir).users, warehouse_dir, "Users", False, True)


def ingest_deal_boards(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Pipelines dimension; one file."""
    return _publish(spark, tables(spark, landing_dir).pipelines, warehouse_dir, "Pipelines", False, True)


def ingest_board_stages(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """PipelineStages dimension, exploded from the pipelines' stage lists; one file."""
    return _publish(spark, tables(spark, landing_dir).pipeline_stages, warehouse_dir, "PipelineStages", False, True)


def ingest_custom_fields(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """CustomFields definitions; one file."""
    return _publish(spark, tables(spark, landing_dir).custom_fields, warehouse_dir, "CustomFields", False, True)


# --- derived tables and views ----------------------------------------------


def contact_tags(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """ContactTags bridge of lowercase tag slugs, written as a table."""
    return _publish(spark, tables(spark, landing_dir).contact_tags, warehouse_dir, "ContactTags", audit=False)


def tag_taxonomy(
    spark: SparkSession, landing_dir: str, as_of: AsOf = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Tags dictionary with usage counts and first/last contact dates, written as a table."""
    return _publish(spark, V.tag_taxonomy(tables(spark, landing_dir).contacts, as_of), warehouse_dir, "Tags", audit=False)


def daily_lead_funnel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per lead date and source: leads and stages ever reached."""
    return V.daily_lead_funnel(tables(spark, landing_dir))


def funnel_cohort(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weekly lead cohorts and stages reached within N days."""
    return V.funnel_cohort(tables(spark, landing_dir))


def lead_source_roi(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per lead source: leads, engagement, deals, wins and won value."""
    return V.lead_source_roi(tables(spark, landing_dir), as_of)


def agent_leaderboard(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per agent: leads, messages, replies, appointments, deals and value."""
    return V.agent_leaderboard(tables(spark, landing_dir), as_of)


def response_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per conversation: first inbound, first reply, seconds and SLA bucket."""
    return V.response_time(tables(spark, landing_dir))


def message_heatmap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Messages by direction, weekday, hour and type."""
    return V.message_heatmap(tables(spark, landing_dir))


def activity_decay(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per contact: last activity, days since and freshness bucket."""
    return V.activity_decay(tables(spark, landing_dir), as_of)


def tag_engagement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per tag: contacts, engaged, with deals, won deals and value."""
    return V.tag_engagement(tables(spark, landing_dir))


# --- executive queries -----------------------------------------------------


def deal_board_snapshot(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Deals by pipeline name and status, with those added in seven days."""
    return Q.deal_board_snapshot(tables(spark, landing_dir), as_of)


def top_stages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten stages holding the most deals."""
    return Q.top_stages(tables(spark, landing_dir))


def new_leads_by_tag(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Top tags of contacts added in seven days."""
    return Q.new_leads_by_tag(tables(spark, landing_dir), as_of)


def agent_outbound_week(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Top agents by outbound messages in seven days."""
    return Q.agent_outbound_week(tables(spark, landing_dir), as_of)


def response_sla(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of conversations per first-response bucket."""
    return Q.response_sla(tables(spark, landing_dir))


def stale_leads_by_agent(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Agents with the most cold and dormant contacts."""
    return Q.stale_leads_by_agent(tables(spark, landing_dir), as_of)


def best_tags(spark: SparkSession, landing_dir: str, min_contacts: int = 500) -> DataFrame:
    """Highest-engagement tags with enough contacts."""
    return Q.best_tags(tables(spark, landing_dir), min_contacts)


def dead_tags(spark: SparkSession, landing_dir: str, min_contacts: int = 1000) -> DataFrame:
    """Large tags with no engaged contact."""
    return Q.dead_tags(tables(spark, landing_dir), min_contacts)


def cohort_progression(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The latest eight weekly cohorts."""
    return Q.cohort_progression(tables(spark, landing_dir))


def hourly_outbound_sms(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Outbound SMS per hour of day."""
    return Q.hourly_outbound_sms(tables(spark, landing_dir))


def awaiting_reply(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Hot leads waiting for a reply."""
    return Q.awaiting_reply(tables(spark, landing_dir), as_of)


def stale_opportunities(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Open deals unmoved for over 30 days, by pipeline and stage."""
    return Q.stale_opportunities(tables(spark, landing_dir), as_of)


def daily_lead_trend(spark: SparkSession, landing_dir: str, as_of: AsOf = None, days: int = 30) -> DataFrame:
    """New contacts per day over the recent window."""
    return Q.daily_lead_trend(tables(spark, landing_dir), as_of, days)


def reply_rate_by_tag(spark: SparkSession, landing_dir: str, tags: list[str] | None = None) -> DataFrame:
    """Engagement rate of a list of lead-source tags."""
    return Q.reply_rate_by_tag(tables(spark, landing_dir), tags)


def agent_throughput(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per agent name: conversations and messages in seven days."""
    return Q.agent_throughput(tables(spark, landing_dir), as_of)


def wins_ledger(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every won deal with agent, pipeline and days to close."""
    return Q.wins_ledger(tables(spark, landing_dir))


def stage_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per pipeline: deals in closed, appointment, reply and SMS stages."""
    return Q.stage_map(tables(spark, landing_dir))


def phone_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One-row check of contact phone data."""
    return Q.phone_quality(tables(spark, landing_dir))


def tag_cooccurrence(spark: SparkSession, landing_dir: str, min_pairs: int = 1000) -> DataFrame:
    """Tag pairs most often on the same contact."""
    return Q.tag_cooccurrence(tables(spark, landing_dir), min_pairs)


def touch_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Contacts by number of outbound SMS received."""
    return Q.touch_distribution(tables(spark, landing_dir))


# --- parameterised reports -------------------------------------------------


def top_agents(
    spark: SparkSession, landing_dir: str, order_by: str = "OppsWon", limit: int = 20, as_of: AsOf = None
) -> DataFrame:
    """Agent leaderboard with names by a chosen measure."""
    return R.top_agents(tables(spark, landing_dir), order_by, limit, as_of)


def top_sources(
    spark: SparkSession, landing_dir: str, order_by: str = "LeadsTotal", limit: int = 25, min_leads: int = 0,
    as_of: AsOf = None,
) -> DataFrame:
    """Lead-source ranking with a size floor."""
    return R.top_sources(tables(spark, landing_dir), order_by, limit, min_leads, as_of)


def funnel_report(
    spark: SparkSession,
    landing_dir: str,
    since: str | None = None,
    until: str | None = None,
    source: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Daily funnel rows over a date range and optional source."""
    return R.funnel_report(tables(spark, landing_dir), since, until, source, limit)


def cohort_report(spark: SparkSession, landing_dir: str, weeks: int = 12) -> DataFrame:
    """The most recent weekly cohorts."""
    return R.cohort_report(tables(spark, landing_dir), weeks)


def response_time_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First-response latency per bucket."""
    return R.response_time_summary(tables(spark, landing_dir))


def busiest_slots(spark: SparkSession, landing_dir: str, direction: str | None = None, limit: int = 50) -> DataFrame:
    """Busiest weekday-hour slots."""
    return R.busiest_slots(tables(spark, landing_dir), direction, limit)


def top_tags(spark: SparkSession, landing_dir: str, order_by: str = "Contacts", limit: int = 25) -> DataFrame:
    """Tag engagement ranking by a chosen measure."""
    return R.top_tags(tables(spark, landing_dir), order_by, limit)


def activity_decay_summary(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Contacts and day range per freshness bucket."""
    return R.activity_decay_summary(tables(spark, landing_dir), as_of)


def find_contact(spark: SparkSession, landing_dir: str, query: str = "a", limit: int = 10) -> DataFrame:
    """Contacts matching a search string, newest first."""
    return R.find_contact(tables(spark, landing_dir), query, limit)


def recent_conversations(spark: SparkSession, landing_dir: str, limit: int = 10) -> DataFrame:
    """Most recently active conversations."""
    return R.recent_conversations(tables(spark, landing_dir), limit)


def recent_messages(spark: SparkSession, landing_dir: str, limit: int = 20, direction: str | None = None) -> DataFrame:
    """Latest messages, named by their own contact."""
    return R.recent_messages(tables(spark, landing_dir), limit, direction)


def list_boards(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pipelines with stage and deal counts."""
    return R.list_boards(tables(spark, landing_dir))


def opportunities_by_stage(
    spark: SparkSession, landing_dir: str, pipeline: str | None = None, status: str | None = None
) -> DataFrame:
    """Deals and value per stage."""
    return R.opportunities_by_stage(tables(spark, landing_dir), pipeline, status)


def recent_opportunities(spark: SparkSession, landing_dir: str, limit: int = 10, status: str | None = None) -> DataFrame:
    """Newest deals with contact, pipeline and stage names."""
    return R.recent_opportunities(tables(spark, landing_dir), limit, status)


# --- dashboard datasets ----------------------------------------------------


def kpi_totals(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """One row of headline counts."""
    return D.kpi_totals(tables(spark, landing_dir), as_of)


def funnel_window(
    spark: SparkSession, landing_dir: str, as_of: AsOf = None, days: int = 30, by_source: bool = False
) -> DataFrame:
    """Daily funnel sums over a recent window."""
    return D.funnel_window(tables(spark, landing_dir), as_of, days, by_source)


def funnel_totals(
    spark: SparkSession, landing_dir: str, as_of: AsOf = None, days: int = 30, by_source: bool = False
) -> DataFrame:
    """Totals and shares of the funnel window."""
    return D.funnel_totals(tables(spark, landing_dir), as_of, days, by_source)


def funnel_long(spark: SparkSession, landing_dir: str, as_of: AsOf = None, days: int = 30) -> DataFrame:
    """The funnel window in long form."""
    return D.funnel_long(tables(spark, landing_dir), as_of, days)


def agent_overview(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """The agents page dataset."""
    return D.agent_overview(tables(spark, landing_dir), as_of)


def heatmap_pivot(
    spark: SparkSession, landing_dir: str, direction: str = "outbound", message_type: str | None = None
) -> DataFrame:
    """Weekday x hour matrix of message counts."""
    return D.heatmap_pivot(tables(spark, landing_dir), direction, message_type)


def hourly_totals(
    spark: SparkSession, landing_dir: str, direction: str = "outbound", message_type: str | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Messages per hour of day for one direction; the message types to choose from are
    listed in ``<warehouse>/MessageTypes``."""
    t = tables(spark, landing_dir)
    R.message_types(t, direction).coalesce(1).write.mode("overwrite").parquet(f"{_warehouse(spark, warehouse_dir)}/MessageTypes")
    return D.hourly_totals(t, direction, message_type)


def tag_overview(spark: SparkSession, landing_dir: str, min_contacts: int = 500) -> DataFrame:
    """Headline figures of the tags page."""
    return D.tag_overview(tables(spark, landing_dir), min_contacts)


def board_status_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per pipeline name: deals and open, lost, won counts."""
    return D.board_status_summary(tables(spark, landing_dir))


def stage_idle(spark: SparkSession, landing_dir: str, pipeline: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Per stage of one pipeline: deals and mean idle days."""
    return D.stage_idle(tables(spark, landing_dir), pipeline, as_of)


# --- profiles --------------------------------------------------------------


def contact_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile of the contact base."""
    return P.contact_profile(tables(spark, landing_dir))


def conversation_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile of conversations."""
    return P.conversation_profile(tables(spark, landing_dir))


def message_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile of messages."""
    return P.message_profile(tables(spark, landing_dir))


def message_time_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Zero-filled message counts per hour and weekday."""
    return P.message_time_profile(tables(spark, landing_dir))


def funnel_rollup(
    spark: SparkSession, landing_dir: str, as_of: AsOf = None, days: int = 90, by_source: bool = False
) -> DataFrame:
    """Six-stage funnel of recent leads with a total row."""
    return P.funnel_rollup(tables(spark, landing_dir), as_of, days, by_source)


def response_distribution(spark: SparkSession, landing_dir: str, as_of: AsOf = None, days: int = 30) -> DataFrame:
    """First-response distribution over a recent window."""
    return P.response_distribution(tables(spark, landing_dir), as_of, days)


def response_percentiles(spark: SparkSession, landing_dir: str, as_of: AsOf = None, days: int = 30) -> DataFrame:
    """p50, p90, p99 first-response seconds over a recent window."""
    return P.response_percentiles(tables(spark, landing_dir), as_of, days)


def board_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pipeline health by id with labels for unknown references."""
    return P.board_health(tables(spark, landing_dir))


def tag_extremes(spark: SparkSession, landing_dir: str, min_contacts: int = 200, top: int = 30) -> DataFrame:
    """Best and worst tags by engagement rate."""
    return P.tag_extremes(tables(spark, landing_dir), min_contacts, top)


# --- outreach --------------------------------------------------------------


def reach_cube(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Messages sent and contacts reached by agent, source, type and month, with all totals."""
    return O.reach_cube(tables(spark, landing_dir))


def outbound_text_replies(spark: SparkSession, landing_dir: str, reply_hours: int = 24) -> DataFrame:
    """Per text sent, how often it was answered in time."""
    return O.outbound_text_replies(tables(spark, landing_dir), reply_hours)


def verify_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whether every file that the extraction manifests list has landed in full, and files that none lists."""
    from leadlens.operators.quality import verify_landing as verify

    t, manifests = tables(spark, landing_dir), spark.read.parquet(f"{landing_dir.rstrip('/')}/extract_manifests.parquet")
    return verify(manifests, {name: t.raw(entity) for entity, name in PLURALS.items()})


# --- merges and delta planning ---------------------------------------------


def _merged(spark: SparkSession, landing_dir: str, warehouse_dir: str | None, entity: str) -> DataFrame:
    from leadlens.plans.refresh import merge_runs

    return merge_runs(tables(spark, landing_dir), entity, _warehouse(spark, warehouse_dir))


def append_messages(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Per extraction run: message ids inserted (append-only) and records skipped;
    each run is merged into ``<warehouse>/Messages``."""
    return _merged(spark, landing_dir, warehouse_dir, "message").drop("Updated")


def upsert_conversations(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Per extraction run: conversation ids inserted, updated and skipped;
    each run is merged into ``<warehouse>/Conversations``."""
    return _merged(spark, landing_dir, warehouse_dir, "conversation")


def upsert_opportunities(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Per extraction run: deal ids inserted, updated and skipped;
    each run is merged into ``<warehouse>/Opportunities``."""
    return _merged(spark, landing_dir, warehouse_dir, "opportunity")


def high_watermark(spark: SparkSession, landing_dir: str, as_of: AsOf = None, lookback_days: int = 2) -> DataFrame:
    """Per entity, the time the next delta run reads from."""
    from leadlens.operators.merge import high_watermark as marks

    manifests = spark.read.parquet(f"{landing_dir.rstrip('/')}/extract_manifests.parquet")
    return marks(ensure_utc(spark), manifests, as_of, lookback_days)


def changed_since(
    spark: SparkSession, landing_dir: str, since: AsOf = None, as_of: AsOf = None, window_days: int = 7
) -> DataFrame:
    """Conversations, deals and appointments a delta run must re-extract."""
    from leadlens.operators.merge import changed_since as changed

    t = tables(spark, landing_dir)
    return changed(t.conversations, t.opportunities, t.appointments, since, as_of, window_days)


def backfill_window(
    spark: SparkSession,
    landing_dir: str,
    as_of: AsOf = None,
    since_days: int = 90,
    min_days: int = 0,
    cap: int | None = None,
) -> DataFrame:
    """Conversations whose message history a backfill loads, newest first;
    their messages are loaded into ``<warehouse>/BackfillMessages``."""
    from leadlens.operators.merge import backfill_messages
    from leadlens.operators.merge import backfill_window as window

    t = tables(spark, landing_dir)
    selected = window(t.conversations, as_of, since_days, min_days, cap)
    root = _warehouse(spark, None)
    backfill_messages(t.messages, selected).write.mode("overwrite").parquet(f"{root}/BackfillMessages")
    return selected


def referenced_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Owner ids referenced by contacts or deals, and whether a user exists."""
    from leadlens.operators.merge import referenced_users as refs

    t = tables(spark, landing_dir)
    return refs(t.contacts, t.opportunities, t.users)


def keyset_page(
    spark: SparkSession, landing_dir: str, after_ts: AsOf = None, after_id: str | None = None, limit: int = 100
) -> DataFrame:
    """One page of contacts after a (time, id) cursor."""
    from leadlens.operators.merge import keyset_page as page

    return page(tables(spark, landing_dir).contacts, after_ts, after_id, limit)


def mask_pii(spark: SparkSession, landing_dir: str) -> DataFrame:
    """PII-masked preview of Contacts."""
    from leadlens.operators.mask import mask_pii as mask

    return mask(tables(spark, landing_dir).contacts)


def _published(spark: SparkSession, landing_dir: str, warehouse_dir: str | None) -> CrmTables:
    """The published tables of a warehouse, brought up to date with the landed runs."""
    from leadlens.plans.refresh import update_tables

    return update_tables(tables(spark, landing_dir), _warehouse(spark, warehouse_dir))


def register_views(spark: SparkSession, landing_dir: str, min_leads: int = 1, warehouse_dir: str | None = None) -> DataFrame:
    """Register the published tables and their views for ad-hoc SQL, then run a parameterised query."""
    from leadlens.plans.refresh import register_views as register

    register(_published(spark, landing_dir, warehouse_dir))
    return spark.sql(
        "SELECT LeadSource, LeadsTotal, EngagedContacts FROM lead_source_roi "
        "WHERE LeadsTotal >= :min_leads ORDER BY LeadsTotal DESC, LeadSource",
        args={"min_leads": min_leads},
    )


def table_inventory(spark: SparkSession, landing_dir: str, as_of: AsOf = None, warehouse_dir: str | None = None) -> DataFrame:
    """Row count and latest extraction time of every published table and its views."""
    from leadlens.plans.refresh import table_inventory as inventory

    return inventory(_published(spark, landing_dir, warehouse_dir), as_of)


def daily_refresh(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None, as_of: AsOf = None
) -> DataFrame:
    """Run the daily refresh into a warehouse folder; row count per table and view.

    Without ``warehouse_dir`` a fresh folder under the session's shared
    checkpoint folder is used."""
    from leadlens.plans.refresh import daily_refresh as refresh
    from leadlens.session import scratch_path

    return refresh(ensure_utc(spark), landing_dir, warehouse_dir or scratch_path(spark, "warehouse"), as_of)


def incremental_views(spark: SparkSession, landing_dir: str, as_of: AsOf = None, warehouse_dir: str | None = None) -> DataFrame:
    """Bring the eight analytic views up to date run by run; per run and view, its rows and
    how many the run added, changed and removed."""
    from leadlens.plans.incremental import update_views

    return update_views(tables(spark, landing_dir), _warehouse(spark, warehouse_dir), as_of)


# --- CSV shards --------------------------------------------------------------


def _shards(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.parquet(f"{landing_dir.rstrip('/')}/export_shards.parquet")


def export_csv_shards(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None, shard_size: int = 5000
) -> DataFrame:
    """Write Contacts as CSV shards, then read the files back as strings.

    The shards are written to a scratch folder first and must pass the audit gate
    there; if they fail, the job fails and ``out_dir`` stays as it is."""
    from leadlens.operators.quality import audit_gate as gate
    from leadlens.operators.quality import enforce_gate
    from leadlens.session import scratch_path
    from leadlens.sources.shards import CONTACT_COLUMNS, read_shard_files, rows_as_written, shard_records, write_csv_shards

    draft, contacts = scratch_path(spark, "contacts-csv"), tables(spark, landing_dir).contacts
    write_csv_shards(contacts, draft, shard_size)
    enforce_gate(gate(read_shard_files(spark, draft, "Contacts")))
    if out_dir:
        write_csv_shards(contacts, out_dir, shard_size)
    return rows_as_written(shard_records(read_shard_files(spark, out_dir or draft, "Contacts")), CONTACT_COLUMNS)


def load_contact_shards(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Typed Contacts loaded from exported CSV shards into a warehouse table
    (wrong-width records quarantined with file and line)."""
    from leadlens.sources.shards import load_table, shard_records

    return load_table(shard_records(_shards(spark, landing_dir)), "Contacts", _warehouse(spark, warehouse_dir), "Contacts")


def load_message_shards(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Typed Messages loaded from exported CSV shards into a warehouse table
    (wrong-width records quarantined with file and line)."""
    from leadlens.sources.shards import load_table, shard_records

    return load_table(shard_records(_shards(spark, landing_dir)), "ConversationMessages", _warehouse(spark, warehouse_dir), "Messages")


def audit_shard_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Byte-level checks of each CSV shard."""
    from leadlens.operators.quality import audit_shard_files as audit

    return audit(_shards(spark, landing_dir))


def audit_shard_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Wrong-width and empty-key rows per CSV shard."""
    from leadlens.operators.quality import audit_shard_rows as audit

    return audit(_shards(spark, landing_dir))


def audit_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Field values breaking the cleaning rules, per shard and column."""
    from leadlens.operators.quality import audit_fields as audit

    return audit(_shards(spark, landing_dir))


def audit_long_fields(spark: SparkSession, landing_dir: str, over: int = 1000, k: int = 5) -> DataFrame:
    """The longest field values per shard."""
    from leadlens.operators.quality import audit_long_fields as audit

    return audit(_shards(spark, landing_dir), over, k)


def audit_gate(spark: SparkSession, landing_dir: str, entity: str | None = None) -> DataFrame:
    """Per-shard issues and pass flags of the publish gate."""
    from leadlens.operators.quality import audit_gate as gate

    return gate(_shards(spark, landing_dir), entity)


def build_manifest(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Manifest of the CSV shards (rows, bytes, digest, fingerprint, totals),
    written as JSON per entity and returned."""
    from leadlens.operators.quality import build_manifest as manifest
    from leadlens.operators.quality import write_manifest

    m = manifest(_shards(spark, landing_dir))
    write_manifest(m, out_dir or _warehouse(spark, None) + "/_manifests/shards")
    return m


# --- page helpers --------------------------------------------------------------


def message_types(spark: SparkSession, landing_dir: str, direction: str = "outbound") -> DataFrame:
    """The distinct message types (NULL included) of one direction."""
    return R.message_types(tables(spark, landing_dir), direction)


def agent_page_totals(spark: SparkSession, landing_dir: str, as_of: AsOf = None) -> DataFrame:
    """Agents, leads, outbound and 7-day outbound totals of the agents page."""
    return D.agent_page_totals(D.agent_overview(tables(spark, landing_dir), as_of))


def response_by_agent(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First-response buckets and mean reply seconds per agent."""
    return Q.response_by_agent(tables(spark, landing_dir))
