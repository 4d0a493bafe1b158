"""Plan checks: no Cartesian products and no Python UDFs in the analytic jobs."""

from __future__ import annotations

import inspect

import pytest

from leadlens import catalog

# Jobs that write to storage, or parse CSV files in Python workers by design.
SKIP = {
    "tables", "daily_refresh", "export_csv_shards", "register_views", "load_contact_shards", "load_message_shards",
    "audit_shard_files", "audit_shard_rows", "audit_fields", "audit_long_fields", "audit_gate", "build_manifest",
    "ingest_contacts", "ingest_conversations", "ingest_messages", "ingest_opportunities", "ingest_appointments",
    "ingest_users", "ingest_deal_boards", "ingest_board_stages", "ingest_custom_fields", "contact_tags",
    "tag_taxonomy",
}
JOBS = sorted(
    n for n, f in inspect.getmembers(catalog, inspect.isfunction)
    if f.__module__ == catalog.__name__ and not n.startswith("_") and n not in SKIP
)


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cartesian_or_python(spark, data_root, name):
    df = getattr(catalog, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
