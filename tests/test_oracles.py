"""Queries that have a SQL statement of their result agree with DuckDB."""

from __future__ import annotations

import duckdb

from leadlens.operators.merge import HIGH_WATERMARK_SQL, high_watermark


def test_high_watermark_matches_duckdb(spark, landing):
    manifests = f"{landing}/extract_manifests.parquet"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW extract_manifests AS SELECT * FROM read_parquet('{manifests}')")
    expected = [(e, ts) for e, ts in con.execute(HIGH_WATERMARK_SQL).fetchall()]
    got = [(r.Entity, r.Since) for r in high_watermark(spark, spark.read.parquet(manifests)).collect()]
    assert got == expected
