"""Exact distributed ranking equals a sort done in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadlens.functions.ranking import clamp, with_global_rank


def test_global_rank_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:05d}", rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    ranked = with_global_rank(df, [F.desc("v"), F.asc("k")], "Rank")
    got = {r.k: r.Rank for r in ranked.collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_clamp():
    assert clamp(None, 1, 100, 20) == 20
    assert clamp(0, 1, 100, 20) == 1
    assert clamp(1000, 1, 100, 20) == 100
