"""Ordering helpers: top-k and an exact, distributed global rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW_BITS = 33  # monotonically_increasing_id keeps the in-partition index here


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k
    that is merged, so no task ever holds more than ``k`` rows per input
    partition."""
    return df.orderBy(*order).limit(k)


def clamp(value: int | None, low: int, high: int, default: int) -> int:
    """A report limit clamped to ``[low, high]``."""
    if value is None:
        value = default
    return max(low, min(high, int(value)))


def with_global_rank(df: DataFrame, order: list[Column], name: str = "Rank") -> DataFrame:
    """Attach a 1-based rank in ``order`` (which must end in a unique key).

    A range-partitioned sort gives each partition a contiguous slice of the
    order; each row's index inside its partition plus the row count of all
    earlier partitions is its rank.  Only per-partition counts (one row per
    partition) are combined centrally, so no task sees more than its slice.
    """
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(_running_by_part()) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _LOW_BITS)
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_mid", "_offset")
    )


def _running_by_part():
    from pyspark.sql import Window

    # One row per partition of the sorted data: a handful of rows at most.
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
