"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import scratch_path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared scratch folder and read back.

    Later steps then neither repeat its work nor depend on an executor that held it.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``root``.

    ``links`` has two columns of one type. Each round points every node at the
    smallest of its neighbourhood, first the larger neighbours, then the smaller
    ones, so the number of rounds grows with the logarithm of the longest chain
    and no step gathers a node's neighbours in one place. A root is no row of its own.
    """
    a, b = links.columns
    edges = saved(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links"
    )
    seen = None
    while (now := _fingerprint(edges)) != seen:
        seen = now
        edges = saved(_towards_smallest(_larger_to_smallest(edges)), "links")
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("node", "root") % 1_000_003)).first())


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
    joined = both.join(smallest, "node").where(F.col("root") > F.col("node"))
    return joined.select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()


def _towards_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(smallest, "node").where(F.col("root") != F.col("low")).select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(smallest.select("node", F.col("low").alias("root"))).distinct()
