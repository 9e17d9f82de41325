"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscope.session import checkpoint_dir


LINKS_PER_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node's component by its smallest node.

    links has columns ``a`` and ``b``; self-links and nulls are ignored.  Returns
    (node, component) for every node but the smallest of each component.  Each round
    hangs the larger neighbours of a node, then the smaller ones, on its smallest
    neighbour, and is checkpointed in as many files as the links need; the number of rounds
    grows with the logarithm of the longest chain.  A node with very many links costs partial minima and a join
    that Spark can split.
    """
    checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a != b and a > b").distinct().checkpoint()
    )
    tasks = tasks_for(edges)
    while not _is_flat(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        hung = _hang(larger).select("a", "b", "low")
        edges = (
            hung.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct().coalesce(tasks).checkpoint()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def tasks_for(rows: DataFrame) -> int:
    """How many tasks store links between these rows, so that few links do not make many small files."""
    return 1 + rows.count() // LINKS_PER_TASK


def _hang(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest node among a and its neighbours."""
    lows = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(lows, "a")


def _is_flat(edges: DataFrame) -> bool:
    """Whether every node hangs on one node that itself hangs on none."""
    uppers = edges.groupBy("a").agg(F.count("*").alias("n"))
    centres = edges.select(F.col("b").alias("a")).distinct()
    chained = uppers.join(centres.withColumn("centre", F.lit(True)), "a", "left").where("n > 1 or centre")
    return chained.isEmpty()
