"""Surrogate keys that follow a stated order and ignore partitioning.

A global ``row_number()`` runs in a single task, and
``monotonically_increasing_id()`` depends on how rows happen to be split.
Instead the rows are range-partitioned on a total order, sorted within each
partition and checkpointed (so retries see the same split); one small
aggregate gives each partition's row count, and every row's id is the start
value plus the rows of earlier partitions plus its position.  The result is
start + global rank, whatever the partitioning or cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscope.session import checkpoint_dir


def assign_ids(df: DataFrame, id_column: str, order: list[Column], start: int) -> DataFrame:
    """Add ``id_column`` = start + 1, start + 2, ... following ``order`` (a total order)."""
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first_pos")
    )
    # One row per partition: a running total over them is tiny by construction.
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", "_first_pos", F.coalesce(before, F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(
            id_column,
            (F.lit(start) + F.col("_offset") + F.col("_pos") - F.col("_first_pos") + F.lit(1)).cast("bigint"),
        )
        .drop("_part", "_pos", "_first_pos", "_offset")
    )
