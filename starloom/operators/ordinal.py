"""Dense 1-based numbering in a global order without a single-task window.

Rows are range-partitioned and sorted on the order column, numbered within
their partition, and offset by the row counts of all earlier partitions.  The
per-partition counts form a table bounded by the partition count, which is the
only thing broadcast.  The numbered rows are checkpointed so that a recomputed
partition can never disagree with the counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.lineage import cut


def number_rows(df: DataFrame, order_col: str, out_col: str, start_after: Column | int = 0,
                partitions: int | None = None,
                expand: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """df with out_col = start_after + rank of order_col (1-based, no gaps).

    order_col must be unique.  start_after is a literal or a one-value Column
    such as the previous maximum key.  expand may turn each sorted row into
    several, in order, by a narrow projection such as explode; then those are
    numbered, though only the rows they come from were shuffled.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (expand(df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col))
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = ranged.join(F.broadcast(starts), "_pid").withColumn(
        out_col, (base + F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint"))
    return numbered.drop("_pid", "_mid", "_first", "_before")
