"""Shared-folder helpers: reliable checkpoints and scratch tables.

Iterative jobs cut their lineage with DataFrame.checkpoint(), which writes to
the folder the cluster names in spark.checkpoint.dir.  That folder must be
shared by all executors; nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from spark.checkpoint.dir if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for written tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starloom-{name}-{uuid.uuid4().hex[:12]}"


def cut(df: DataFrame) -> DataFrame:
    """Materialize df to the shared checkpoint folder and drop its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the cluster's cores before heavy per-row work.

    A scan of a few large files or a small topic batch can arrive in fewer
    partitions than there are cores; JSON decoding is CPU-bound, so those are
    spread with a round-robin shuffle.  So are those with most rows in a few
    partitions: a Parquet file is cut by size, but all rows of a row group go to
    the partition that holds its middle.  Other inputs are returned unchanged,
    so big scans with even partitions never pay for an extra shuffle.
    """
    cores, n = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if n >= cores:
        sizes = df.select(F.spark_partition_id().alias("part")).groupBy("part").count()
        largest, rows = sizes.agg(F.max("count"), F.sum("count")).first()
        if not rows or largest * cores <= 2 * rows:
            return df
    return df.repartition(max(n, cores))
