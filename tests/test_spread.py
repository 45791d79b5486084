"""Inputs whose rows sit in few partitions are spread before heavy work."""

from pyspark.sql import functions as F

from starloom.operators.lineage import spread


def test_one_row_group_is_spread_over_all_cores(spark, scratch):
    rows = spark.range(40_000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text"))
    rows.coalesce(1).write.parquet(f"{scratch}/one")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        table = spark.read.parquet(f"{scratch}/one")
        cores = spark.sparkContext.defaultParallelism
        assert table.rdd.getNumPartitions() >= cores
        sizes = [r["count"] for r in spread(table).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(sizes) == 40_000 and max(sizes) * cores <= 2 * sum(sizes)
    even = spark.range(0, 1000, 1, 2 * cores)
    assert spread(even) is even
