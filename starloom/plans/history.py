"""A warehouse over time: what each batch changed in the dimensions, and starting anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import WAREHOUSE_TABLES
from starloom.operators.lineage import scratch_path, spread
from starloom.operators.ordinal import number_rows
from starloom.plans import inputs
from starloom.plans.batch import load_batch
from starloom.sinks.store import WarehouseStore


def load_in_batches(messages: DataFrame, store: WarehouseStore, batches: int) -> None:
    """Loads messages (seq, value) in ascending seq as batches 1, 2, ... of nearly equal size."""
    numbered = number_rows(spread(messages.select("seq", "value")), "seq", "place")
    n = numbered.count()
    batch = F.expr(f"(place * {batches} + {n} - 1) div {max(n, 1)}")
    # A folder for each batch, so that no batch reads the messages of the others.
    path = scratch_path(store.spark, "batches")
    numbered.select("seq", "value", batch.alias("batch")).write.partitionBy("batch").parquet(path)
    stored = store.spark.read.schema("seq bigint, value string, batch int").parquet(path)
    for i in range(1, batches + 1):
        load_batch(stored.where(F.col("batch") == i).select("seq", "value"), store, i)


def warehouse_history(spark: SparkSession, folder: str, batches: int = 10) -> DataFrame:
    """Loads the folder's topic in batches and returns every dimension row that a batch inserted or changed."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    load_in_batches(inputs.topic(spark, folder), store, batches)
    return store.history().withColumn("batch_id", F.col("batch_id").cast("int")).withColumnRenamed("batch_id", "batch_no")


def table_columns(store: WarehouseStore) -> DataFrame:
    """Every column of the eight tables in order, with its type and the number of rows of its table."""
    rows = []
    for name in WAREHOUSE_TABLES:
        table = store.read(name)
        n = table.count()
        rows += [(name, c.name, i, c.dataType.simpleString(), n) for i, c in enumerate(table.schema, 1)]
    return store.spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, row_count bigint")


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the folder's topic, resets the warehouse, and describes the tables as they are then."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    load_batch(inputs.topic(spark, folder), store, 0)
    store.reset(1)
    return table_columns(store)
