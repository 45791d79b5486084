"""Sales per hour of sending, kept up to date while the topic is read.

The totals of each hour are the state of a streaming aggregation, which Spark
keeps in its state store and restores after a restart.  After every micro-batch
only the hours that changed are published, under the batch's number, so that a
batch that runs again replaces its own rows.  There is no watermark: a message
that arrives days late still counts in its own hour, and the state holds one
row for each hour, however many sales there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.lineage import scratch_path
from starloom.operators.quality import valid_facts
from starloom.plans import inputs
from starloom.plans.warehouse import kept, prepare
from starloom.sources.topic import stream_topic

PUBLISHED = "hour_start timestamp, facts bigint, units bigint, revenue decimal(22,2), batch_id bigint"
#: Seconds around 1970 that a timestamp can hold (some 290,000 years); others, and NaN, have no hour.
LAST_SECOND = 9_000_000_000_000


def hour_of(epoch: Column) -> Column:
    """Start of the UTC clock hour that holds a moment given in seconds since 1970."""
    start = F.floor(epoch / 3600) * 3600
    return F.when(F.abs(epoch) <= LAST_SECOND, F.timestamp_seconds(start))


def hourly_totals(messages: DataFrame) -> DataFrame:
    """Facts, units and revenue per hour of sending, of a batch or stream of (seq, value) records."""
    facts = valid_facts(kept(prepare(messages)), "sent_epoch")
    return facts.groupBy(hour_of(F.col("sent_epoch")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("facts"), F.sum("quantity").alias("units"),
        F.sum("total_price").cast("decimal(22,2)").alias("revenue"))


def start_hourly_sales(stream: DataFrame, published: str, checkpoint: str,
                       processing_time: str | None = None) -> StreamingQuery:
    """Starts publishing changed hours under `published`; without a processing time, reads what is there and stops."""
    def publish(changed: DataFrame, batch_id: int) -> None:
        # A shuffle of the few changed hours: coalesce(1) would put the whole aggregation and its state into one task.
        changed.repartition(1).write.mode("overwrite").parquet(f"{published}/batch_id={batch_id}")

    writer = hourly_totals(stream).writeStream.outputMode("update").foreachBatch(publish)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def hourly_sales(spark: SparkSession, published: str) -> DataFrame:
    """The latest published totals of every hour."""
    rows = spark.read.schema(PUBLISHED).parquet(published)
    latest = rows.groupBy("hour_start").agg(F.max_by(F.struct("facts", "units", "revenue"), "batch_id").alias("last"))
    return latest.select("hour_start", "last.*")


def live_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the folder's topic to its end and returns the hours as published."""
    published = scratch_path(spark, "hourly-sales")
    stream = stream_topic(spark, inputs.table_path(folder, "topic_messages"))
    start_hourly_sales(stream, published, scratch_path(spark, "stream")).awaitTermination()
    return hourly_sales(spark, published)
