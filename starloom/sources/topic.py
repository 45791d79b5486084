"""The sales topic as a batch or streaming DataFrame of (seq, value).

seq is the record's arrival position: partition * 2^40 + offset, so ascending
seq is arrival order within a partition.  Offline, the topic is a folder of
Parquet files of topic records; online it is Kafka, read from the earliest
offset.  Nothing is filtered or parsed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = ("seq bigint, topic_partition int, topic_offset bigint, "
                "broker_ts timestamp, value string")
PARTITION_SHIFT = 40


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All records of an offline topic (a Parquet file or folder)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


#: By default a stream silently skips new files over a week older than the newest it has seen.
NEVER_TOO_OLD = "36500d"


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An offline topic (folder, or a single Parquet file) as an unbounded stream.

    Files are taken oldest first, however old they are; no watermark is set.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                 options: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic from its earliest offsets as (seq, topic_partition, topic_offset, broker_ts, value).

    Needs the spark-sql-kafka package on the cluster.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        (F.shiftleft(F.col("partition").cast("bigint"), PARTITION_SHIFT) + F.col("offset")).alias("seq"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
    )


def publish_to_folder(values: DataFrame, folder: str, first_offset: int = 0,
                      partition: int = 0) -> DataFrame:
    """Publish envelope values to an offline topic folder, in the frame's order column.

    values: (order, value), where order gives the publish order.  Records get
    dense offsets from first_offset on one partition.  Files are appended, so
    successive calls make successive, later files.  Returns what was written.
    """
    from starloom.operators.ordinal import number_rows

    return append_to_folder(number_rows(values.select("order", "value"), "order", "topic_offset", first_offset - 1), folder, partition)


def append_to_folder(numbered: DataFrame, folder: str, partition: int = 0) -> DataFrame:
    """Append values that have their topic_offset to one partition of an offline topic folder; returns what was written."""
    records = numbered.select(
        (F.lit(partition).cast("bigint") * F.lit(1 << PARTITION_SHIFT) + F.col("topic_offset")).alias("seq"),
        F.lit(partition).cast("int").alias("topic_partition"),
        "topic_offset",
        F.current_timestamp().alias("broker_ts"),
        F.col("value"),
    )
    records.write.mode("append").parquet(folder)
    return records


def publish_to_kafka(values: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish values without a key, acknowledged by all replicas; the write flushes."""
    (values.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all")
     .option("topic", topic)
     .save())
