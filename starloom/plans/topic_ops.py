"""Operational views of the topic: replays, consumer positions, lag and late envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.decode import decode_envelope
from starloom.plans import inputs

# Expected-result SQL (DuckDB) over the input tables, used to test the queries below.
REPLAYED_MESSAGES_SQL = """
SELECT min(seq) AS first_seq, count(*) AS copies, max(seq) AS last_seq,
       CAST(length(value) AS INTEGER) AS value_length
FROM topic_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""

LATEST_POSITION_SQL = """
SELECT group_id, topic_partition, committed_offset AS position
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic_partition
                                   ORDER BY committed_at DESC, committed_offset DESC) AS rn
      FROM consumer_commits) WHERE rn = 1
"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = f"""
SELECT t.seq, t.topic_partition, t.topic_offset, t.value
FROM topic_messages t
LEFT JOIN ({LATEST_POSITION_SQL}) p ON p.topic_partition = t.topic_partition AND p.group_id = 'warehouse-loader'
WHERE t.topic_offset >= coalesce(p.position, 0)
"""

CONSUMER_LAG_SQL = f"""
WITH ends AS (SELECT topic_partition, max(topic_offset) + 1 AS end_offset
              FROM topic_messages GROUP BY topic_partition),
     groups AS (SELECT DISTINCT group_id FROM consumer_commits)
SELECT g.group_id, e.topic_partition, e.end_offset, coalesce(p.position, 0) AS position,
       greatest(e.end_offset - coalesce(p.position, 0), 0) AS lag
FROM groups g CROSS JOIN ends e
LEFT JOIN ({LATEST_POSITION_SQL}) p ON p.group_id = g.group_id AND p.topic_partition = e.topic_partition
"""

TOPIC_SCAN_SQL = "SELECT seq, value FROM topic_messages"


def replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic values that occur at two or more positions, compared byte for byte.

    Values are grouped by a 256-bit digest first, so only digests are shuffled
    for the whole topic; the few candidate rows are then grouped on the value
    itself, which keeps the result exact.
    """
    t = inputs.topic(spark, folder).where(F.col("value").isNotNull())
    digests = t.select("seq", F.sha2(F.col("value"), 256).alias("h"))
    repeated = digests.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("h")
    candidates = (t.select("seq", "value", F.sha2(F.col("value"), 256).alias("h"))
                  .join(repeated, "h", "left_semi"))
    out = candidates.groupBy("value").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"),
        F.max("seq").alias("last_seq"), F.length(F.first("value")).alias("value_length"))
    return out.where("copies >= 2").select("first_seq", "copies", "last_seq",
                                           F.col("value_length").cast("int").alias("value_length"))


def latest_positions(commits: DataFrame) -> DataFrame:
    """(group_id, topic_partition, position): offset of the latest commit by time, ties larger offset."""
    return commits.groupBy("group_id", "topic_partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("position"))


def resume_from_committed_offsets(spark: SparkSession, folder: str,
                                  group_id: str = "warehouse-loader") -> DataFrame:
    """Topic records at or after the group's latest committed position per partition."""
    positions = (latest_positions(inputs.consumer_commits(spark, folder)
                                  .where(F.col("group_id") == group_id))
                 .select("topic_partition", "position"))
    t = inputs.topic(spark, folder)
    return (t.join(positions, "topic_partition", "left")
            .where(F.col("topic_offset") >= F.coalesce("position", F.lit(0)))
            .select("seq", "topic_partition", "topic_offset", "value"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group and topic partition: end offset, position and lag.

    Every group is paired with every partition of the topic.  The group list
    is tiny (the consumer groups of one topic) and is the only thing taken to
    the driver.
    """
    commits = inputs.consumer_commits(spark, folder)
    ends = inputs.topic(spark, folder).groupBy("topic_partition").agg(
        (F.max("topic_offset") + 1).alias("end_offset"))
    groups = [r[0] for r in commits.select("group_id").distinct().collect()]
    pairs = ends.withColumn("group_id", F.explode(F.array(*[F.lit(g) for g in groups])
                                                  if groups else F.array().cast("array<string>")))
    pos = latest_positions(commits)
    out = pairs.join(pos, ["group_id", "topic_partition"], "left").withColumn(
        "position", F.coalesce("position", F.lit(0)).cast("bigint"))
    return out.select("group_id", "topic_partition", F.col("end_offset").cast("bigint").alias("end_offset"),
                      "position",
                      F.greatest(F.col("end_offset") - F.col("position"), F.lit(0)).cast("bigint").alias("lag"))


def late_envelopes(spark: SparkSession, folder: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Records whose envelope send time lags the broker time by more than the threshold."""
    t = inputs.topic(spark, folder)
    joined = (t.select("seq", "broker_ts", decode_envelope(F.col("value")).getField("sent_epoch")
                       .alias("sent_epoch"))
              .where(F.col("sent_epoch").isNotNull()))
    delay = F.unix_micros("broker_ts") / F.lit(1e6) - F.col("sent_epoch")
    return (joined.withColumn("delay_seconds", delay.cast("double"))
            .where(F.col("delay_seconds") > F.lit(threshold_seconds))
            .select("seq", F.timestamp_micros(F.floor(F.col("sent_epoch") * F.lit(1e6)).cast("bigint"))
                    .alias("sent_at"), "broker_ts", "delay_seconds"))
