"""Watching the CSV drop folder: each new data file is loaded exactly once.

The stream lists new files only (binaryFile source, content not read); each
micro-batch reads its files with the batch CSV reader and loads them through
the same batch loader as the topic stream.  The stream checkpoint records
which files are done, and the store's commit makes every batch idempotent, so
a restart never reads a finished file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.batch import load_batch
from starloom.sinks.store import WarehouseStore
from starloom.sources import landing
from starloom.sources.topic import NEVER_TOO_OLD

FILES_READ = "files_read"
#: Records of the folder are numbered upwards from here, before every position of a topic.
FIRST_SEQ = -(1 << 53)


def start_folder_load(spark: SparkSession, drop_folder: str, warehouse: str, checkpoint: str,
                      max_files_per_trigger: int = 1000, available_now: bool = True,
                      batch_offset: int = 0) -> StreamingQuery:
    """Start loading new CSV files of the drop folder into the warehouse."""
    store = WarehouseStore(spark, warehouse)
    files = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length bigint, content binary")
             .option("pathGlobFilter", "*.csv")
             .option("maxFileAge", NEVER_TOO_OLD)
             .option("maxFilesPerTrigger", str(max_files_per_trigger))
             .load(drop_folder)
             .select("path", "length"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        bid = batch_offset + batch_id
        log = store.commit_rows()
        if any(r["batch_id"] == bid for r in log):
            return
        records_before = sum(r["messages"] for r in log if r["batch_id"] < bid)
        # A micro-batch holds at most max_files_per_trigger names.
        names = sorted(r["path"] for r in batch.where(F.col("length") > 0).select("path").collect())
        paths = [landing.unquote(p) for p in names]
        paths = [p for p in paths if not p.rsplit("/", 1)[-1].startswith(("_", "."))]
        records = landing.read_records(spark, [landing._escape_glob(p) for p in paths])
        starts = F.broadcast(landing.file_starts(records))
        messages = landing.encode_envelopes(records, 0.0).join(starts, "source_file").select(
            (F.col("before") + F.col("record_no") + FIRST_SEQ + records_before - 1).alias("seq"), "value")
        per_file = records.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"))
        listed = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in paths], "source_file string")
        store.write(FILES_READ, listed.join(per_file, "source_file", "left").select(
            "source_file", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")), bid)
        load_batch(messages, store, bid)

    writer = files.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def files_read(store: WarehouseStore) -> DataFrame:
    """source_file, records and reads (committed batches that read it)."""
    spark = store.spark
    ids = store.committed_ids()
    df = spark.read.schema("source_file string, records bigint, batch_id bigint").parquet(store.path(FILES_READ))
    return (df.where(F.col("batch_id").isin(ids)).groupBy("source_file")
            .agg(F.max("records").alias("records"), F.count(F.lit(1)).cast("int").alias("reads")))
