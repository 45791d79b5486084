"""Hourly sales over several micro-batches and a restart, against sums over single messages."""

import datetime as dt
import json
from decimal import Decimal

from starloom.sources.topic import TOPIC_SCHEMA, stream_topic
from starloom.streaming.hourly import hourly_sales, start_hourly_sales

HOUR = 1_700_000_400 // 3600 * 3600


def message(sent, quantity="2", price="1.25", **changes):
    # A made-up sale record with everything a stored fact needs.
    payload = {"customer_email": "a@x", "seller_email": "s@x", "store_name": "S", "product_name": "P",
               "sale_date": "1/5/2024", "sale_quantity": quantity, "sale_total_price": price} | changes
    return json.dumps({"source_file": "t.csv", "payload": payload, "timestamp": sent})


def add_file(spark, folder, first, values):
    rows = [(first + i, 0, first + i, dt.datetime(2025, 1, 6), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def read_on(spark, scratch):
    start_hourly_sales(stream_topic(spark, f"{scratch}/topic", 1), f"{scratch}/hours", f"{scratch}/state").awaitTermination()
    return {r.hour_start and int(r.hour_start.timestamp()): tuple(r)[1:] for r in hourly_sales(spark, f"{scratch}/hours").collect()}


def test_late_messages_count_in_their_own_hour_across_batches_and_restarts(spark, scratch):
    add_file(spark, f"{scratch}/topic", 0, [message(HOUR), message(HOUR + 3599.9, ""), message(HOUR + 3600, "", "")])
    add_file(spark, f"{scratch}/topic", 10, [message(None), message("soon"), message(HOUR, sale_date="never"), "{", None])
    first = {HOUR: (2, 2, Decimal("2.50")), HOUR + 3600: (1, None, None), None: (2, 4, Decimal("2.50"))}
    assert read_on(spark, scratch) == first
    assert read_on(spark, scratch) == first
    add_file(spark, f"{scratch}/topic", 20, [message(HOUR + 1), message(HOUR + 1), message(-1.5)])
    assert read_on(spark, scratch) == first | {HOUR: (4, 6, Decimal("5.00")), -3600: (1, 2, Decimal("1.25"))}
    # The last batch published only the hours that it changed.
    assert spark.read.parquet(f"{scratch}/hours/batch_id=2").count() == 2


def test_totals_are_kept_by_as_many_tasks_as_there_are_partitions(spark, scratch):
    add_file(spark, f"{scratch}/topic", 0, [message(HOUR + 3600 * i) for i in range(20)])
    query = start_hourly_sales(stream_topic(spark, f"{scratch}/topic"), f"{scratch}/hours", f"{scratch}/state")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) == int(spark.conf.get("spark.sql.shuffle.partitions"))
