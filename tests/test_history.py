"""Dimensions stored as changes: their history, retries and snapshots, against the row-by-row model."""

import pytest
from pyspark.sql import functions as F

import rowwise_model
from starloom.plans import history
from starloom.plans.history import load_in_batches


def as_text(row):
    return {k: None if v is None else str(v) for k, v in row.items()}


def test_each_batch_reads_only_its_own_messages(spark, scratch, monkeypatch):
    read = []
    monkeypatch.setattr(history, "load_batch", lambda messages, store, i: read.append(
        (sorted(r.seq for r in messages.collect()), {r.f for r in messages.select(F.input_file_name().alias("f")).collect()})))
    store = history.WarehouseStore(spark, f"{scratch}/warehouse")
    history.load_in_batches(spark.range(1, 10).selectExpr("id AS seq", "'{}' AS value"), store, 3)
    assert [seqs for seqs, _ in read] == [[1, 2, 3], [4, 5, 6], [7, 8, 9]]
    assert all(files and all(f"/batch={i}/" in f for f in files) for i, (_, files) in enumerate(read, 1))
