"""Queries with an expected-result SQL statement: Spark's result equals DuckDB's over the same tables."""

import duckdb
import pytest

from conftest import data_dir
from starloom.plans import topic_ops

TABLES = ("topic_messages", "consumer_commits", "landing_files")


def duck(scale, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con.execute(sql).fetchall()


def same(spark_df, rows):
    got = sorted(tuple(r) for r in spark_df.collect())
    return got == sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_topic_operations(spark, scale):
    folder = data_dir(scale)
    assert same(topic_ops.replayed_messages(spark, folder), duck(scale, topic_ops.REPLAYED_MESSAGES_SQL))
    assert same(topic_ops.consumer_lag(spark, folder), duck(scale, topic_ops.CONSUMER_LAG_SQL))
    assert same(topic_ops.resume_from_committed_offsets(spark, folder),
                duck(scale, topic_ops.RESUME_FROM_COMMITTED_OFFSETS_SQL))
