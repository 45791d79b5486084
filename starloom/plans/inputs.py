"""Where a data folder keeps its tables, and a per-session memo of loads.

A data folder holds one Parquet file (or folder) per table, named after the
table: topic_messages, landing_files, consumer_commits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.topic import read_topic

#: By kind, session and folder: the state of the topic's files, and what was made from them.
_LOADS: dict[tuple, tuple] = {}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, table_path(folder, "topic_messages"))


def consumer_commits(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "consumer_commits"))


def _remembered(kind: str, spark: SparkSession, folder: str, make: Callable[[DataFrame], object]):
    """make(topic), made anew whenever the topic's files have changed."""
    files = spark.read.format("binaryFile").load(table_path(folder, "topic_messages"))
    state = tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime")).first())
    key = (kind, id(spark.sparkContext._jsc), folder.rstrip("/"))
    if key not in _LOADS or _LOADS[key][0] != state:
        _LOADS[key] = state, make(topic(spark, folder))
    return _LOADS[key][1]


def loaded(spark: SparkSession, folder: str):
    """The topic of a data folder loaded into an empty warehouse (memoized per session).

    The load's intermediate results live in the session's checkpoint folder,
    so later reports reuse them instead of loading again.
    """
    from starloom.plans.warehouse import load

    return _remembered("loaded", spark, folder, load)


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record of a data folder decoded, with fields and keys (memoized per session).

    Materialized once to the shared checkpoint folder, so reports that
    analyse the raw messages do not decode the topic again each time.
    """
    from starloom.operators.lineage import cut, spread
    from starloom.plans.warehouse import prepare

    return _remembered("decoded", spark, folder, lambda records: cut(prepare(spread(records.select("seq", "value")))))


def forget_loads() -> None:
    _LOADS.clear()
