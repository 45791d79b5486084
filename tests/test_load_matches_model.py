"""The set-based Spark load equals applying messages one at a time in seq order.

Whole topic tables are loaded; the row-at-a-time model in rowwise_model.py is
the brute-force check.  The 'odd' folder adds NULLs, repeated rows and
repeated keys.
"""

import pytest

import rowwise_model
from conftest import data_dir
from starloom.model import FACT_COLUMNS, WAREHOUSE_TABLES
from starloom.plans.warehouse import load
from starloom.sources.topic import read_topic

FACT_COLS = [n for n, _ in FACT_COLUMNS]


def model_tables(w):
    out = {t: {tuple(sorted(r.items())) for r in w.rows[t].values()} for t in rowwise_model.TABLES}
    out["fact_sales"] = {tuple(sorted((k, v) for k, v in r.items() if k != "seq")) for r in w.facts}
    return out


def spark_rows(df):
    return {tuple(sorted(r.asDict().items())) for r in df.collect()}


def records(spark, scale):
    topic = read_topic(spark, f"{data_dir(scale)}/topic_messages.parquet")
    return topic, [(r.seq, r.value) for r in topic.select("seq", "value").collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_one_batch_equals_model(spark, scale):
    topic, recs = records(spark, scale)
    w = rowwise_model.load(recs)
    res = load(topic)
    expected = model_tables(w)
    for t in WAREHOUSE_TABLES:
        got = res.tables[t].select(*FACT_COLS) if t == "fact_sales" else res.tables[t]
        assert spark_rows(got) == expected[t], t
    assert {tuple(r) for r in res.rejects.collect()} == set(w.rejects)
    assert {tuple(r) for r in res.dropped.collect()} == set(w.dropped)
