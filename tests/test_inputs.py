"""Remembered loads of a data folder follow its topic."""

from conftest import data_dir

from starloom.plans import inputs


def test_a_grown_topic_is_read_again(spark, scratch):
    records = spark.read.parquet(inputs.table_path(data_dir("sf0.001"), "topic_messages"))
    path = inputs.table_path(scratch, "topic_messages")
    records.where("topic_offset < 50").write.parquet(path)
    first = inputs.decoded(spark, scratch)
    assert first.count() == 50
    assert inputs.decoded(spark, scratch) is first
    records.where("topic_offset BETWEEN 50 AND 79").write.mode("append").parquet(path)
    assert inputs.decoded(spark, scratch).count() == 80
