"""From raw documents to token ids: filter, deduplicate, decontaminate, sanitise, encode.

Each stage takes (spark, docs, folder) and returns a DataFrame, which run()
writes as Parquet under spark.checkpoint.dir and reads again for the next one.
All but the last return the columns of their documents, whatever names these have.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, decontaminate, near_duplicates, privacy, quality
from starloom.llm.native import packed, read_table, unpacked, within
from starloom.operators.lineage import cut, scratch_path


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """docs with a number of its own for every row, in `row`; written, so that the numbers stay."""
    path = scratch_path(spark, "numbered-documents")
    packed(docs, "doc_id", "text").withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _by_row(numbered: DataFrame) -> DataFrame:
    """Texts with their row number as doc_id, as a doc_id can stand for several texts."""
    return numbered.select(F.col("row").alias("doc_id"), "text")


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    return numbered.join(within(rows.select("row").distinct(), near_duplicates.MOST_BROADCAST), "row", "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return unpacked(quality.judged(quality.measured(packed(docs, "text", "lang", "source"))).where("kept"), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, and all documents that have none."""
    numbered = _numbered(spark, docs)
    groups = near_duplicates.grouped(_by_row(numbered)).withColumnRenamed("doc_id", "row")
    shared = groups.where("NOT kept").select("component_id").distinct()
    members = cut(groups.join(within(shared, near_duplicates.MOST_BROADCAST), "component_id", "left_semi")
                  .select("row", "component_id").join(numbered.select("row", "doc_id"), "row"))
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    return unpacked(_without(numbered, cut(members.join(first, "row", "left_anti"))), docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that give away no question of the folder's `benchmark` table."""
    numbered = _numbered(spark, docs)
    found = decontaminate.leaks(_by_row(numbered), read_table(spark, folder, "benchmark"))
    return unpacked(_without(numbered, found.withColumnRenamed("doc_id", "row")), docs.columns)


def sanitised_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and n_chars counted anew."""
    return privacy.sanitised(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    ids = docs.withColumn("token_ids", tokenizer.encode(F.col("text")))
    same = tokenizer.decode(F.col("token_ids")) == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return ids.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("restored"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("personal data", sanitised_documents),
    ("byte-level BPE", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
