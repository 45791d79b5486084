"""A reproducible global shuffle into equal shards, computed from row numbers alone.

Rows get dense numbers 0 .. n-1 in a stated order.  A keyed Feistel network
permutes those numbers, and the permuted number gives the shard (remainder)
and the slot in it (quotient).  Nothing is shuffled to find a row's place, any
row's place can be computed without the others, and shard sizes differ by one
row at most.

The network works on pairs (left, right) with left < a and right < b, where
a * b is barely n or more.  The few pairs beyond n are walked on along their
cycle until they land below n.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.native import let, read_table
from starloom.operators.ordinal import number_rows

ROUNDS = 6
#: A walk stays outside for one step in sqrt(n) at most, so this many never fall short.
LONGEST_WALK = 32


def quotient(x: Column, by: int) -> Column:
    """x / by in whole numbers; dividing as floating point would err above 2**53."""
    return F.call_function("div", x, F.lit(by)).cast("long")


def permuted(number: Column, n: int, key: int) -> Column:
    """The place of `number` in a permutation of 0 .. n-1 that `key` selects."""
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    b = max(1, -(-n // a))
    mixed = lambda half, i: F.xxhash64(half, i, F.lit(key))

    def step(x: Column) -> Column:
        start = F.struct(quotient(x, b).alias("left"), (x % b).cast("long").alias("right"))
        turn = lambda s, i: F.when(i % 2 == 0, F.struct(
            F.pmod(s["left"] + F.pmod(mixed(s["right"], i), F.lit(a)), F.lit(a)).cast("long").alias("left"),
            s["right"].alias("right"))).otherwise(F.struct(
                s["left"].alias("left"),
                F.pmod(s["right"] + F.pmod(mixed(s["left"], i), F.lit(b)), F.lit(b)).cast("long").alias("right")))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["left"] * b + s["right"])

    spare = a * b - n
    if not spare:
        return step(number)
    walk = lambda x: F.aggregate(F.sequence(F.lit(1), F.lit(min(spare, LONGEST_WALK))), x,
                                 lambda at, _: F.when(at < n, at).otherwise(step(at)))
    landed = let(step(number), lambda x: F.when(x < n, x).otherwise(walk(x)))
    return let(landed, lambda x: F.when(x < n, x).otherwise(F.raise_error(F.lit("the walk did not end")).cast("long")))


def sharded(rows: DataFrame, order: Column, shards: int, key: int = 0) -> DataFrame:
    """rows with `row_number` (from 0, by `order`), `shard` and gapless `slot` in the shard.

    The same rows, order, shard count and key give the same places.  Rows that
    are equal in `order` are numbered in any order among themselves, so it
    should hold all that tells rows apart.  An empty table stays empty.  The
    numbered rows are checkpointed; drop wide columns first if they are not needed.
    """
    rows = rows.drop("row_number", "shard", "slot").withColumn(
        "_order", F.struct(order.alias("by"), F.monotonically_increasing_id().alias("tie")))
    numbered = number_rows(rows, "_order", "row_number", start_after=-1).drop("_order")
    n = numbered.count()
    return (numbered.withColumn("_place", permuted(F.col("row_number"), n, key))
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", quotient(F.col("_place"), shards)).drop("_place"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard (0 to 15) and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(docs, F.struct("doc_id", "text_crc32", "size"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")
