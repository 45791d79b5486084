"""Column building blocks that stay inside the JVM: words, bindings, running totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def packed(df: DataFrame, *names: str) -> DataFrame:
    """df with the named columns, and all its others inside the struct `others`, where no new column can clash with them."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return df.select(*names, F.struct(*others or [F.lit(0).alias("none")]).alias("others"))


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that a table had before packed(), in the given order."""
    inside = df.schema["others"].dataType.names
    return df.select(*(F.col("others").getField(c).alias(c) if c in inside else F.col(c) for c in columns))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def split_at_blanks(text: Column) -> Column:
    """The parts of a text between single ASCII white-space characters; some may be empty.

    Replacing a character that a text lacks costs one scan of its bytes, and
    splitting at a single character needs no regular expression.
    """
    spaced = F.coalesce(text, F.lit(""))
    for blank in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.split(spaced, " ")


def within(df: DataFrame, most_rows: int) -> DataFrame:
    """df marked for broadcast if it has at most most_rows rows, else df for a shuffled join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def totals_before(numbers: Column) -> Column:
    """For each element, the sum of all elements before it.

    Appending to an array copies it, so a plain running total over n elements
    copies n*n/2 values.  Here totals run within blocks of about sqrt(n)
    elements, and once more over the blocks, for about n*sqrt(n) copies.
    """
    nothing = F.array().cast("array<long>")

    def running(xs: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), nothing.alias("before"))
        step = lambda a, x: F.struct((a["sum"] + x).cast("long").alias("sum"),
                                     F.concat(a["before"], F.array(a["sum"])).alias("before"))
        return F.aggregate(xs, start, step)["before"]

    def blocked(xs: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(xs))).cast("int")
        return let(width, lambda n: let(
            F.transform(F.sequence(F.lit(0), F.size(xs) - 1, n), lambda i: F.slice(xs, i + 1, n)),
            lambda blocks: let(
                running(F.transform(blocks, total)),
                lambda starts: F.flatten(F.zip_with(
                    blocks, starts, lambda b, s: F.transform(running(b), lambda t: t + s))))))

    return let(numbers, lambda xs: F.when(F.size(xs) == 0, nothing)
               .when(F.size(xs) < 64, running(xs)).otherwise(blocked(xs)))
