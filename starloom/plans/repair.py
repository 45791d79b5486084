"""Sales facts made ready for analysis, and reports on customers that need them.

Stored facts carry hash keys of their own message, so a customer who changed a
name, or a day written another way, has several keys of which the dimension
holds one.  Repairing looks up the stored row by natural key instead, and
counts re-sent messages once.  The stored facts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import sql
from starloom.model import DIMENSION_BY_SHORT, FACT_COLUMNS, FACT_KEYS, FACT_TABLE, Dimension
from starloom.operators.lineage import scratch_path
from starloom.plans import inputs
from starloom.plans.warehouse import kept

#: How many pairs of products one task counts, about.
PAIRS_PER_TASK = 500_000


def _lookup_parts(dim: Dimension, parts: list[Column]) -> list[Column]:
    """A natural key as columns that can be joined on: NULL equals NULL, and differs from ''.

    With a NULL in it, a natural key names no row by itself, so the hash key
    joins it.
    """
    has_null = F.array_contains(F.array(*[p.isNull() for p in parts]), True)
    texts = [F.coalesce(F.concat(F.lit("="), p.cast("string")), F.lit("")) for p in parts]
    return [*texts, F.when(has_null, F.col(dim.key)).otherwise(F.lit(""))]


def _sent_parts(dim: Dimension) -> list[Column]:
    """The natural key in a message, in its stored form; a text too long to be stored stays as it is."""
    columns = {c.name: c for c in dim.columns}
    return [F.expr(f"CASE WHEN {sql.fits_width(c.source, c.width)} THEN {sql.stored_text(c.source, c.width)} ELSE {c.source} END")
            if c.sql_type == "string" else F.col(c.source) for c in map(columns.get, dim.natural_key)]


def repaired(facts: DataFrame, keyed: DataFrame, messages: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The stored facts of distinct messages, with the key of the stored row of each dimension, or NULL without one.

    facts are stored facts with their seq, keyed the kept messages with their
    fields and keys, messages the topic's records (seq, value), and tables the
    dimensions.  Joins split hot keys by themselves where a dimension is too
    large to be sent to all tasks (adaptive execution).
    """
    first = messages.groupBy(F.sha2("value", 256), F.length("value")).agg(F.min("seq").alias("seq")).select("seq")
    dims = [DIMENSION_BY_SHORT[k.removesuffix("_key")] for k in FACT_KEYS]
    names = {d.table: [f"{d.short}_part{i}" for i in range(len(d.natural_key) + 1)] for d in dims}
    parts = [p.alias(n) for d in dims for p, n in zip(_lookup_parts(d, _sent_parts(d)), names[d.table], strict=True)]
    out = facts.join(first, "seq", "left_semi").drop(*FACT_KEYS).join(keyed.select("seq", *parts), "seq")
    for dim in dims:
        stored = _lookup_parts(dim, [F.col(c) for c in dim.natural_key])
        rows = tables[dim.table].select(dim.key, *[p.alias(n) for p, n in zip(stored, names[dim.table], strict=True)])
        out = out.join(rows, names[dim.table], "left").drop(*names[dim.table])
    return out.select(*[n for n, _ in FACT_COLUMNS])


def repaired_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the folder's topic, writes its facts repaired as a table of their own, and returns that."""
    res, path = inputs.loaded(spark, folder), scratch_path(spark, "repaired-facts")
    keyed = kept(inputs.decoded(spark, folder))
    repaired(res.new_rows[FACT_TABLE], keyed, inputs.topic(spark, folder), res.tables).write.parquet(path)
    return spark.read.parquet(path)


def retention(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Per month of first purchase and later month with a sale: how many customers of that cohort buy, and their share.

    facts are repaired facts; days is dim_date.  Facts without customer or day don't count.
    """
    month = lambda day: F.year(day) * 12 + F.month(day)
    dated = facts.where("customer_key IS NOT NULL").join(days.select("date_key", "full_date"), "date_key")
    # A customer has one row for each month here, so even the shared guest account is a small group.
    active = dated.select("customer_key", F.trunc("full_date", "month").alias("month")).distinct().withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    counts = active.groupBy("cohort_month", (month(F.col("month")) - month(F.col("cohort_month"))).alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"))
    all_of_cohort = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("customers") / all_of_cohort)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention(repaired_sales_facts(spark, folder), inputs.loaded(spark, folder).tables["dim_date"])


def pair_counts(bought: DataFrame) -> DataFrame:
    """Pairs of products with the number of customers who bought both, from distinct (customer_key, product_key, in_largest).

    in_largest is true for products of one more customer, who has no rows here
    but counts for the pairs.  The number of tasks follows the number of pairs,
    so that the memory of one doesn't grow with the input.
    """
    made = bought.groupBy("customer_key").count().agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0
    tasks = max(bought.sparkSession.sparkContext.defaultParallelism, made // PAIRS_PER_TASK + 1)
    rows = bought.repartition(tasks, "customer_key")
    side = lambda name: rows.select("customer_key", F.col("product_key").alias(name), F.col("in_largest").alias(f"in_{name}"))
    pairs = side("product_a").join(side("product_b"), "customer_key").where("product_a < product_b")
    one_more = F.max(F.when(F.col("in_product_a") & F.col("in_product_b"), 1).otherwise(0))
    return (pairs.drop("customer_key").repartition(tasks, "product_a", "product_b").groupBy("product_a", "product_b")
            .agg((F.count(F.lit(1)) + one_more).alias("customers")))


def pairs_bought(facts: DataFrame) -> DataFrame:
    """Pairs of products that at least two customers have both bought, with how many did, and the lift.

    A pair needs two customers, so one of them is not the one with the most
    products.  That one, the shared guest account as a rule, is therefore never
    expanded into all its pairs; it only adds itself to pairs that others have.
    """
    bought = facts.where("customer_key IS NOT NULL AND product_key IS NOT NULL").select("customer_key", "product_key").distinct()
    most = bought.groupBy("customer_key").count().orderBy(F.desc("count"), "customer_key").limit(1).select("customer_key")
    others, largest = bought.join(most, "customer_key", "left_anti"), bought.join(most, "customer_key", "left_semi")
    # Looked up for each purchase, as there are far more pairs than purchases.
    marked = others.join(largest.select("product_key", F.lit(True).alias("in_largest")), "product_key", "left")
    found = pair_counts(marked).where("customers >= 2")
    buyers = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("buyers"))
    for name in ("product_a", "product_b"):
        found = found.join(buyers.select(F.col("product_key").alias(name), F.col("buyers").alias(f"buyers_{name}")), name)
    everyone = F.lit(bought.select("customer_key").distinct().count())
    lift = F.col("customers").cast("double") * everyone / (F.col("buyers_product_a").cast("double") * F.col("buyers_product_b"))
    return found.select("product_a", "product_b", "customers", lift.alias("lift"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return pairs_bought(repaired_sales_facts(spark, folder))
