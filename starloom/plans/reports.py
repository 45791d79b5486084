"""Tables and reports of a loaded warehouse.

Every function loads the topic of a data folder into an empty warehouse (the
load is memoized per session) and returns one of its tables or a report over
them.  Reports join facts to dimensions by hash key with plain equi-joins and
aggregate with map-side partial aggregation; top-k reports use a per-partition
limit before the final merge, so no step gathers a whole table into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.model import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, WAREHOUSE_TABLES
from starloom.operators.extract import extract_dimension
from starloom.plans import inputs
from starloom.plans.warehouse import kept

FACT_COLS = [n for n, _ in FACT_COLUMNS]
# Dimensions as facts reference them, in report order.
FACT_DIMENSIONS = ("customer", "seller", "product", "store", "date", "pet")
NULL_TEXT = "\\N"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One warehouse table after loading the folder's topic."""
    res = inputs.loaded(spark, folder)
    df = res.tables[name]
    return df.select(*FACT_COLS) if name == FACT_TABLE else df


def upsert_customer(spark, folder):
    return table(spark, folder, "dim_customer")


def upsert_seller(spark, folder):
    return table(spark, folder, "dim_seller")


def upsert_store(spark, folder):
    return table(spark, folder, "dim_store")


def upsert_supplier(spark, folder):
    return table(spark, folder, "dim_supplier")


def insert_new_product(spark, folder):
    return table(spark, folder, "dim_product")


def insert_new_date(spark, folder):
    return table(spark, folder, "dim_date")


def insert_new_pet(spark, folder):
    return table(spark, folder, "dim_pet")


def append_fact(spark, folder):
    return table(spark, folder, FACT_TABLE)


def assign_sale_key(spark: SparkSession, folder: str) -> DataFrame:
    """seq and sale_key of every stored fact."""
    return inputs.loaded(spark, folder).new_rows[FACT_TABLE].select("seq", "sale_key")


def reject_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension rows refused because their hash key was already held."""
    return inputs.loaded(spark, folder).collisions


def isolate_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every refused write attempt with its target table and first reason."""
    return inputs.loaded(spark, folder).rejects


def count_rows(tables: dict[str, DataFrame], names) -> DataFrame:
    """(table_name, row_count) per named table; an empty table gives 0."""
    counts = [tables[n].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, counts)


def table_row_count(spark: SparkSession, folder: str, table_name: str = FACT_TABLE) -> DataFrame:
    return count_rows(inputs.loaded(spark, folder).tables, [table_name])


def warehouse_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the eight warehouse tables."""
    return count_rows(inputs.loaded(spark, folder).tables, WAREHOUSE_TABLES)


def drop_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped messages and refused rows by stage, target table and reason."""
    res = inputs.loaded(spark, folder)
    drops = res.dropped.groupBy("drop_reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("drop").alias("stage"), F.lit("message").alias("target_table"),
        F.col("drop_reason").alias("reason"), "rows")
    rejects = res.rejects.groupBy("target_table", "reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("reject").alias("stage"), "target_table", "reason", "rows")
    return drops.unionByName(rejects)


def load_balance_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: messages = dropped + rejected facts + stored facts."""
    res = inputs.loaded(spark, folder)
    wide = res.prepared
    fact_rejects = res.rejects.where(F.col("target_table") == FACT_TABLE).select("seq", F.lit(1).alias("_r"))
    stored = res.new_rows[FACT_TABLE].select("seq", F.lit(1).alias("_s"))
    per_msg = (wide.select("seq", "source_file", "drop_reason")
               .join(fact_rejects, "seq", "left").join(stored, "seq", "left"))
    out = per_msg.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("drop_reason").alias("dropped"),
        F.count("_r").alias("rejected_facts"),
        F.count("_s").alias("stored_facts"))
    return out.withColumn(
        "balanced", F.col("messages") == F.col("dropped") + F.col("rejected_facts") + F.col("stored_facts"))


def _fact_key_pairs(facts: DataFrame) -> DataFrame:
    """(dimension, key) per stored fact and referenced dimension, NULL keys included."""
    arr = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_key").alias("key"))
                    for d in FACT_DIMENSIONS])
    return facts.select(F.explode(arr).alias("p")).select("p.dimension", "p.key")


def _dimension_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [tables[f"dim_{d}"].select(F.lit(d).alias("dimension"), F.col(f"{d}_key").alias("key"))
             for d in FACT_DIMENSIONS]
    return reduce(DataFrame.unionByName, parts).withColumn("_stored", F.lit(True))


def orphan_fact_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension: stored facts with a key for it, and those whose key has no row.

    One join on (dimension, key) covers all six dimensions.
    """
    res = inputs.loaded(spark, folder)
    pairs = _fact_key_pairs(res.tables[FACT_TABLE]).where(F.col("key").isNotNull())
    counted = pairs.groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("n"))
    joined = counted.join(_dimension_keys(res.tables), ["dimension", "key"], "left")
    return joined.groupBy("dimension").agg(
        F.sum("n").cast("bigint").alias("facts_with_key"),
        F.coalesce(F.sum(F.when(F.col("_stored").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("orphan_facts"))


def natural_key_text(dim) -> F.Column:
    """A natural key as text: parts joined by ' / ', NULL written as \\N."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in dim.natural_key]
    return F.concat_ws(" / ", *parts)


def _extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(dimension, row_key, natural_key, seq) over all extracted rows but dates.

    Rows are taken as extracted, valid or not, with their text unchanged.
    """
    keyed = kept(inputs.decoded(spark, folder))
    parts = []
    for dim in DIMENSIONS:
        if dim.short == "date":
            continue
        rows = extract_dimension(keyed, dim)
        parts.append(rows.select(F.lit(dim.short).alias("dimension"), F.col(dim.key).alias("row_key"),
                                 natural_key_text(dim).alias("natural_key"), "seq"))
    return reduce(DataFrame.unionByName, parts)


def key_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hash keys carried by two or more distinct natural keys within a dimension."""
    per_nk = _extract_rows(spark, folder).groupBy("dimension", "row_key", "natural_key").agg(
        F.min("seq").alias("first_seq"))
    per_key = per_nk.groupBy("dimension", "row_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("natural_key")).alias("natural_keys"),
        F.min("first_seq").alias("first_seq"))
    return per_key.where("n >= 2").select("dimension", "row_key", "natural_keys", "first_seq")


def hot_natural_keys(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Top natural keys by candidate rows per dimension (ties by key, binary order)."""
    counts = _extract_rows(spark, folder).groupBy("dimension", "natural_key").agg(
        F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy("dimension").orderBy(F.col("row_count").desc(), F.col("natural_key"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("dimension", F.col("rank").cast("int").alias("rank"), "natural_key", "row_count"))


def fact_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored fact with attributes of its dimensions; missing rows give NULLs."""
    t = inputs.loaded(spark, folder).tables
    facts = t[FACT_TABLE]
    product = (t["dim_product"].select("product_key", "product_name", F.col("supplier_key").alias("_sk"))
               .join(t["dim_supplier"].select(F.col("supplier_key").alias("_sk"), "supplier_name"), "_sk", "left")
               .drop("_sk"))
    out = (facts.select("sale_key", "total_price", "customer_key", "seller_key", "store_key",
                        "product_key", "pet_key", "date_key")
           .join(t["dim_customer"].select("customer_key", "customer_email"), "customer_key", "left")
           .join(t["dim_seller"].select("seller_key", "seller_email"), "seller_key", "left")
           .join(t["dim_store"].select("store_key", "store_name", "store_country"), "store_key", "left")
           .join(product, "product_key", "left")
           .join(t["dim_pet"].select("pet_key", "pet_name"), "pet_key", "left")
           .join(t["dim_date"].select("date_key", "full_date"), "date_key", "left"))
    return out.select("sale_key", "total_price", "customer_email", "seller_email", "store_name",
                      "store_country", "product_name", "supplier_name", "pet_name", "full_date")


def _violations(df: DataFrame, key_cols: list[str], name: str, constraint: str,
                nulls_allowed: bool) -> DataFrame:
    """Rows breaking uniqueness (every row beyond the first per key), plus NULL keys if not allowed."""
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
    nonnull = df.where(~has_null)
    dups = (nonnull.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v")))
    nulls = df.where(has_null).agg(F.count(F.lit(1)).alias("v"))
    total = dups.unionByName(nulls) if not nulls_allowed else dups
    return total.agg(F.sum("v").cast("bigint").alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit(constraint).alias("constraint_name"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def warehouse_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and natural key checks per dimension; sale_key and required keys for facts."""
    t = inputs.loaded(spark, folder).tables
    parts = []
    for dim in DIMENSIONS:
        parts.append(_violations(t[dim.table], [dim.key], dim.table, "primary_key", False))
        parts.append(_violations(t[dim.table], list(dim.natural_key), dim.table, "natural_key", True))
    facts = t[FACT_TABLE]
    parts.append(_violations(facts, ["sale_key"], FACT_TABLE, "sale_key", False))
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in
                                          ("customer_key", "seller_key", "product_key", "store_key",
                                           "date_key")])
    parts.append(facts.agg(F.count_if(missing).cast("bigint").alias("violations")).select(
        F.lit(FACT_TABLE).alias("table_name"), F.lit("required_keys").alias("constraint_name"),
        "violations"))
    return reduce(DataFrame.unionByName, parts)


def daily_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Facts, units and revenue per calendar day; facts without a date row form one NULL day."""
    t = inputs.loaded(spark, folder).tables
    per_key = t[FACT_TABLE].groupBy("date_key").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"))
    joined = per_key.join(t["dim_date"].select("date_key", "full_date"), "date_key", "left")
    return joined.groupBy("full_date").agg(
        F.sum("facts").cast("bigint").alias("facts"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def store_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and revenue per stored store, plus one NULL row for facts matching no store."""
    t = inputs.loaded(spark, folder).tables
    per_key = t[FACT_TABLE].groupBy("store_key").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("total_price").alias("revenue"))
    stores = t["dim_store"].select("store_key", "store_name", "store_city", "store_country",
                                   F.lit(True).alias("_stored"))
    joined = stores.join(per_key, "store_key", "full_outer")
    matched = joined.where(F.col("_stored").isNotNull()).select(
        "store_key", "store_name", "store_city", "store_country",
        F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts"),
        F.col("revenue").cast("decimal(22,2)").alias("revenue"))
    unmatched = joined.where(F.col("_stored").isNull()).groupBy().agg(
        F.sum("facts").cast("bigint").alias("facts"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue")).where(F.col("facts") > 0).select(
        F.lit(None).cast("string").alias("store_key"), F.lit(None).cast("string").alias("store_name"),
        F.lit(None).cast("string").alias("store_city"), F.lit(None).cast("string").alias("store_country"),
        "facts", "revenue")
    return matched.unionByName(unmatched)


def top_products_by_revenue(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The products with the highest revenue, including keys with no product row."""
    t = inputs.loaded(spark, folder).tables
    per_key = (t[FACT_TABLE].groupBy("product_key")
               .agg(F.count(F.lit(1)).alias("facts"), F.sum("total_price").alias("revenue"))
               .where(F.col("revenue").isNotNull()))
    best = per_key.orderBy(F.col("revenue").desc(), F.col("product_key")).limit(top)
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_key"))
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int"))
    names = t["dim_product"].select("product_key", "product_name")
    return (ranked.join(names, "product_key", "left")
            .select("rank", "product_key", "product_name", F.col("facts").cast("bigint").alias("facts"),
                    F.col("revenue").cast("decimal(22,2)").alias("revenue")))


def approx_price_quantiles(spark: SparkSession, folder: str,
                           qs=(0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of stored fact totals (rank error at most n/10000)."""
    facts = table(spark, folder, FACT_TABLE).where(F.col("total_price").isNotNull())
    arr = F.percentile_approx("total_price", list(qs), 10000)
    one = facts.agg(arr.alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return (one.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.value").cast("decimal(12,2)").alias("value")))


def customer_identity_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Emails seen with several name combinations (hence hash keys), and the stored key.

    Counting distinct keys per email goes through (email, key) first, so the
    hot guest-checkout email is reduced map-side before any shuffle.
    """
    keyed = kept(inputs.decoded(spark, folder))
    rows = (keyed.where(F.col("customer_key").isNotNull() & F.col("customer_email").isNotNull())
            .select("customer_email", "customer_key"))
    per_key = rows.groupBy("customer_email", "customer_key").agg(F.count(F.lit(1)).alias("n"))
    per_email = per_key.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("key_count"), F.sum("n").cast("bigint").alias("message_count"))
    drift = per_email.where(F.col("key_count") >= 2)
    stored = table(spark, folder, "dim_customer").select(
        "customer_email", F.col("customer_key").alias("stored_key"))
    return drift.join(stored, "customer_email", "left").select(
        "customer_email", "key_count", "message_count", "stored_key")


def date_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Days written several ways, the stored spelling and facts left without a date row."""
    keyed = kept(inputs.decoded(spark, folder))
    spell = (keyed.where(F.col("date_key").isNotNull())
             .groupBy("full_date", "sale_date", "date_key").agg(F.min("seq").alias("first_seq")))
    per_day = spell.groupBy("full_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("sale_date")).alias("spellings"),
        F.min_by("sale_date", "first_seq").alias("stored_spelling"),
        F.min_by("date_key", "first_seq").alias("_stored_key"))
    multi = per_day.where("n >= 2")
    other_keys = (spell.join(multi.select("full_date", "_stored_key"), "full_date")
                  .where(F.col("date_key") != F.col("_stored_key")).select("full_date", "date_key"))
    facts = table(spark, folder, FACT_TABLE).groupBy("date_key").agg(F.count(F.lit(1)).alias("f"))
    orphaned = (other_keys.join(facts, "date_key").groupBy("full_date")
                .agg(F.sum("f").cast("bigint").alias("facts_without_date_row")))
    return (multi.join(orphaned, "full_date", "left")
            .select("full_date", "spellings", "stored_spelling",
                    F.coalesce("facts_without_date_row", F.lit(0)).cast("bigint")
                    .alias("facts_without_date_row")))


def approx_distinct_customer_emails(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer emails per sale month (HyperLogLog++, mergeable partials)."""
    keyed = kept(inputs.decoded(spark, folder))
    rows = keyed.where(F.col("customer_key").isNotNull()).select(
        F.trunc("full_date", "month").alias("month"), "customer_email")
    return rows.groupBy("month").agg(
        F.approx_count_distinct("customer_email", rsd).cast("double").alias("distinct_emails"))


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Facts, units and revenue per sale month and product category, from the star.

    Facts are first reduced per (date key, product key), so the joins to the
    two dimensions see one row per pair instead of one per fact.  Facts whose
    date or product has no dimension row land in a NULL month or category.
    """
    t = inputs.loaded(spark, folder).tables
    pairs = t[FACT_TABLE].groupBy("date_key", "product_key").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"))
    days = t["dim_date"].select("date_key", F.trunc("full_date", "month").alias("month"))
    cats = t["dim_product"].select("product_key", "product_category")
    joined = pairs.join(days, "date_key", "left").join(cats, "product_key", "left")
    return joined.groupBy("month", "product_category").agg(
        F.sum("facts").cast("bigint").alias("facts"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
