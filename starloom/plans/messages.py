"""Per-message views of the sales topic: decoding, fields, keys and projections.

These are the loader's first stages exposed as tables, one row per topic
record, per kept message or per write attempt.  None of them shuffles: they
are narrow projections of the topic scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import sql
from starloom.model import DECIMAL_MEASURES, DIMENSION_BY_SHORT, DIMENSIONS, INT_MEASURES, SALE_FIELDS
from starloom.operators.decode import decode_messages, with_fields
from starloom.operators.extract import extract_dimension, extract_fact, route_rows
from starloom.operators.lineage import spread
from starloom.operators.quality import missing_fact_keys
from starloom.plans import inputs
from starloom.plans.warehouse import conformed, kept, prepare


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(spread(inputs.topic(spark, folder).select("seq", "value")))


def envelope_decode(spark: SparkSession, folder: str) -> DataFrame:
    """seq, payload (field -> text) and decode_ok for every topic record."""
    d = decode_messages(inputs.topic(spark, folder))
    return d.select("seq", "payload", "decode_ok")


def field_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """seq and the 46 sale fields of every record whose envelope decodes."""
    d = with_fields(decode_messages(inputs.topic(spark, folder)))
    return d.where("decode_ok").select("seq", *SALE_FIELDS)


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """seq and drop_reason of every record dropped whole."""
    return _prepared(spark, folder).where(F.col("drop_reason").isNotNull()).select("seq", "drop_reason")


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """The seven hash keys of every kept message."""
    return kept(_prepared(spark, folder)).select(
        "seq", "customer_key", "seller_key", "supplier_key", "product_key", "store_key",
        "pet_key", "date_key")


def extract(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    """One dimension's rows of the kept messages, as text, before validation."""
    return extract_dimension(kept(_prepared(spark, folder)), DIMENSION_BY_SHORT[dimension])


def extract_customer(spark, folder):
    return extract(spark, folder, "customer")


def extract_seller(spark, folder):
    return extract(spark, folder, "seller")


def extract_store(spark, folder):
    return extract(spark, folder, "store")


def extract_supplier(spark, folder):
    return extract(spark, folder, "supplier")


def extract_product(spark, folder):
    return extract(spark, folder, "product")


def extract_pet(spark, folder):
    return extract(spark, folder, "pet")


def extract_date(spark, folder):
    return extract(spark, folder, "date")


def extract_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact row of every kept message, with exact measures, before validation."""
    return extract_fact(kept(_prepared(spark, folder)))


def route(spark: SparkSession, folder: str) -> DataFrame:
    """Write attempts of every kept message."""
    return route_rows(kept(_prepared(spark, folder)))


def parse_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    """seq, raw sale_date and its parsed date and parts for every kept message."""
    return kept(_prepared(spark, folder)).select("seq", "sale_date", "full_date", "year", "month", "day")


def _measure_rows(spark: SparkSession, folder: str, fields: dict, value_sql) -> DataFrame:
    d = with_fields(decode_messages(spread(inputs.topic(spark, folder))))
    d = d.where("decode_ok")
    stack = ", ".join(f"'{f}', {sql.ident(f)}" for f in fields)
    long = d.selectExpr("seq", f"stack({len(fields)}, {stack}) AS (field, raw)")
    return long.selectExpr("seq", "field", "raw", *value_sql(fields))


def parse_int_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity, reviews and stock text per message: status empty, bad_syntax, out_of_range or ok."""
    def value_sql(fields):
        typed = "CASE " + " ".join(
            f"WHEN field = '{f}' THEN {sql.parse_int('raw', t)}" for f, t in fields.items()) + " END"
        status = (f"CASE WHEN {sql.is_empty('raw')} THEN 'empty' WHEN NOT {sql.int_ok('raw')} THEN 'bad_syntax' "
                  f"WHEN {typed} IS NULL THEN 'out_of_range' ELSE 'ok' END")
        return [f"{status} AS status", f"CAST({typed} AS int) AS value"]
    return _measure_rows(spark, folder, INT_MEASURES, value_sql)


def parse_decimal_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Price and rating text per message, rounded to the stored scale, with status."""
    def value_sql(fields):
        typed = "CASE " + " ".join(
            f"WHEN field = '{f}' THEN CAST({sql.parse_decimal('raw', p, s)} AS decimal(12,2))"
            for f, (p, s) in fields.items()) + " END"
        status = (f"CASE WHEN {sql.is_empty('raw')} THEN 'empty' WHEN NOT {sql.decimal_ok('raw')} "
                  f"THEN 'bad_syntax' WHEN {typed} IS NULL THEN 'overflow' ELSE 'ok' END")
        return [f"{status} AS status", f"{typed} AS value"]
    return _measure_rows(spark, folder, DECIMAL_MEASURES, value_sql)


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """seq, target_table and reject_reason (NULL if valid) of every write attempt.

    All eight targets are validated in one projection of the decoded topic
    and unpivoted with a narrow explode, so the topic is decoded once.
    """
    wide = conformed(_prepared(spark, folder)).where(F.col("drop_reason").isNull())
    items = [F.when(F.col(f"{d.short}__{d.key}").isNotNull(),
                    F.struct(F.lit(d.table).alias("target_table"),
                             F.col(f"{d.short}__reject_reason").alias("reject_reason")))
             for d in DIMENSIONS]
    items.append(F.struct(F.lit("fact_sales").alias("target_table"),
                          F.col("fact__reject_reason").alias("reject_reason")))
    attempts = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (wide.select("seq", F.explode(attempts).alias("a"))
            .select("seq", "a.target_table", "a.reject_reason"))


def require_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """seq and the sorted names of missing required keys, for facts lacking any."""
    return missing_fact_keys(kept(_prepared(spark, folder)))
