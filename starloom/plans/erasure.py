"""Erasing the personal data of customers who ask for it, while their sales stay in all totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import DIMENSION_BY_TABLE, FACT_COLUMNS, FACT_TABLE
from starloom.operators.lineage import cut, scratch_path
from starloom.plans import inputs
from starloom.plans.batch import load_batch
from starloom.plans.warehouse import kept
from starloom.sinks.store import (
    COMMIT_COLUMNS, FACT_SOURCES, LOG_SCHEMAS, OVERWRITE_TABLES, SNAPSHOTS, WarehouseStore, has_snapshot,
)


def _address(email: str) -> Column:
    """An email as it is compared: without letter case and surrounding spaces; NULL if blank."""
    return F.nullif(F.lower(F.trim(F.col(email))), F.lit("")).alias("address")


def _without(tables: dict[str, DataFrame], sources: DataFrame, sent: DataFrame) -> dict[str, DataFrame]:
    """The tables without the customers who sent the given messages (seq, customer_key, address).

    Their facts get random customer keys, one for each, so that nothing links
    them.  These start with x and can't equal a hash key.
    """
    theirs = sources.join(sent.select("seq"), "seq", "left_semi").select("sale_key", F.lit(True).alias("erased"))
    random_key = F.concat(F.lit("x"), F.substring(F.replace(F.uuid(), F.lit("-"), F.lit("")), -15, 15))
    facts = tables[FACT_TABLE].join(theirs, "sale_key", "left").withColumns({
        "customer_key": F.when(F.col("erased"), random_key).otherwise(F.col("customer_key")),
        "pet_key": F.when(F.col("erased").isNull(), F.col("pet_key"))})
    customers = tables["dim_customer"].withColumn("address", _address("customer_email"))
    return tables | {
        FACT_TABLE: facts.select(*[n for n, _ in FACT_COLUMNS]),
        "dim_customer": customers.join(sent, "address", "left_anti").drop("address"),
        "dim_pet": tables["dim_pet"].join(sent, "customer_key", "left_anti")}


def erase(store: WarehouseStore, target: WarehouseStore, messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Writes the warehouse to target without the customers of the requests, and returns what each request concerned.

    messages are the kept messages that the warehouse was loaded from, with
    their fields and keys; requests are (request_id, customer_email).  A NULL
    or blank email concerns nobody.  target holds one batch with the id of the
    store's last one, so that loading goes on there; the old folder, whose
    files and history still hold the erased data, is the caller's to delete.
    Result: request_id, and the customers, pets and facts erased for it.
    """
    ids = store.committed_ids()
    tables, sources = store.tables(ids=ids), store.read(FACT_SOURCES, ids=ids)
    asked = requests.select("request_id", _address("customer_email"))
    wanted = asked.select("address").where("address IS NOT NULL").distinct()
    customers = tables["dim_customer"].select(_address("customer_email")).join(wanted, "address")
    sent = cut(messages.select("seq", "customer_key", _address("customer_email")).join(wanted, "address"))
    pets = tables["dim_pet"].join(sent.select("address", "customer_key").distinct(), "customer_key")
    facts = sources.join(sent, "seq")

    rows = _without(tables, sources, sent)
    snapshots = {f"{SNAPSHOTS}/{t}": rows[t] for t in OVERWRITE_TABLES} if has_snapshot(ids[-1]) else {}
    rows = {t: r.withColumn("change", F.lit("inserted")) if t in DIMENSION_BY_TABLE else r for t, r in rows.items()}
    target.write_all(rows | snapshots | {log: store.read(log, ids=ids) for log in LOG_SCHEMAS}, ids[-1])
    totals = [F.max(c) if c == "max_sale_key" else F.sum(c) for c in COMMIT_COLUMNS[1:]]
    totals = store.commits().agg(*[t.alias(c) for t, c in zip(totals, COMMIT_COLUMNS[1:], strict=True)]).first()
    target.commit(ids[-1], totals.asDict() | {"reset": 1})

    for name, found in {"customers": customers, "pets": pets, "facts": facts}.items():
        asked = asked.join(found.groupBy("address").agg(F.count(F.lit(1)).alias(name)), "address", "left")
    return asked.select("request_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("customers", "pets", "facts")])


def forget_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the folder's topic into a warehouse and carries out all erasure requests on it."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"))
    load_batch(inputs.topic(spark, folder), store, 0)
    return erase(store, WarehouseStore(spark, scratch_path(spark, "erased")), kept(inputs.decoded(spark, folder)),
                 spark.read.parquet(inputs.table_path(folder, "erasure_requests")))
