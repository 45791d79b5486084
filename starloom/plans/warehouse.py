"""The warehouse load: topic records in, eight tables and a rejects table out.

    messages (seq, value)
      -> decode envelopes, default fields, drop malformed      (narrow)
      -> hash keys, parse dates and measures                    (narrow)
      -> project seven dimensions and the fact, validate        (narrow)
      -> merge dimensions by natural key, in seq order          (shuffles on keys)
      -> number stored facts after the previous maximum         (range shuffle on seq)

The same function serves one batch over a whole table and each micro-batch of
a stream: `stored` holds the tables as earlier loads left them.  No dimension
is looked up to load a fact, as in the source design: facts carry hash keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, WAREHOUSE_TABLES, table_ddl
from starloom.operators.decode import decode_messages, with_fields
from starloom.operators.extract import with_keys
from starloom.operators.lineage import cut, spread
from starloom.operators.merge import merge_dimensions
from starloom.operators.ordinal import number_rows
from starloom.operators.quality import dimension_sql, fact_sql

REJECT_SCHEMA = "seq bigint, target_table string, reason string"
FACT_STORED = [n for n, _ in FACT_COLUMNS if n != "sale_key"]


def prepare(messages: DataFrame) -> DataFrame:
    """Every topic record decoded: drop_reason, source_file, the 46 fields, keys.

    Fields and keys are NULL for dropped records.
    """
    return with_keys(with_fields(decode_messages(messages.select("seq", "value"))))


def kept(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("drop_reason").isNull())


def empty_table(spark, table: str) -> DataFrame:
    """An empty warehouse table with its stored schema."""
    return spark.range(0).selectExpr(
        *[f"CAST(NULL AS {t}) AS {n}" for n, t in (c.strip().split(" ", 1) for c in table_ddl(table).split(", "))])


@dataclass
class Load:
    """Result of loading one batch of messages on top of stored tables."""

    tables: dict[str, DataFrame]
    new_rows: dict[str, DataFrame]
    changed: dict[str, DataFrame]
    rejects: DataFrame
    dropped: DataFrame
    prepared: DataFrame
    candidates: dict[str, DataFrame] = field(default_factory=dict)
    collisions: DataFrame | None = None


def _p(dim_short: str, name: str) -> str:
    return f"{dim_short}__{name}"


def conformed(prepared: DataFrame) -> DataFrame:
    """One wide row per message: drop reason, and for every target table its
    hash key, stored columns and reject reason, computed in one projection."""
    cols = ["seq", "source_file", "drop_reason"]
    for dim in DIMENSIONS:
        stored, reason = dimension_sql(dim, source=True)
        cols.append(f"{dim.key} AS {_p(dim.short, dim.key)}")
        cols += [f"{e.rsplit(' AS ', 1)[0]} AS {_p(dim.short, c.name)}"
                 for e, c in zip(stored, dim.columns)]
        cols.append(f"{reason} AS {_p(dim.short, 'reject_reason')}")
    stored, reason = fact_sql()
    cols += [f"{e.rsplit(' AS ', 1)[0]} AS {_p('fact', n)}" for e, n in zip(stored, FACT_STORED)]
    cols.append(f"{reason} AS {_p('fact', 'reject_reason')}")
    return prepared.selectExpr(*cols)


def candidates_from(wide: DataFrame, dim) -> DataFrame:
    """seq, key, stored columns and reject_reason of one dimension's candidates."""
    kept_rows = wide.where(F.col("drop_reason").isNull() & F.col(_p(dim.short, dim.key)).isNotNull())
    return kept_rows.select(
        "seq", F.col(_p(dim.short, dim.key)).alias(dim.key),
        *[F.col(_p(dim.short, c.name)).alias(c.name) for c in dim.columns],
        F.col(_p(dim.short, "reject_reason")).alias("reject_reason"))


def facts_from(wide: DataFrame) -> DataFrame:
    """seq, stored fact columns (no sale_key) and reject_reason of every kept message."""
    return wide.where(F.col("drop_reason").isNull()).select(
        "seq", *[F.col(_p("fact", n)).alias(n) for n in FACT_STORED],
        F.col(_p("fact", "reject_reason")).alias("reject_reason"))


def load(messages: DataFrame, stored: dict[str, DataFrame] | None = None,
         sale_key_after: int | None = None) -> Load:
    """Load messages (seq, value) on top of stored tables (None = empty warehouse).

    sale_key_after is the largest stored sale_key; when None it is read from
    the stored fact table.
    """
    spark = messages.sparkSession
    stored = dict(stored or {})
    for t in WAREHOUSE_TABLES:
        if stored.get(t) is None:
            stored[t] = empty_table(spark, t)
    # Materialized once to the shared checkpoint folder: every table below
    # reads it, and its short lineage keeps planning cheap and recovery local.
    wide = cut(conformed(prepare(spread(messages.select("seq", "value")))))
    dropped = wide.where(F.col("drop_reason").isNotNull()).select("seq", "drop_reason")

    tables, new_rows, changed, rejects, valid, candidates = {}, {}, {}, [], {}, {}
    for dim in DIMENSIONS:
        cands = candidates_from(wide, dim)
        candidates[dim.table] = cands
        rejects.append(cands.where(F.col("reject_reason").isNotNull())
                       .select("seq", F.lit(dim.table).alias("target_table"),
                               F.col("reject_reason").alias("reason")))
        valid[dim.table] = cands.where(F.col("reject_reason").isNull()).drop("reject_reason")
    merged = merge_dimensions(valid, stored, DIMENSIONS)
    collisions = []
    for dim in DIMENSIONS:
        m = merged[dim.table]
        tables[dim.table] = m["table"]
        new_rows[dim.table] = m["new_rows"]
        changed[dim.table] = m["changed"]
        collisions.append(m["collisions"].select("seq", F.lit(dim.table).alias("target_table"), "row_key"))
        rejects.append(m["collisions"].select(
            "seq", F.lit(dim.table).alias("target_table"), F.lit("key_collision").alias("reason")))

    facts = facts_from(wide)
    rejects.append(facts.where(F.col("reject_reason").isNotNull())
                   .select("seq", F.lit(FACT_TABLE).alias("target_table"),
                           F.col("reject_reason").alias("reason")))
    if sale_key_after is None:
        sale_key_after = stored[FACT_TABLE].agg(F.max("sale_key")).first()[0] or 0
    good = facts.where(F.col("reject_reason").isNull()).drop("reject_reason")
    numbered = number_rows(good, "seq", "sale_key", sale_key_after)
    fact_cols = [n for n, _ in FACT_COLUMNS]
    new_facts = numbered.select(*fact_cols, "seq")
    new_rows[FACT_TABLE] = new_facts
    tables[FACT_TABLE] = stored[FACT_TABLE].select(*fact_cols).unionByName(new_facts.select(*fact_cols))
    all_rejects = reduce(DataFrame.unionByName, rejects)
    return Load(tables=tables, new_rows=new_rows, changed=changed, rejects=all_rejects,
                dropped=dropped, prepared=wide, candidates=candidates,
                collisions=reduce(DataFrame.unionByName, collisions))
