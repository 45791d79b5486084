"""Hash keys, per-table projections and the fan-out into write attempts.

A kept message yields up to seven dimension rows and always one fact row.  A
dimension row exists only when its hash key is not NULL; the pet row also needs
a pet type and the date row a parseable sale date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import sql
from starloom.model import DIMENSIONS, FACT_KEYS, FACT_TABLE, ROUTE_ORDER, Dimension


def with_keys(fields: DataFrame) -> DataFrame:
    """Add the seven hash keys and the parsed sale date with its parts."""
    k = sql.surrogate_key
    i = sql.ident
    out = fields.selectExpr(
        "*",
        f"{k(i('customer_email'), i('customer_first_name'), i('customer_last_name'))} AS customer_key",
        f"{k(i('seller_email'), i('seller_first_name'), i('seller_last_name'))} AS seller_key",
        f"{k(i('supplier_name'), i('supplier_email'))} AS supplier_key",
        f"{k(i('store_name'), i('store_city'), i('store_country'))} AS store_key",
        f"{sql.parse_sale_date(i('sale_date'))} AS full_date",
    )
    return out.selectExpr(
        "*",
        f"{k(i('product_name'), i('product_brand'), i('product_size'), i('product_color'), i('supplier_key'))}"
        " AS product_key",
        f"CASE WHEN NOT {sql.is_empty(i('customer_pet_type'))} THEN "
        f"{k(i('customer_pet_type'), i('customer_pet_name'), i('customer_pet_breed'), i('customer_key'))}"
        " END AS pet_key",
        f"CASE WHEN full_date IS NOT NULL THEN {k(i('sale_date'))} END AS date_key",
        "year(full_date) AS year", "month(full_date) AS month", "dayofmonth(full_date) AS day",
    )


def extract_dimension(keyed: DataFrame, dim: Dimension) -> DataFrame:
    """seq, hash key and the dimension's columns as text (or parsed date parts),
    one row per kept message whose key is not NULL, before validation."""
    cols = [F.col("seq"), F.col(dim.key)]
    cols += [F.col(c.source).alias(c.name) for c in dim.columns]
    return keyed.where(F.col(dim.key).isNotNull()).select(*cols)


def extract_fact(keyed: DataFrame) -> DataFrame:
    """One fact row per kept message: six keys, exact measures and raw product dates."""
    i = sql.ident
    return keyed.selectExpr(
        "seq", *FACT_KEYS,
        f"{sql.parse_int(i('sale_quantity'))} AS quantity",
        f"{sql.parse_decimal(i('sale_total_price'))} AS total_price",
        f"{sql.parse_decimal(i('product_price'))} AS unit_price",
        f"{sql.parse_decimal(i('product_rating'))} AS product_rating",
        f"{sql.parse_int(i('product_reviews'))} AS product_reviews",
        f"{sql.parse_int(i('product_quantity'))} AS stock_quantity",
        "product_release_date", "product_expiry_date",
    )


def route_rows(keyed: DataFrame, key_column=lambda dim: dim.key) -> DataFrame:
    """Write attempts: one row per present dimension row plus the fact, in fixed order.

    Columns seq, position (1-based within the message), target_table, row_key
    (NULL for the fact).  key_column names the column holding a dimension's
    key.  The fan-out is a narrow explode; no shuffle.
    """
    by_table = {d.table: d for d in DIMENSIONS}
    items = []
    for table in ROUTE_ORDER:
        if table == FACT_TABLE:
            items.append(f"named_struct('target_table', '{table}', 'row_key', CAST(NULL AS string))")
        else:
            k = sql.ident(key_column(by_table[table]))
            items.append(f"CASE WHEN {k} IS NOT NULL THEN "
                         f"named_struct('target_table', '{table}', 'row_key', {k}) END")
    attempts = f"filter(array({', '.join(items)}), x -> x IS NOT NULL)"
    exploded = keyed.selectExpr("seq", f"posexplode({attempts}) AS (pos, a)")
    return exploded.selectExpr("seq", "CAST(pos + 1 AS int) AS position",
                               "a.target_table AS target_table", "a.row_key AS row_key")
