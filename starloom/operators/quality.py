"""Type conformance and required keys: the checks a typed table would enforce.

Each candidate row gets a reject_reason (NULL when valid) and its stored form:
texts cut of trailing spaces beyond their width, numbers cast to their column
types with rounding half away from zero.  Reasons, first that applies:
too_long, bad_value, out_of_range, missing_key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions import sql
from starloom.model import FACT_KEYS, REQUIRED_FACT_KEYS, Dimension

# Stored fact measures: output column -> (sale field, stored type).
FACT_MEASURES = {
    "quantity": ("sale_quantity", "smallint"),
    "total_price": ("sale_total_price", "decimal(12,2)"),
    "unit_price": ("product_price", "decimal(12,2)"),
    "product_rating": ("product_rating", "decimal(3,1)"),
    "product_reviews": ("product_reviews", "int"),
    "stock_quantity": ("product_quantity", "int"),
}


def _precision_scale(sql_type: str) -> tuple[int, int]:
    p, s = sql_type[len("decimal("):-1].split(",")
    return int(p), int(s)


def _typed(c: str, sql_type: str) -> str:
    if sql_type.startswith("decimal"):
        return sql.parse_decimal(c, *_precision_scale(sql_type))
    return sql.parse_int(c, sql_type)


def _stored(c: str, sql_type: str, width: int | None) -> str:
    if sql_type == "string":
        return sql.stored_text(c, width)
    if sql_type == "smallint" or sql_type.startswith("decimal"):
        return _typed(c, sql_type)
    return f"CAST({c} AS {sql_type})"


def _bad_value(c: str, sql_type: str) -> str:
    """Present but not a valid value of the type ('' is bad, NULL is fine)."""
    syntax = sql.int_ok(c) if sql_type == "smallint" else sql.decimal_ok(c)
    return f"({c} IS NOT NULL AND NOT ({syntax} AND {_typed(c, sql_type)} IS NOT NULL))"


def dimension_sql(dim: Dimension, source: bool = False) -> tuple[list[str], str]:
    """SQL of the stored columns (aliased) and of the reject reason for one dimension.

    With source=True the expressions read the sale fields a column comes from
    (for example customer_pet_type for pet_type); otherwise the column names.
    """
    def col(c):
        return sql.ident(c.source if source else c.name)
    too_long = sql.any_of([f"NOT {sql.fits_width(col(c), c.width)}" for c in dim.columns
                           if c.sql_type == "string" and c.width is not None])
    bad_value = sql.any_of([_bad_value(col(c), c.sql_type) for c in dim.columns
                            if c.sql_type == "smallint" or c.sql_type.startswith("decimal")])
    reason = f"CASE WHEN {too_long} THEN 'too_long' WHEN {bad_value} THEN 'bad_value' END"
    stored = [f"{_stored(col(c), c.sql_type, c.width)} AS {sql.ident(c.name)}" for c in dim.columns]
    return stored, reason


def conform_dimension(candidates: DataFrame, dim: Dimension) -> DataFrame:
    """seq, hash key, the stored columns and reject_reason for extracted dimension rows."""
    stored, reason = dimension_sql(dim)
    return candidates.selectExpr("seq", sql.ident(dim.key), *stored, f"{reason} AS reject_reason")


def fact_sql() -> tuple[list[str], str]:
    """SQL of the stored fact columns (without sale_key) and of the reject reason.

    A product date must be M/d/yyyy or yyyy-MM-dd when present; a measure must
    fit its column after rounding; five of the six keys are required.
    """
    typed = {out: _typed(sql.ident(raw), t) for out, (raw, t) in FACT_MEASURES.items()}
    rel, exp = sql.ident("product_release_date"), sql.ident("product_expiry_date")
    release, expiry = sql.parse_product_date(rel), sql.parse_product_date(exp)
    bad_value = (f"(({rel} IS NOT NULL AND {release} IS NULL) OR "
                 f"({exp} IS NOT NULL AND {expiry} IS NULL))")
    out_of_range = sql.any_of([f"(NOT {sql.is_empty(sql.ident(raw))} AND {typed[out]} IS NULL)"
                               for out, (raw, _) in FACT_MEASURES.items()])
    missing = sql.any_of([f"{k} IS NULL" for k in REQUIRED_FACT_KEYS])
    reason = (f"CASE WHEN {bad_value} THEN 'bad_value' WHEN {out_of_range} THEN 'out_of_range' "
              f"WHEN {missing} THEN 'missing_key' END")
    stored = list(FACT_KEYS)
    stored += [f"{typed[o]} AS {o}" for o in FACT_MEASURES]
    stored += [f"{release} AS product_release_date", f"{expiry} AS product_expiry_date"]
    return stored, reason


def valid_facts(keyed: DataFrame, *also: str) -> DataFrame:
    """The facts that the warehouse stores, from kept messages with their keys, and other columns named in also."""
    stored, reason = fact_sql()
    return keyed.where(f"{reason} IS NULL").selectExpr("seq", *also, *stored)


def missing_fact_keys(keyed: DataFrame) -> DataFrame:
    """seq and the sorted names of the NULL required keys, for facts lacking any.

    The explode leaves out facts that lack none.  A filter would be moved
    below the keys, and every key would be hashed again for it.
    """
    names = ", ".join(f"CASE WHEN {k} IS NULL THEN '{k}' END" for k in REQUIRED_FACT_KEYS)
    return (keyed.selectExpr("seq", f"array_sort(filter(array({names}), x -> x IS NOT NULL)) AS missing")
            .selectExpr("seq", "explode(filter(array(missing), x -> size(x) > 0)) AS missing"))
