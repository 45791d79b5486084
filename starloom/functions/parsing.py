"""Parsing of sale measures, dates and stored text widths.

Syntax, emptiness and range are tested separately, because a message with bad
measure syntax is dropped whole while an out-of-range value refuses one row.
All checks are JVM-side column expressions over named columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import sql


def _e(text: str) -> Column:
    return F.expr(text)


def is_empty(name: str) -> Column:
    """NULL or ''."""
    return _e(sql.is_empty(sql.ident(name)))


def strip_ws(name: str) -> Column:
    """Remove leading and trailing white space (space, tab, line ends, form feed)."""
    return _e(sql.strip_ws(sql.ident(name)))


def int_syntax_ok(name: str) -> Column:
    return _e(sql.int_ok(sql.ident(name)))


def decimal_syntax_ok(name: str) -> Column:
    return _e(sql.decimal_ok(sql.ident(name)))


def parse_int(name: str, sql_type: str = "bigint") -> Column:
    """Integer from text of valid syntax; NULL when empty, malformed or out of range."""
    return _e(sql.parse_int(sql.ident(name), sql_type))


def parse_decimal(name: str, precision: int = 38, scale: int = 6) -> Column:
    """Exact decimal from text, rounded half away from zero to the scale.

    The text is cast straight to decimal, never through a double, so '1.005'
    becomes 1.01 at scale 2.  NULL when empty, malformed or too large.
    """
    return _e(sql.parse_decimal(sql.ident(name), precision, scale))


def parse_sale_date(name: str) -> Column:
    """Date from strict M/d/yyyy text naming a real day with year at least 1, else NULL."""
    return _e(sql.parse_sale_date(sql.ident(name)))


def parse_product_date(name: str) -> Column:
    """Date from M/d/yyyy or yyyy-MM-dd text, else NULL."""
    return _e(sql.parse_product_date(sql.ident(name)))


def fits_width(name: str, width: int | None) -> Column:
    """True when the text fits a varchar(width) column.

    Like a SQL varchar, text that is too long only because of trailing spaces
    is accepted and cut; any other excess refuses the row.  NULL fits.
    """
    return _e(sql.fits_width(sql.ident(name), width))


def stored_text(name: str, width: int | None) -> Column:
    """The text as a varchar(width) column stores it: trailing spaces beyond the width cut."""
    return _e(sql.stored_text(sql.ident(name), width))
