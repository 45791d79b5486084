"""SQL-text builders for the loader's column expressions.

Expressions are composed as SQL text and handed to Spark in one call per
column, which keeps driver-side planning cheap even when a projection has
hundreds of expressions (each Column built piecewise costs a JVM round trip).
Identifiers are back-quoted; literals are single-quoted with escaping.
"""

from __future__ import annotations

# Optional white space, optional sign, ASCII digits, optional white space.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Optional sign, digits with optional fraction (or a point and digits),
# optional exponent, surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Month/day/four-digit year, one or two digits for month and day.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# The characters a regex \s matches: space, tab, LF, vertical tab, form
# feed, CR (as SQL escapes).
WS_CHARS = r" \t\n\u000B\u000C\r"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_empty(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def strip_ws(c: str) -> str:
    return f"trim(BOTH '{WS_CHARS}' FROM {c})"


def int_ok(c: str) -> str:
    return f"({c} RLIKE {lit(INT_PATTERN)})"


def decimal_ok(c: str) -> str:
    return f"({c} RLIKE {lit(DECIMAL_PATTERN)})"


def parse_int(c: str, sql_type: str = "bigint") -> str:
    return f"CASE WHEN {int_ok(c)} THEN try_cast({strip_ws(c)} AS {sql_type}) END"


def parse_decimal(c: str, precision: int = 38, scale: int = 6) -> str:
    return (f"CASE WHEN {decimal_ok(c)} THEN "
            f"try_cast({strip_ws(c)} AS decimal({precision},{scale})) END")


def parse_sale_date(c: str) -> str:
    d = f"try_to_date({c}, 'M/d/yyyy')"
    return f"CASE WHEN {c} RLIKE {lit(US_DATE_PATTERN)} AND year({d}) >= 1 THEN {d} END"


def parse_product_date(c: str) -> str:
    us = f"try_to_date({c}, 'M/d/yyyy')"
    iso = f"try_to_date({c}, 'yyyy-MM-dd')"
    return (f"CASE WHEN {c} RLIKE {lit(US_DATE_PATTERN)} AND year({us}) >= 1 THEN {us} "
            f"WHEN {c} RLIKE {lit(ISO_DATE_PATTERN)} AND year({iso}) >= 1 THEN {iso} END")


def fits_width(c: str, width: int | None) -> str:
    if width is None:
        return "true"
    return f"({c} IS NULL OR length(rtrim({c})) <= {width})"


def stored_text(c: str, width: int | None) -> str:
    if width is None:
        return c
    return f"CASE WHEN length({c}) > {width} THEN substring({c}, 1, {width}) ELSE {c} END"


def surrogate_key(*parts: str) -> str:
    joined = ", ".join(f"nullif({p}, '')" for p in parts)
    return f"substring(md5(nullif(concat_ws('|', {joined}), '')), 1, 16)"


def any_of(tests: list[str]) -> str:
    return "(" + " OR ".join(tests) + ")" if tests else "false"
