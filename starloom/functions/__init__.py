"""Column expressions: hash keys, measure and date parsing, width checks."""

from starloom.functions.keys import surrogate_key
from starloom.functions.parsing import (
    decimal_syntax_ok,
    fits_width,
    int_syntax_ok,
    is_empty,
    parse_product_date,
    parse_sale_date,
    strip_ws,
    stored_text,
)

__all__ = [
    "surrogate_key", "decimal_syntax_ok", "fits_width", "int_syntax_ok", "is_empty",
    "parse_product_date", "parse_sale_date", "strip_ws", "stored_text",
]
