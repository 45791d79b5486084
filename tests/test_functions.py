"""Hash keys, measure and date parsing, width checks, on small hand-made rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.functions.parsing import (
    fits_width, parse_decimal, parse_int, parse_product_date, parse_sale_date, stored_text,
)

KEY_VECTORS = [
    (("ann@example.com", "Ann", "Lee"), "5260f2956cf260d8"),
    (("ann@example.com", "Anna", "Lee"), "43839fd4d7f69099"),
    (("Shop", "", "Monaco"), "0f7290cee22c99fb"),
    (("Shop", "Monaco", ""), "0f7290cee22c99fb"),
    (("0", None, None), "cfcd208495d565ef"),
    ((" ", None, None), "7215ee9c7d9dc229"),
    (("Zoë", None, None), "fb44af73417cf03c"),
    (("1/5/2021", None, None), "def6f11dd69e1eea"),
    (("01/05/2021", None, None), "ee50d7aeefdacda2"),
    (("", "", None), None),
]


def test_key_vectors(spark):
    df = spark.createDataFrame([p for p, _ in KEY_VECTORS], "a string, b string, c string")
    got = [r[0] for r in df.select(surrogate_key("a", "b", "c")).collect()]
    assert got == [k for _, k in KEY_VECTORS]


def test_integer_measures(spark):
    rows = [("0",), (" 3 ",), ("3.0",), ("1_000",), ("",), (None,), ("+7",), ("40000",), ("-32768",)]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r) for r in df.select(parse_int("t"), parse_int("t", "smallint")).collect()]
    assert got == [(0, 0), (3, 3), (None, None), (None, None), (None, None), (None, None), (7, 7),
                   (40000, None), (-32768, -32768)]


def test_decimal_measures_round_half_away_from_zero(spark):
    rows = [("1.005",), ("1d",), ("12,50",), ("nan",), (" -2.675 ",), ("1e2",), (".5",), ("99.95",)]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r) for r in df.select(parse_decimal("t", 12, 2), parse_decimal("t", 3, 1)).collect()]
    assert got == [(Decimal("1.01"), Decimal("1.0")), (None, None), (None, None), (None, None),
                   (Decimal("-2.68"), Decimal("-2.7")), (Decimal("100.00"), None),
                   (Decimal("0.50"), Decimal("0.5")), (Decimal("99.95"), None)]


def test_sale_dates(spark):
    rows = [("1/5/2024",), ("01/05/2024",), ("2/29/2024",), ("2/29/2023",), ("13/1/2024",),
            ("2024-01-05",), ("",), (" 1/5/2024",), ("1/5/0000",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_sale_date("t").cast("string")).collect()]
    assert got == ["2024-01-05", "2024-01-05", "2024-02-29", None, None, None, None, None, None, None]
    prod = [r[0] for r in df.select(parse_product_date("t").cast("string")).collect()]
    assert prod[5] == "2024-01-05" and prod[0] == "2024-01-05" and prod[3] is None


def test_width_allows_trailing_spaces_and_cuts_them(spark):
    rows = [("12345678901234567890  ",), ("123456789012345678901",), ("ab",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r) for r in df.select(fits_width("t", 20), stored_text("t", 20)).collect()]
    assert got == [(True, "12345678901234567890"), (False, "12345678901234567890"), (True, "ab"),
                   (True, None)]
