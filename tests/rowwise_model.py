"""A plain-Python, one-message-at-a-time model of the loading rules.

It applies each message's write attempts in seq order to in-memory tables,
the way a row-by-row loader with unique indexes behaves, and serves as the
brute-force check of the set-based Spark load.  It shares no code with the
library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WS = " \t\n\x0b\f\r"
INT_RE = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*$")
DEC_RE = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*$")
US_RE = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
ISO_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")

FIELDS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "store_name", "store_location", "store_city",
    "store_state", "store_country", "store_phone", "store_email", "supplier_name",
    "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
    "supplier_city", "supplier_country", "product_name", "product_category",
    "product_brand", "product_color", "product_size", "product_material",
    "product_weight", "product_description", "pet_category", "product_price",
    "product_quantity", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date", "sale_date", "sale_quantity", "sale_total_price",
]
UNCAST = {"customer_age", "product_weight", "product_release_date", "product_expiry_date"}

# table: (key, [(column, field, kind, width)], natural key columns, policy)
TABLES = {
    "dim_customer": ("customer_key", [
        ("customer_first_name", "customer_first_name", "text", 200),
        ("customer_last_name", "customer_last_name", "text", 200),
        ("customer_age", "customer_age", "smallint", None),
        ("customer_email", "customer_email", "text", 255),
        ("customer_country", "customer_country", "text", 100),
        ("customer_postal_code", "customer_postal_code", "text", 20)],
        ["customer_email"], "overwrite"),
    "dim_seller": ("seller_key", [
        ("seller_first_name", "seller_first_name", "text", 200),
        ("seller_last_name", "seller_last_name", "text", 200),
        ("seller_email", "seller_email", "text", 255),
        ("seller_country", "seller_country", "text", 100),
        ("seller_postal_code", "seller_postal_code", "text", 20)],
        ["seller_email"], "overwrite"),
    "dim_store": ("store_key", [
        ("store_name", "store_name", "text", 500), ("store_location", "store_location", "text", 200),
        ("store_city", "store_city", "text", 100), ("store_state", "store_state", "text", 50),
        ("store_country", "store_country", "text", 100), ("store_phone", "store_phone", "text", 30),
        ("store_email", "store_email", "text", 255)],
        ["store_name", "store_city", "store_country"], "overwrite"),
    "dim_supplier": ("supplier_key", [
        ("supplier_name", "supplier_name", "text", 500),
        ("supplier_contact", "supplier_contact", "text", 200),
        ("supplier_email", "supplier_email", "text", 255),
        ("supplier_phone", "supplier_phone", "text", 30),
        ("supplier_address", "supplier_address", "text", None),
        ("supplier_city", "supplier_city", "text", 100),
        ("supplier_country", "supplier_country", "text", 100)],
        ["supplier_name", "supplier_email"], "overwrite"),
    "dim_product": ("product_key", [
        ("product_name", "product_name", "text", 500),
        ("product_category", "product_category", "text", 100),
        ("product_brand", "product_brand", "text", 200),
        ("product_color", "product_color", "text", 50),
        ("product_size", "product_size", "text", 20),
        ("product_material", "product_material", "text", 100),
        ("product_weight", "product_weight", "dec10_2", None),
        ("product_description", "product_description", "text", None),
        ("pet_category", "pet_category", "text", 50),
        ("supplier_key", "supplier_key", "text", 16)],
        ["product_name", "product_brand", "product_size", "product_color", "supplier_key"], "keep_first"),
    "dim_date": ("date_key", [
        ("full_date", "full_date", "raw", None), ("year", "year", "raw", None),
        ("month", "month", "raw", None), ("day", "day", "raw", None)],
        ["full_date"], "keep_first"),
    "dim_pet": ("pet_key", [
        ("pet_type", "customer_pet_type", "text", 50), ("pet_name", "customer_pet_name", "text", 100),
        ("pet_breed", "customer_pet_breed", "text", 100), ("customer_key", "customer_key", "text", 16)],
        ["pet_type", "pet_name", "pet_breed", "customer_key"], "keep_first"),
}
ORDER = ["dim_customer", "dim_seller", "dim_store", "dim_supplier", "dim_product", "dim_date", "dim_pet"]


def key(*parts):
    s = "|".join(p for p in parts if p)
    return hashlib.md5(s.encode("utf-8")).hexdigest()[:16] if s else None


def decode(value):
    """(payload dict or None, drop reason or None)."""
    if value is None or value.strip(WS) == "":
        return None, "not_json"
    try:
        obj, _ = json.JSONDecoder().raw_decode(value.lstrip(WS))
    except ValueError:
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_object"
    if "payload" not in obj:
        return {}, None
    p = obj["payload"]
    if not isinstance(p, dict):
        return None, "bad_payload"
    return p, None


def fields_of(payload):
    out = {}
    for f in FIELDS:
        if f in payload:
            v = payload[f]
            out[f] = v if v is None or isinstance(v, str) else json.dumps(v)
        else:
            out[f] = None if f in UNCAST else ""
    return out


def empty(v):
    return v is None or v == ""


def to_int(text, lo, hi):
    if text is None or not INT_RE.match(text):
        return None
    n = int(text.strip(WS))
    return n if lo <= n <= hi else None


def to_dec(text, scale, limit):
    if text is None or not DEC_RE.match(text):
        return None
    try:
        d = Decimal(text.strip(WS)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < limit else None


def us_date(text):
    if text is None or not US_RE.match(text):
        return None
    m, d, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


def product_date(text):
    if text is None:
        return None
    if US_RE.match(text):
        return us_date(text)
    if ISO_RE.match(text):
        y, m, d = (int(x) for x in text.split("-"))
        try:
            return dt.date(y, m, d) if y >= 1 else None
        except ValueError:
            return None
    return None


def bad_measures(f):
    for m in ("sale_quantity", "product_reviews", "product_quantity"):
        if not empty(f[m]) and not INT_RE.match(f[m]):
            return True
    for m in ("sale_total_price", "product_price", "product_rating"):
        if not empty(f[m]) and not DEC_RE.match(f[m]):
            return True
    return False


def keys_of(f):
    k = {}
    k["customer_key"] = key(f["customer_email"], f["customer_first_name"], f["customer_last_name"])
    k["seller_key"] = key(f["seller_email"], f["seller_first_name"], f["seller_last_name"])
    k["supplier_key"] = key(f["supplier_name"], f["supplier_email"])
    k["product_key"] = key(f["product_name"], f["product_brand"], f["product_size"],
                           f["product_color"], k["supplier_key"])
    k["store_key"] = key(f["store_name"], f["store_city"], f["store_country"])
    k["pet_key"] = (key(f["customer_pet_type"], f["customer_pet_name"], f["customer_pet_breed"],
                        k["customer_key"]) if f["customer_pet_type"] else None)
    d = us_date(f["sale_date"])
    k["full_date"] = d
    k["date_key"] = key(f["sale_date"]) if d else None
    return k


def candidate(table, f, k):
    """(row dict of stored values, reject reason or None)."""
    key_col, cols, _, _ = TABLES[table]
    src = dict(f)
    src.update(k)
    if table == "dim_date":
        d = k["full_date"]
        src.update(year=d.year, month=d.month, day=d.day)
    reason = None
    row = {key_col: k[key_col]}
    for name, field, kind, width in cols:
        v = src[field]
        if kind == "text":
            if width and v is not None and len(v.rstrip(" ")) > width:
                reason = reason or "too_long"
            row[name] = v[:width] if (width and v is not None and len(v) > width) else v
        elif kind == "smallint":
            n = to_int(v, -32768, 32767)
            if v is not None and n is None and reason is None:
                reason = "bad_value"
            row[name] = n
        elif kind == "dec10_2":
            n = to_dec(v, 2, Decimal(10) ** 8)
            if v is not None and n is None and reason is None:
                reason = "bad_value"
            row[name] = n
        else:
            row[name] = v
    return row, reason


def fact_of(f, k):
    row = {c: k[c] for c in ("customer_key", "seller_key", "product_key", "store_key", "date_key", "pet_key")}
    reason = None
    rel, exp = f["product_release_date"], f["product_expiry_date"]
    row["product_release_date"], row["product_expiry_date"] = product_date(rel), product_date(exp)
    if (rel is not None and row["product_release_date"] is None) or (
            exp is not None and row["product_expiry_date"] is None):
        reason = "bad_value"
    specs = [("quantity", "sale_quantity", "int", (-32768, 32767)),
             ("total_price", "sale_total_price", "dec", (2, Decimal(10) ** 10)),
             ("unit_price", "product_price", "dec", (2, Decimal(10) ** 10)),
             ("product_rating", "product_rating", "dec", (1, Decimal(100))),
             ("product_reviews", "product_reviews", "int", (-2 ** 31, 2 ** 31 - 1)),
             ("stock_quantity", "product_quantity", "int", (-2 ** 31, 2 ** 31 - 1))]
    for out, raw, kind, arg in specs:
        v = f[raw]
        n = to_int(v, *arg) if kind == "int" else to_dec(v, *arg)
        if not empty(v) and n is None and reason is None:
            reason = "out_of_range"
        row[out] = n
    if reason is None and any(k[c] is None for c in
                              ("customer_key", "seller_key", "product_key", "store_key", "date_key")):
        reason = "missing_key"
    return row, reason


class Warehouse:
    """Tables keyed by hash key, plus a unique index per natural key."""

    def __init__(self):
        self.rows = {t: {} for t in TABLES}
        self.index = {t: {} for t in TABLES}
        self.facts = []
        self.rejects = []
        self.dropped = []
        self.attempts = 0

    def apply(self, seq, value):
        payload, reason = decode(value)
        if reason is None:
            f = fields_of(payload)
            if bad_measures(f):
                reason = "bad_measure"
        if reason is not None:
            self.dropped.append((seq, reason))
            return
        k = keys_of(f)
        for table in ORDER:
            key_col, _, nk_cols, policy = TABLES[table]
            if k[key_col] is None:
                continue
            self.attempts += 1
            row, why = candidate(table, f, k)
            if why:
                self.rejects.append((seq, table, why))
                continue
            nk = tuple(row[c] for c in nk_cols)
            matchable = all(v is not None for v in nk)
            if matchable and nk in self.index[table]:
                if policy == "overwrite":
                    stored_key = self.index[table][nk]
                    row[key_col] = stored_key
                    self.rows[table][stored_key] = row
                continue
            if row[key_col] in self.rows[table]:
                self.rejects.append((seq, table, "key_collision"))
                continue
            self.rows[table][row[key_col]] = row
            if matchable:
                self.index[table][nk] = row[key_col]
        self.attempts += 1
        row, why = fact_of(f, k)
        if why:
            self.rejects.append((seq, "fact_sales", why))
        else:
            row["sale_key"] = len(self.facts) + 1
            row["seq"] = seq
            self.facts.append(row)


def load(records):
    """Apply (seq, value) records in seq order; returns the Warehouse."""
    w = Warehouse()
    for seq, value in sorted(records, key=lambda r: r[0]):
        w.apply(seq, value)
    return w
