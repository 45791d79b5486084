"""Merge rules on small made-up message sequences, against the row-by-row model.

A tiny alphabet with '', NULL and names that collide through the '|' joining
forces hash-key collisions, NULL natural keys and renamed customers.
"""

import json
import random

import rowwise_model
from starloom.model import FACT_COLUMNS, WAREHOUSE_TABLES
from starloom.plans.warehouse import load

FACT_COLS = [n for n, _ in FACT_COLUMNS]
# Made-up names, emails and keys for the test.
ALPHABET = ["", None, "a", "b", "a|b", "0", " "]


def envelope(payload):
    return json.dumps({"source_file": "t.csv", "payload": payload, "timestamp": 0})


def base(**kw):
    p = {"customer_first_name": "A", "customer_last_name": "L", "customer_email": "a@x",
         "seller_email": "s@x", "store_name": "S", "store_city": "C", "store_country": "K",
         "supplier_name": "V", "supplier_email": "v@x", "product_name": "P",
         "sale_date": "1/5/2024", "sale_quantity": "1", "sale_total_price": "2.50"}
    p.update(kw)
    return {k: v for k, v in p.items() if v is not ...}


def check(spark, values):
    recs = list(enumerate(values))
    df = spark.createDataFrame(recs, "seq bigint, value string")
    res = load(df)
    w = rowwise_model.load(recs)
    for t in WAREHOUSE_TABLES:
        got = res.tables[t].select(*FACT_COLS) if t == "fact_sales" else res.tables[t]
        exp = ({tuple(sorted((k, v) for k, v in r.items() if k != "seq")) for r in w.facts}
               if t == "fact_sales" else {tuple(sorted(r.items())) for r in w.rows[t].values()})
        assert {tuple(sorted(r.asDict().items())) for r in got.collect()} == exp, t
    assert {tuple(r) for r in res.rejects.collect()} == set(w.rejects)
    return res, w


def test_null_and_empty_emails(spark):
    values = [
        envelope(base(customer_email="")),                       # stored
        envelope(base(customer_email=None)),                     # same key, refused
        envelope(base(customer_email=None, customer_first_name="B")),  # new key, stored
        envelope(base(customer_email=None, customer_first_name="B")),  # key taken, refused
    ]
    res, w = check(spark, values)
    assert len(w.rows["dim_customer"]) == 2


def test_refused_first_row_lets_a_later_row_insert(spark):
    values = [
        # email '' with names a|b hashes like email 'a' with names '' and 'b'
        envelope(base(customer_email="", customer_first_name="a", customer_last_name="b")),
        envelope(base(customer_email="a", customer_first_name="", customer_last_name="b")),
        envelope(base(customer_email="a", customer_first_name="Z", customer_last_name="b")),
        envelope(base(customer_email="a", customer_first_name="Y", customer_last_name="b")),
    ]
    res, w = check(spark, values)
    assert ("dim_customer", "key_collision") in {(t, r) for _, t, r in w.rejects}


def test_swapped_store_city_and_country_collide(spark):
    values = [envelope(base(store_city="", store_country="Monaco")),
              envelope(base(store_city="Monaco", store_country="")),
              envelope(base(store_city="", store_country="Monaco", store_phone="2"))]
    res, w = check(spark, values)
    assert len(w.rows["dim_store"]) == 1


def test_random_small_alphabet_sequences(spark):
    rng = random.Random(7)
    values = []
    for _ in range(120):
        p = {f: rng.choice(ALPHABET) for f in (
            "customer_email", "customer_first_name", "customer_last_name", "seller_email",
            "store_name", "store_city", "store_country", "supplier_name", "supplier_email",
            "product_name", "customer_pet_type", "customer_pet_name")}
        p = {k: v for k, v in p.items() if rng.random() > 0.1}
        p["sale_date"] = rng.choice(["1/5/2024", "01/05/2024", "2/30/2024", "", "1/6/2024"])
        p["sale_quantity"] = rng.choice(["1", "", "40000", " 2 "])
        p["customer_age"] = rng.choice(["", "30", "x", None])
        p["store_phone"] = rng.choice(["1", "2"])
        values.append(envelope(p))
    values += values[:10]  # re-sent identical messages at later positions
    check(spark, values)
