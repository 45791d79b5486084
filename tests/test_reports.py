"""Warehouse reports over a whole loaded topic, checked against the row-by-row model."""

import collections
import datetime as dt
import json

import pytest

import rowwise_model
from conftest import data_dir
from starloom.plans import messages, reports, topic_ops

SCALE = "odd"


@pytest.fixture(scope="module")
def model(spark):
    recs = [(r.seq, r.value) for r in spark.read.parquet(
        f"{data_dir(SCALE)}/topic_messages.parquet").select("seq", "value").collect()]
    return recs, rowwise_model.load(recs)


def test_counts_and_drops(spark, model):
    _, w = model
    folder = data_dir(SCALE)
    counts = {r.table_name: r.row_count for r in reports.warehouse_row_counts(spark, folder).collect()}
    assert counts["fact_sales"] == len(w.facts)
    assert all(counts[t] == len(w.rows[t]) for t in rowwise_model.TABLES)
    drops = {(r.stage, r.target_table, r.reason): r.rows for r in reports.drop_reason_counts(spark, folder).collect()}
    expected = collections.Counter(("drop", "message", r) for _, r in w.dropped)
    expected.update(("reject", t, r) for _, t, r in w.rejects)
    assert drops == dict(expected)
    assert messages.route(spark, folder).count() == w.attempts


def test_balance_and_constraints(spark, model):
    folder = data_dir(SCALE)
    assert all(r.balanced for r in reports.load_balance_by_source_file(spark, folder).collect())
    checks = reports.warehouse_constraint_check(spark, folder).collect()
    assert len(checks) == 16 and all(r.violations == 0 for r in checks)


def test_orphans_and_daily_totals(spark, model):
    _, w = model
    folder = data_dir(SCALE)
    got = {r.dimension: (r.facts_with_key, r.orphan_facts) for r in reports.orphan_fact_counts(spark, folder).collect()}
    for d in reports.FACT_DIMENSIONS:
        keys = set(w.rows[f"dim_{d}"])
        with_key = [f for f in w.facts if f[f"{d}_key"] is not None]
        assert got[d] == (len(with_key), sum(f[f"{d}_key"] not in keys for f in with_key)), d
    days = {r["date_key"]: r["full_date"] for r in w.rows["dim_date"].values()}
    exp = collections.defaultdict(lambda: [0, None, None])
    for f in w.facts:
        g = exp[days.get(f["date_key"])]
        g[0] += 1
        if f["quantity"] is not None:
            g[1] = (g[1] or 0) + f["quantity"]
        if f["total_price"] is not None:
            g[2] = (g[2] or 0) + f["total_price"]
    got = {r.full_date: [r.facts, r.units, r.revenue] for r in reports.daily_sales_totals(spark, folder).collect()}
    assert got == {k: v for k, v in exp.items()}


def test_top_products_and_quantiles(spark, model):
    _, w = model
    folder = data_dir(SCALE)
    rev = collections.defaultdict(lambda: [0, None])
    for f in w.facts:
        rev[f["product_key"]][0] += 1
        if f["total_price"] is not None:
            rev[f["product_key"]][1] = (rev[f["product_key"]][1] or 0) + f["total_price"]
    ranked = sorted(((k, v) for k, v in rev.items() if v[1] is not None), key=lambda kv: (-kv[1][1], kv[0]))[:10]
    got = reports.top_products_by_revenue(spark, folder).orderBy("rank").collect()
    assert [(r.product_key, r.facts, r.revenue) for r in got] == [(k, v[0], v[1]) for k, v in ranked]
    prices = sorted(f["total_price"] for f in w.facts if f["total_price"] is not None)
    n = len(prices)
    for r in reports.approx_price_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, p in enumerate(prices) if p == r.value]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1


def test_identity_drift_and_spellings(spark, model):
    recs, w = model
    folder = data_dir(SCALE)
    keys = collections.defaultdict(set)
    msgs = collections.Counter()
    spell = collections.defaultdict(dict)
    for seq, value in sorted(recs):
        payload, reason = rowwise_model.decode(value)
        if reason:
            continue
        f = rowwise_model.fields_of(payload)
        if rowwise_model.bad_measures(f):
            continue
        k = rowwise_model.keys_of(f)
        if k["customer_key"] and f["customer_email"] is not None:
            keys[f["customer_email"]].add(k["customer_key"])
            msgs[f["customer_email"]] += 1
        if k["date_key"]:
            spell[k["full_date"]].setdefault(f["sale_date"], seq)
    stored = {r["customer_email"]: r["customer_key"] for r in w.rows["dim_customer"].values()}
    exp = {e: (len(ks), msgs[e], stored.get(e)) for e, ks in keys.items() if len(ks) >= 2}
    got = {r.customer_email: (r.key_count, r.message_count, r.stored_key)
           for r in reports.customer_identity_drift(spark, folder).collect()}
    assert got == exp
    got_days = {r.full_date: (r.spellings, r.stored_spelling)
                for r in reports.date_spelling_variants(spark, folder).collect()}
    exp_days = {d: (sorted(s), min(s, key=s.get)) for d, s in spell.items() if len(s) >= 2}
    assert got_days == exp_days


def test_late_envelopes(spark):
    folder = data_dir(SCALE)
    t = spark.read.parquet(f"{folder}/topic_messages.parquet").collect()
    exp = set()
    for r in t:
        try:
            obj, _ = json.JSONDecoder().raw_decode((r.value or "").lstrip())
        except ValueError:
            continue
        ts = obj.get("timestamp") if isinstance(obj, dict) else None
        if isinstance(ts, (int, float)) and not isinstance(ts, bool):
            broker = r.broker_ts.replace(tzinfo=dt.timezone.utc).timestamp() if r.broker_ts.tzinfo is None \
                else r.broker_ts.timestamp()
            if broker - ts > 3600:
                exp.add(r.seq)
    got = {r.seq for r in topic_ops.late_envelopes(spark, folder).collect()}
    assert got == exp


def test_monthly_category_revenue(spark, model):
    _, w = model
    folder = data_dir(SCALE)
    days = {r["date_key"]: r["full_date"].replace(day=1) for r in w.rows["dim_date"].values()}
    cats = {r["product_key"]: r["product_category"] for r in w.rows["dim_product"].values()}
    exp = collections.defaultdict(lambda: [0, None, None])
    for f in w.facts:
        g = exp[(days.get(f["date_key"]), cats.get(f["product_key"]))]
        g[0] += 1
        if f["quantity"] is not None:
            g[1] = (g[1] or 0) + f["quantity"]
        if f["total_price"] is not None:
            g[2] = (g[2] or 0) + f["total_price"]
    got = {(r.month, r.product_category): [r.facts, r.units, r.revenue]
           for r in reports.monthly_category_revenue(spark, folder).collect()}
    assert got == dict(exp)


NATURAL_KEYS = {
    "customer": ("customer_key", ["customer_email"]),
    "seller": ("seller_key", ["seller_email"]),
    "store": ("store_key", ["store_name", "store_city", "store_country"]),
    "supplier": ("supplier_key", ["supplier_name", "supplier_email"]),
    "product": ("product_key", ["product_name", "product_brand", "product_size", "product_color",
                                "supplier_key"]),
    "pet": ("pet_key", ["customer_pet_type", "customer_pet_name", "customer_pet_breed", "customer_key"]),
}


def extracted(recs):
    """(dimension, row_key, natural key text, seq) of every extracted row but dates."""
    out = []
    for seq, value in sorted(recs):
        payload, reason = rowwise_model.decode(value)
        if reason:
            continue
        f = rowwise_model.fields_of(payload)
        if rowwise_model.bad_measures(f):
            continue
        src = dict(f)
        src.update(rowwise_model.keys_of(f))
        for dim, (key, parts) in NATURAL_KEYS.items():
            if src[key] is not None:
                text = " / ".join("\\N" if src[p] is None else src[p] for p in parts)
                out.append((dim, src[key], text, seq))
    return out


def test_hot_keys_and_collisions(spark, model):
    recs, _ = model
    folder = data_dir(SCALE)
    rows = extracted(recs)
    counts = collections.Counter((d, t) for d, _, t, _ in rows)
    exp_hot = set()
    for dim in NATURAL_KEYS:
        ranked = sorted(((t, n) for (d, t), n in counts.items() if d == dim),
                        key=lambda tn: (-tn[1], tn[0].encode("utf-8")))[:10]
        exp_hot |= {(dim, i + 1, t, n) for i, (t, n) in enumerate(ranked)}
    got_hot = {tuple(r) for r in reports.hot_natural_keys(spark, folder).collect()}
    assert got_hot == exp_hot
    by_key = collections.defaultdict(lambda: [set(), None])
    for d, k, t, s in rows:
        g = by_key[(d, k)]
        g[0].add(t)
        g[1] = s if g[1] is None else min(g[1], s)
    exp_col = {(d, k, tuple(sorted(g[0])), g[1]) for (d, k), g in by_key.items() if len(g[0]) >= 2}
    got_col = {(r.dimension, r.row_key, tuple(r.natural_keys), r.first_seq)
               for r in reports.key_collision_report(spark, folder).collect()}
    assert got_col == exp_col


def test_conform_types_matches_rejects(spark, model):
    _, w = model
    folder = data_dir(SCALE)
    got = messages.conform_types(spark, folder)
    assert got.count() == w.attempts
    refused = {(r.seq, r.target_table, r.reject_reason) for r in got.where("reject_reason IS NOT NULL").collect()}
    assert refused == {r for r in w.rejects if r[2] != "key_collision"}
