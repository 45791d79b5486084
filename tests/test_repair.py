"""Repaired facts and the reports on them, against lookups and counts over single rows."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

import rowwise_model as model
from conftest import data_dir
from starloom.model import FACT_COLUMNS, FACT_KEYS
from starloom.plans import repair
from starloom.sources.topic import read_topic


def expected_facts(records):
    """Each fact of a message not seen before, with keys looked up by natural key among the stored rows."""
    w, values, out = model.load(records), dict(records), []
    seen = {}
    for seq, value in sorted(records):
        seen.setdefault(value, seq)
    for fact in w.facts:
        if seen[values[fact["seq"]]] != fact["seq"]:
            continue
        fields = model.fields_of(model.decode(values[fact["seq"]])[0])
        keys = model.keys_of(fields)
        row = dict(fact)
        for key in FACT_KEYS:
            table = "dim_" + key.removesuffix("_key")
            _, columns, natural, _ = model.TABLES[table]
            source = {name: field for name, field, _, _ in columns}
            sent = [(fields | keys)[source[c]] for c in natural]
            row[key] = next((k for k, r in w.rows[table].items() if [r[c] for c in natural] == sent
                             and (None not in sent or k == keys[key])), None)
        out.append(tuple(row[n] for n, _ in FACT_COLUMNS))
    return w, out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_repaired_facts_and_reports_match_single_lookups(spark, scale):
    topic = read_topic(spark, f"{data_dir(scale)}/topic_messages.parquet")
    w, expected = expected_facts([(r.seq, r.value) for r in topic.select("seq", "value").collect()])
    facts = repair.repaired_sales_facts(spark, data_dir(scale)).cache()
    assert sorted(map(tuple, facts.collect())) == sorted(expected)

    names = [n for n, _ in FACT_COLUMNS]
    customer, day, product = (names.index(k) for k in ("customer_key", "date_key", "product_key"))
    months = defaultdict(set)
    for f in expected:
        if f[customer] and f[day]:
            date = w.rows["dim_date"][f[day]]["full_date"]
            months[f[customer]].add(date.year * 12 + date.month - 1)
    counts = Counter((min(m), later - min(m)) for m in months.values() for later in m)
    rows = repair.customer_retention(spark, data_dir(scale)).collect()
    assert {(r.cohort_month.year * 12 + r.cohort_month.month - 1, r.months_later): (r.customers, r.share) for r in rows} == {
        (first, later): (n, n / counts[first, 0]) for (first, later), n in counts.items()}

    baskets = defaultdict(set)
    for f in expected:
        if f[customer] and f[product]:
            baskets[f[customer]].add(f[product])
    buyers = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    found = {(r.product_a, r.product_b): (r.customers, pytest.approx(r.lift)) for r in repair.pairs_bought(facts).collect()}
    assert found == {(a, b): (n, n * len(baskets) / (buyers[a] * buyers[b])) for (a, b), n in pairs.items() if n > 1}


def test_more_pairs_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(repair, "PAIRS_PER_TASK", 10)
    rows = [(customer, f"p{i:02d}", True if i < 2 else None) for customer in ("a", "b") for i in range(20)]
    counts = repair.pair_counts(spark.createDataFrame(rows, "customer_key string, product_key string, in_largest boolean"))
    assert counts.rdd.getNumPartitions() == 2 * 190 // 10 + 1
    assert {(r.product_a, r.product_b): r.customers for r in counts.collect()} == {
        (f"p{a:02d}", f"p{b:02d}"): 3 if b < 2 else 2 for a, b in combinations(range(20), 2)}
