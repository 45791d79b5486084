"""Envelope decoding and dropping, on hand-made topic values."""

import json

from starloom.operators.decode import HUGE_METHOD_CONF, JIT_METHOD_LIMIT, decode_messages, with_fields
from starloom.operators.quality import missing_fact_keys
from starloom.plans.warehouse import kept, prepare

# Made-up envelopes for the test; none is real traffic.
CASES = [
    ("{bad", "not_json"),
    ("", "not_json"),
    (None, "not_json"),
    ("null", "not_object"),
    ('[{"payload":{}}]', "not_object"),
    ('"text"', "not_object"),
    ('{"payload":null}', "bad_payload"),
    ('{"payload":"x"}', "bad_payload"),
    ('{"payload":[]}', "bad_payload"),
    ('{"payload":"{\\"a\\":\\"b\\"}"}', "bad_payload"),
    ("{}", None),
    ('{"payload":{}}', None),
    ('{"payload":{"sale_quantity":"3.0"}}', "bad_measure"),
    ('{"payload":{"sale_total_price":"1d"}}', "bad_measure"),
    ('{"payload":{"product_rating":"nan"}}', "bad_measure"),
    ('{"payload":{"sale_quantity":" 3 ","product_price":"1.005"}}', None),
    ('{"payload":{"sale_quantity":"0"}} trailing text', None),
]


def test_drop_reasons(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "seq bigint, value string")
    got = {r.seq: r.drop_reason for r in with_fields(decode_messages(df)).collect()}
    assert [got[i] for i in range(len(CASES))] == [r for _, r in CASES]


def test_absent_empty_and_null_fields(spark):
    payload = {"customer_country": None, "customer_email": "Zoë@x.test", "customer_age": ""}
    value = json.dumps({"source_file": "a.csv", "payload": payload, "timestamp": 1.0})
    df = spark.createDataFrame([(1, value)], "seq bigint, value string")
    r = with_fields(decode_messages(df)).collect()[0]
    assert r.customer_country is None          # JSON null stays NULL
    assert r.customer_first_name == ""         # absent text field is ''
    assert r.customer_age == ""                # present '' stays ''
    assert r.product_weight is None            # absent uncast field is NULL
    assert r.customer_email == "Zoë@x.test"    # escaped Unicode decodes
    assert r.source_file == "a.csv" and r.sent_epoch == 1.0


def test_last_of_repeated_members_counts(spark):
    values = ['{"payload":{"customer_email":"first@x.test","id":"1","customer_email":"last@x.test"}}', "{bad",
              '{"payload":{"sale_quantity":"x","sale_quantity":"3"}}', '{"payload":{"sale_quantity":"3","sale_quantity":"x"}}',
              '{"payload":{"id":"1","id":null}}', '{"payload":null,"payload":{}}']
    decoded = decode_messages(spark.createDataFrame(list(enumerate(values)), "seq bigint, value string"))
    rows = with_fields(decoded).orderBy("seq").collect()
    assert [r.payload for r in rows] == [{"customer_email": "last@x.test", "id": "1"}, None, {"sale_quantity": "3"},
                                         {"sale_quantity": "x"}, {"id": None}, {}]
    assert [r.drop_reason for r in rows] == [None, "not_json", None, "bad_measure", None, None]
    assert rows[0].customer_email == "last@x.test"


def test_source_file_must_be_a_string(spark):
    values = ['{"source_file":"12","payload":{}}', '{"source_file":12,"payload":{}}', '{"source_file":{"a":"b"},"payload":{}}',
              '{"source_file":null,"payload":{}}', '{"payload":{}}', '{"source_file":"Zoë \\"x\\".csv","payload":[]}', "[]", None]
    rows = decode_messages(spark.createDataFrame(list(enumerate(values)), "seq bigint, value string")).orderBy("seq").collect()
    assert [r.source_file for r in rows] == ["12", None, None, None, None, 'Zoë "x".csv', None, None]
    assert [r.decode_reason for r in rows] == [None] * 5 + ["bad_payload", "not_object", "not_json"]


def test_method_size_cap_set_only_when_unset(spark):
    df = spark.createDataFrame([(1, "{}")], "seq bigint, value string")
    before = spark.conf.get(HUGE_METHOD_CONF, None)
    try:
        spark.conf.unset(HUGE_METHOD_CONF)
        with_fields(decode_messages(df))
        assert spark.conf.get(HUGE_METHOD_CONF) == str(JIT_METHOD_LIMIT)
        spark.conf.set(HUGE_METHOD_CONF, "12000")
        with_fields(decode_messages(df))
        assert spark.conf.get(HUGE_METHOD_CONF) == "12000"
    finally:
        if before is None:
            spark.conf.unset(HUGE_METHOD_CONF)
        else:
            spark.conf.set(HUGE_METHOD_CONF, before)


def test_filters_do_not_repeat_the_parse(spark):
    # Made-up envelopes: every second one lacks all keys but the customer's.
    messages = spark.range(4).selectExpr("id AS seq", """concat('{"payload":{"customer_email":"', id, '@x"', if(id % 2 = 0, '',
        ',"seller_email":"s@x","store_name":"S","product_name":"P","sale_date":"1/5/2024"'), '}}') AS value""")
    missing = missing_fact_keys(kept(prepare(messages)))
    assert {r.seq: r.missing for r in missing.collect()} == {
        seq: ["date_key", "product_key", "seller_key", "store_key"] for seq in (0, 2)}
    for rows in (kept(prepare(messages)), missing):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") < 30
