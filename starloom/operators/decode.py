"""Envelope decoding, field defaults and dropping of malformed messages.

A topic value is a JSON envelope {"source_file", "payload", "timestamp"}.  The
payload is one flat sale record.  A message whose JSON cannot be used, or whose
measures have bad syntax, is dropped whole; everything else is kept for
loading, however dirty its fields are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import sql
from starloom.model import DECIMAL_MEASURES, INT_MEASURES, SALE_FIELDS, UNCAST_FIELDS

TEXT_MAP = T.MapType(T.StringType(), T.StringType())
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("payload", TEXT_MAP),
    T.StructField("source_file", T.VariantType()),
    T.StructField("timestamp", T.DoubleType()),
])

# Largest generated method, in bytes of bytecode, that the JVM's JIT compiles.
# A whole-stage method over the 46 sale fields is far larger; capped here,
# Spark generates such a stage as small split methods instead, which runs
# about twenty times faster than the same code left interpreted.
JIT_METHOD_LIMIT = 8000
HUGE_METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"


#: Options for JSON as its standard has it: strings stand in double quotes only.
STRICT = {"allowSingleQuotes": "false"}


def last_values(payload: Column) -> Column:
    """The payload with each name once; of repeated members the last counts."""
    names = F.array_distinct(F.map_keys(payload))
    lasts = F.transform(names, lambda name: F.element_at(
        F.filter(F.map_entries(payload), lambda member: member["key"] == name), -1)["value"])
    return F.when(F.size(names) == F.size(payload), payload).otherwise(F.map_from_arrays(names, lasts))


def decode_envelope(value: Column, parsed: Column | None = None) -> Column:
    """Struct (payload, source_file, sent_epoch, decode_reason) from a topic value.

    The common case costs one JSON parse: a value whose payload member parses
    as an object.  Only the rare rest is parsed again to tell invalid JSON from
    a non-object top level from an unusable payload.  A missing payload is an
    empty one.  Values of the payload are kept as text; JSON null stays NULL, and
    of a repeated name the last member counts.  A source_file that is no string
    counts as absent.

    parsed is the value already parsed with ENVELOPE_SCHEMA, if a projection
    below holds it (see decode_messages).
    """
    env = F.from_json(value, ENVELOPE_SCHEMA, STRICT) if parsed is None else parsed
    payload = env.getField("payload")
    top = F.from_json(value, TEXT_MAP, STRICT)
    reason = (
        F.when(payload.isNotNull(), F.lit(None).cast("string"))
        .when(value.isNull() | (F.trim(value) == ""), F.lit("not_json"))
        .when(top.isNull(),
              F.when(F.try_parse_json(value).isNotNull(), F.lit("not_object"))
              .otherwise(F.lit("not_json")))
        .when(F.map_contains_key(top, F.lit("payload")), F.lit("bad_payload"))
    )
    empty = F.create_map().cast(TEXT_MAP)
    out_payload = F.when(payload.isNotNull(), last_values(payload)).when(reason.isNull(), empty)
    is_object = reason.isNull() | (reason == F.lit("bad_payload"))
    file = env.getField("source_file")
    source_file = F.when(is_object & (F.schema_of_variant(file) == "STRING"), F.try_variant_get(file, "$", "string"))
    sent = F.when(is_object, env.getField("timestamp"))
    return F.struct(out_payload.alias("payload"), source_file.alias("source_file"),
                    sent.alias("sent_epoch"), reason.alias("decode_reason"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """seq, payload, decode_ok, source_file, sent_epoch, decode_reason per topic record.

    The envelope is parsed in a projection of its own.  Written inline, each
    member read from it would become a separate, schema-pruned from_json, and
    every value would be parsed once per member.  Filters on what comes out
    stop at the explode of one element.  Without it the optimizer moves them
    to the scan, with a copy of the parse for each field they mention.
    """
    parsed = messages.select("seq", "value", F.from_json("value", ENVELOPE_SCHEMA, STRICT).alias("_env"))
    d = parsed.select("seq", decode_envelope(F.col("value"), F.col("_env")).alias("d"))
    d = d.select("seq", F.explode(F.array("d")).alias("d"))
    return d.select(
        "seq",
        F.col("d.payload").alias("payload"),
        F.col("d.decode_reason").isNull().alias("decode_ok"),
        F.col("d.source_file").alias("source_file"),
        F.col("d.sent_epoch").alias("sent_epoch"),
        F.col("d.decode_reason").alias("decode_reason"),
    )


def field_sql(payload: str = "payload") -> list[str]:
    """SQL for the 46 sale fields from a payload map column.

    An absent field is '' except for the four uncast fields, which are NULL.
    A JSON null stays NULL.  Values are copied without trimming.
    """
    out = []
    for f in SALE_FIELDS:
        v = f"try_element_at({payload}, {sql.lit(f)})"
        if f not in UNCAST_FIELDS:
            # The key is looked for only when the value is NULL: absent or JSON null.
            v = (f"coalesce({v}, CASE WHEN map_contains_key({payload}, {sql.lit(f)}) "
                 f"THEN NULL ELSE '' END)")
        out.append(f"{v} AS {sql.ident(f)}")
    return out


def bad_measure_sql() -> str:
    """SQL: true when any non-empty measure has bad syntax."""
    tests = [f"(NOT {sql.is_empty(sql.ident(m))} AND NOT {sql.int_ok(sql.ident(m))})"
             for m in INT_MEASURES]
    tests += [f"(NOT {sql.is_empty(sql.ident(m))} AND NOT {sql.decimal_ok(sql.ident(m))})"
              for m in DECIMAL_MEASURES]
    return sql.any_of(tests)


def with_fields(decoded: DataFrame) -> DataFrame:
    """Decoded messages plus the 46 sale fields and the drop reason.

    drop_reason is NULL for a kept message.  Caps generated method size at
    JIT_METHOD_LIMIT unless the session sets its own cap.
    """
    spark = decoded.sparkSession
    if spark.conf.get(HUGE_METHOD_CONF, None) is None:
        spark.conf.set(HUGE_METHOD_CONF, str(JIT_METHOD_LIMIT))
    out = decoded.selectExpr("*", *field_sql())
    return out.selectExpr(
        "*",
        f"CASE WHEN NOT decode_ok THEN decode_reason WHEN {bad_measure_sql()} "
        f"THEN 'bad_measure' END AS drop_reason",
    )
