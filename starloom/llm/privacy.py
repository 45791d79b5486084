"""Removal of personal data, and of the terms beside it that would give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and checked.  Masking them is not always enough: a name that stands in
one sentence with the same address again and again still reveals it.  So the
words of every sentence with a find are counted, there and over the whole
corpus.  A word's pointwise mutual information with a find, as a share of the
find's own information, tells how far the word discloses it.  Beyond one
threshold the word is generalised, beyond a higher one it is removed, wherever
it stands in a text that holds the find.

Only different sentences are evidence, so copies of a document are none.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.native import let, packed, read_table, total, totals_before, unpacked, within
from starloom.operators.lineage import cut

#: What is looked for.  Runs are possessive and start where a run starts, so long ones take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"\p{L}{2,}+"
#: Places between sentences.
SENTENCE_END = r"(?<=[.!?]\s)|(?<=\n)"


def _luhn(digits: Column) -> Column:
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substr(F.reverse(digits), i, F.lit(1)).cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return total(doubled) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": F.length(digits).between(16, 19) & let(digits, _luhn),
            "phone": F.length(digits).between(8, 15)}[kind]


def matches(text: Column, pattern: str) -> Column:
    """Every match as (value, start, end); places count code points, `end` is exclusive."""

    def placed(values: Column, parts: Column) -> Column:
        lengths = F.zip_with(F.slice(parts, 1, F.size(values)), values, lambda p, v: (F.length(p) + F.length(v)).cast("long"))
        return let(totals_before(lengths), lambda at: F.transform(values, lambda v, i: let(
            F.get(at, i) + F.length(F.get(parts, i)), lambda start: F.struct(
                v.alias("value"), start.alias("start"), (start + F.length(v)).alias("end")))))

    none = F.array().cast("array<struct<value: string, start: long, end: long>>")
    return let(text, lambda t: let(F.regexp_extract_all(t, F.lit(pattern), F.lit(0)), lambda values: F.when(
        F.size(values) == 0, none).otherwise(let(F.split(t, pattern), lambda parts: placed(values, parts)))))


def _terms(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _sentences(text: Column, finds: Column) -> Column:
    """Sentences that hold finds, as (sentence, entities); an entity is a kind and its lower-case value."""

    def grouped(parts: Column, starts: Column) -> Column:
        placed = F.transform(finds, lambda f: F.struct(
            F.size(F.filter(starts, lambda at: at <= f["start"])).alias("number"),
            F.concat_ws(":", f["kind"], F.lower(f["value"])).alias("entity")))
        return let(placed, lambda held: F.transform(F.array_distinct(F.transform(held, lambda h: h["number"])), lambda n: F.struct(
            F.get(parts, n - 1).alias("sentence"),
            F.array_distinct(F.transform(F.filter(held, lambda h: h["number"] == n), lambda h: h["entity"])).alias("entities"))))

    return let(F.split(text, SENTENCE_END), lambda parts: let(
        totals_before(F.transform(parts, lambda p: F.length(p).cast("long"))), lambda starts: grouped(parts, starts)))


def found(docs: DataFrame) -> DataFrame:
    """docs with `finds`: an array of (kind, value, start, end), by kind and place; a null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    of_kind = lambda kind, pattern: F.transform(
        F.filter(matches(text, pattern), lambda m: _valid(kind, m["value"])),
        lambda m: F.struct(F.lit(kind).alias("kind"), *(m[c].alias(c) for c in ("value", "start", "end"))))
    return docs.withColumn("finds", F.concat(*(of_kind(k, p) for k, p in PATTERNS.items())))


def disclosing(sentences: DataFrame, docs: DataFrame, generalise: float = 0.6, remove: float = 0.9,
               least_contexts: int = 3) -> DataFrame:
    """entity, term and kind ('term' or 'removed') where the term stands for the entity too often to stay.

    sentences has a row number of the document, entities and terms.
    Probabilities are shares of all documents; a pair needs least_contexts
    sentences with different words.
    """
    each = sentences.select("row", F.explode("entities").alias("entity"), "terms", F.xxhash64("terms").alias("context"))
    counts = lambda name: (F.countDistinct("row").alias(name), F.countDistinct("context").alias("n_contexts"))
    often = F.col("n_contexts") >= least_contexts
    by_entity = cut(each.groupBy("entity").agg(*counts("n_entity")).where(often).drop("n_contexts"))
    together = cut(each.join(within(by_entity, 50_000), "entity").select("entity", "n_entity", "row", "context", F.explode("terms").alias("term"))
                   .groupBy("entity", "n_entity", "term").agg(*counts("n_both")).where(often))
    n = docs.count()
    words = docs.select(F.explode(_terms(F.col("text"))).alias("term"))
    by_term = words.join(within(together.select("term").distinct(), 200_000), "term", "left_semi").groupBy("term").agg(
        F.count(F.lit(1)).alias("n_term"))
    information = F.log(F.lit(float(max(n, 2))) / F.col("n_entity"))
    shared = F.log(F.col("n_both") * float(n) / (F.col("n_entity") * F.col("n_term")))
    return (together.join(by_term, "term")
            .withColumn("disclosure", shared / F.nullif(information, F.lit(0.0))).where(F.col("disclosure") >= generalise)
            .select("entity", "term", F.when(F.col("disclosure") >= remove, "removed").otherwise("term").alias("kind")))


def with_spans(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows that have `finds` and `text`, with `spans`: all (kind, start, end), pattern finds first.

    Rows without finds need no text.  docs has the texts of the whole corpus.
    """
    rows = cut(rows.withColumn("row", F.monotonically_increasing_id()))
    sentences = cut(rows.where(F.size("finds") > 0).select("row", F.explode(_sentences(F.col("text"), F.col("finds"))).alias("s"))
                    .select("row", "s.entities", _terms(F.regexp_replace("s.sentence", PATTERNS["email"], " ")).alias("terms")))
    held = sentences.select("row", F.explode("entities").alias("entity")).distinct()
    of_kind = lambda kind: F.collect_set(F.when(F.col("kind") == kind, F.col("term"))).alias(kind)
    told = cut(held.join(within(cut(disclosing(sentences, docs)), 50_000), "entity").groupBy("row").agg(of_kind("removed"), of_kind("term")))
    base = F.transform("finds", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    kind = lambda word: F.when(F.array_contains("removed", word), "removed").when(F.array_contains("term", word), "term")
    words = F.transform(matches(F.col("text"), TERM), lambda w: F.struct(
        kind(F.lower(w["value"])).alias("kind"), w["start"].alias("start"), w["end"].alias("end")))
    added = F.filter(words, lambda w: w["kind"].isNotNull() & ~F.exists(
        "finds", lambda f: (f["start"] < w["end"]) & (w["start"] < f["end"])))
    return rows.join(within(told, 50_000), "row", "left").withColumn("spans", F.when(
        F.col("removed").isNull(), base).otherwise(F.concat(base, F.sort_array(added)))).drop("row", "removed", "term")


def _masked(text: Column, spans: Column) -> Column:
    """The text with each stretch of overlapping spans replaced by the first one's kind, or by nothing if removed."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    piece = lambda a, to: F.substr(text, (a + 1).cast("int"), (to - a).cast("int"))
    step = lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(
            piece(done["at"], s["start"]),
            F.when(s["kind"] == "removed", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))))).alias("parts"))
    return F.aggregate(by_place, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), piece(done["at"], F.length(text))))


def sanitised(docs: DataFrame) -> DataFrame:
    """docs with personal data and disclosing terms masked in `text`; other rows and columns stay as they are."""
    rows = with_spans(found(packed(docs, "text")), docs)
    masked = F.when(F.size("spans") > 0, _masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return unpacked(rows.withColumn("text", masked), docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document, with the terms that disclose it."""
    docs = read_table(spark, folder, "documents")
    rows = with_spans(found(docs).select("doc_id", "finds", F.when(F.size("finds") > 0, F.col("text")).alias("text")), docs)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("finds", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *(count(k) for k in PATTERNS), F.sha2(listed(F.col("finds")), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))
