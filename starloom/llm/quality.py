"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits prose in one language rejects tables, code or verse
from another source.  Here every measure of a document is judged against the
quantiles of documents like it.  One pass builds a mergeable quantile sketch
for each measure and (language, source); sources with few documents use the
sketch merged over their language, and small languages the one merged over
everything.  A second step joins the resulting fences to the measured
documents and filters.

All of it is DataFrame expressions.  Sketches are combined before the shuffle,
so a source that holds a third of all rows costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.native import let, read_table, split_at_blanks, total, within
from starloom.operators.lineage import cut

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


@dataclass(frozen=True)
class Rules:
    """Parameters of the verdict.

    A document is rejected if it has fewer than min_words words, if repeated
    passages make up more than max_repeat_percent of it, or if a measure lies
    above its group's fence: upper quartile + reach * spread, where spread is
    the distance between the quartiles and at least the measure's own floor.
    Groups below min_group documents use the fences of their language, and
    languages below it those of all documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    reach: float = 3.0
    min_group: int = 200
    sketch_size: int = 200


#: Measures with an upper fence, and the least spread that each is given.
LEAST_SPREAD = {"symbols": 0.05, "shouts": 0.05, "dup_lines": 0.04}


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur twice or more in the text.

    Windows are compared by 64-bit hashes, built from pairs, then fours, then
    eights.  Most texts repeat no four words and are done after that step.
    """

    def joined(hashes: Column, apart: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, apart + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    def distinct(hashes: Column) -> Column:
        return F.size(F.array_distinct(hashes)) == F.size(hashes)

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = let(placed, lambda s: F.filter(
            s, lambda e, i: F.coalesce(F.get(s, i - 1)["h"] == e["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda e: e["at"]))
        return let(starts, lambda p: total(F.transform(
            p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))))

    none = F.lit(0).cast("long")

    def count(w: Column) -> Column:
        eights = lambda fours: F.slice(joined(fours, 4), 1, F.size(w) - (WINDOW - 1))
        return let(joined(joined(w, 1), 2), lambda fours: F.when(distinct(fours), none).otherwise(
            let(eights(fours), lambda h: F.when(distinct(h), none).otherwise(covered(h)))))

    return let(words, lambda w: F.when(F.size(w) <= WINDOW, none).otherwise(count(w)))


def measured(docs: DataFrame) -> DataFrame:
    """docs with the struct column `counts`, taken over whole texts; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = let(split_at_blanks(text), lambda parts: let(F.filter(parts, lambda p: p != ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.size(parts).cast("long").alias("n_parts"),
        repeated_words(w).cast("long").alias("n_repeat_words"))))
    return docs.withColumn("_words", words).withColumn("counts", F.struct(
        F.col("_words.n_words").alias("n_words"),
        (F.length(text) - F.col("_words.n_parts") + 1).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.col("_words.n_repeat_words").alias("n_repeat_words"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"),
    )).drop("_words")


def shares(counts: Column) -> dict[str, Column]:
    """The judged measures, each a number per word; 0 for a text without words."""
    per_word = lambda n: F.coalesce(n / F.nullif(counts["n_words"], F.lit(0)), F.lit(0.0)).cast("double")
    return {"symbols": per_word(counts["n_symbols"]), "shouts": per_word(counts["n_shouts"]),
            "dup_lines": per_word(counts["n_dup_lines"])}


def fences(rows: DataFrame, rules: Rules) -> DataFrame:
    """For each (lang, source) of measured rows, the highest share allowed for each measure."""
    size = F.lit(rules.sketch_size)
    sketches = cut(rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.kll_sketch_agg_double(v, size).alias(k) for k, v in shares(F.col("counts")).items())))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(k, size).alias(k) for k in LEAST_SPREAD)]

    def levels(df: DataFrame) -> Column:
        quantile = lambda k, q: F.kll_sketch_get_quantile_double(F.col(k), F.lit(q))
        return F.struct(*((quantile(k, 0.75) + rules.reach * F.greatest(
            quantile(k, 0.75) - quantile(k, 0.25), F.lit(least))).alias(k) for k, least in LEAST_SPREAD.items()))

    top = sketches.agg(*merged).where("n > 0").select(levels(sketches).alias("fence")).collect()
    overall = F.struct(*(F.lit(top[0].fence[k] if top else None).cast("double").alias(k) for k in LEAST_SPREAD))
    by_lang = sketches.groupBy("lang").agg(*merged).select(
        F.col("lang").alias("_lang"), F.when(F.col("n") >= rules.min_group, levels(sketches)).alias("_wider"))
    own = sketches.select("lang", "source", F.when(F.col("n") >= rules.min_group, levels(sketches)).alias("_own"))
    return own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.coalesce("_own", "_wider", overall).alias("fence"))


def judged(rows: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Measured rows with `base_failed`, `fence` and the verdict `kept`.

    Every row comes back once, with all its columns.  Texts without words
    fail.  Null languages and sources form groups of their own.  The rows are
    checkpointed first, so that texts are measured once for both steps.
    """
    rows = cut(rows)
    counts = F.col("counts")
    failed = (counts["n_words"] < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"])
    outside = reduce(or_, (v > F.col("fence")[k] for k, v in shares(counts).items()))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (rows.join(within(fences(rows, rules), 50_000), same_group, "left").drop("_lang", "_source")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~outside))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of the folder's `documents` table."""
    docs = read_table(spark, folder, "documents")
    return judged(measured(docs).select("doc_id", "lang", "source", "counts")).select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
        "counts.n_repeat_words", "base_failed", "kept", "lang", "source", "fence")
