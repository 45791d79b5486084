"""Phrases whose words stand together far more often than chance, for each language.

Documents are dealt to shards.  A phrase that stands `support` times in the
corpus stands at least support / shards times in one of them, so each shard is
mined completely at that lower support, and the phrases found in any shard are
then counted exactly over all of them.  A shard spreads over all tasks, whatever
its size.

Inside a shard, longer phrases are looked for only where all shorter ones in
them are frequent.  What is frequent is told to the tasks as a bit table of fixed
size, in which two phrases can share a bit: that lets through a few phrases too
many, and never loses one.  Only the last count holds phrases as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.native import read_table
from starloom.llm.word_codes import coded_runs, coded_words, mixed
from starloom.llm.workers import send_package
from starloom.operators.lineage import cut

#: Lower-cases A-Z, and turns every character that ends a piece of text into a line feed.
PLAIN = bytes(10 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bits in the table of frequent phrases (16 MB), and characters of text coded together.
BITS, STRETCH = 1 << 27, 4_000_000
#: Runs that a task counts before it hands them on.
MOST_HELD = 1 << 22
LONGEST = 4
#: Shards are mined by keys of 44 bits of a run's code, which take less room in shuffles, and 4 that tell the shard.
DROPPED_BITS, SHARD_BITS = np.uint64(20), np.uint64(4)


class Runs:
    """The runs of words inside the pieces of some texts, as codes that hold the language too."""

    def __init__(self, texts: list[str], langs: np.ndarray, shards: np.ndarray):
        encoded = [t.encode() for t in texts]
        self.data = b"\n".join(encoded).translate(PLAIN)
        self.words, self.starts, self.ends = coded_words(self.data)
        text_ends = np.cumsum([len(t) + 1 for t in encoded])
        self.text = np.searchsorted(text_ends, self.starts, side="right")
        self.piece = np.searchsorted(np.flatnonzero(np.frombuffer(self.data, np.uint8) == 10), self.starts)
        self.lang, self.shard = mixed(langs.view(np.uint64))[self.text], shards.astype(np.uint64)[self.text]

    def codes(self, n: int) -> np.ndarray:
        runs = coded_runs(self.words, n)
        return mixed(runs ^ self.lang[:len(runs)])

    def keys(self, n: int) -> np.ndarray:
        codes = self.codes(n)
        return codes >> DROPPED_BITS << SHARD_BITS | self.shard[:len(codes)]

    def whole(self, n: int) -> np.ndarray:
        """Whether each run of n words stays inside one piece."""
        return self.piece[:max(0, len(self.piece) - n + 1)] == self.piece[n - 1:]


def _held(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    places = keys & np.uint64(BITS - 1)
    return table[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63)) & np.uint64(1) == 1


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Runs, pa.Array]]:
    """The runs of neighbouring texts, and the texts' languages."""
    for batch in batches:
        langs, shards = batch["lang_code"].to_numpy(), batch["shard"].to_numpy()
        at, size, texts = 0, 0, []
        for i, text in enumerate(batch["text"], 1):
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= STRETCH or i == len(langs):
                yield Runs(texts, langs[at:i], shards[at:i]), batch["lang"][at:i]
                at, size, texts = i, 0, []


def _bit_table(keys: DataFrame) -> np.ndarray:
    """The bits of all keys; at most 16 MB, however many keys there are."""
    places = keys.select(F.col("key").bitwiseAND(BITS - 1).alias("place"))
    longs = places.groupBy(F.expr("place div 64").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.uint64)
    table[longs["at"].to_numpy()] = longs["bits"].to_numpy().view(np.uint64)
    return table


def _frequent_in_shards(docs: DataFrame, lengths: range, shorter: np.ndarray | None, support: int) -> DataFrame:
    """key and n of runs that one shard holds `support` times; shorter says which runs are, of one word less than the shortest."""
    table = None if shorter is None else docs.sparkSession.sparkContext.broadcast(shorter)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = [], lengths[0] - 1
        for runs, _ in _stretches(batches):
            frequent = _held(table.value, runs.keys(part)) if part else None
            for n in lengths:
                wanted = runs.whole(n)
                for i in range(n - part + 1 if part else 0):
                    wanted = wanted & frequent[i:i + len(wanted)]
                held.append(runs.keys(n)[wanted])
            if sum(map(len, held)) >= MOST_HELD:
                yield counted(held)
                held = []
        yield counted(held)

    counts = docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return cut(counts.where(F.col("n") >= support))


def _candidates(found: DataFrame, support: int, local: int, shards: int) -> DataFrame:
    """Keys without shard that can reach the support, as a shard that didn't find a phrase holds it local - 1 times at most."""
    most = F.sum("n") + (local - 1) * (F.lit(shards) - F.count(F.lit(1)))
    return found.groupBy(F.shiftrightunsigned("key", int(SHARD_BITS)).alias("key")).agg(most.alias("most")).where(
        F.col("most") >= support)


def frequent(docs: DataFrame, support: int = 30, shards: int = 2) -> DataFrame:
    """lang, phrase, size (in words) and n of every phrase of up to four words that stands `support` times or more.

    The row with the phrase '' holds the number of all words of a language.
    docs has text and lang; other columns don't matter.  A null text has no
    words, and a null lang is 'und'.  Repeated rows count each time.  There can
    be up to 16 shards; the fewer, the fewer phrases pass that are rare elsewhere.
    """
    send_package(docs.sparkSession)
    named = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    coded = named.select("text", "lang", F.xxhash64("lang").alias("lang_code"),
                         F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int").alias("shard"))
    local = -(-support // shards)
    words = _frequent_in_shards(coded, range(1, 2), None, local)
    pairs = _frequent_in_shards(coded, range(2, 3), _bit_table(words), local)
    longer = _frequent_in_shards(coded, range(3, LONGEST + 1), _bit_table(pairs), local)
    found = words.unionByName(pairs).unionByName(longer)
    candidates = docs.sparkSession.sparkContext.broadcast(_bit_table(_candidates(found, support, local, shards)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, langs in _stretches(batches):
            for n in range(LONGEST + 1):
                # Length 0 stands for all words of a language.
                codes = runs.codes(n) if n else runs.lang
                at = np.flatnonzero(runs.whole(n) & _held(candidates.value, codes >> DROPPED_BITS)) if n else np.arange(len(codes))
                _, first, times = np.unique(codes[at], return_index=True, return_counts=True)
                first = at[first]
                spans = zip(runs.starts[first].tolist(), runs.ends[first + n - 1].tolist(), strict=True)
                phrases = [b" ".join(runs.data[a:b].split()).decode() for a, b in spans] if n else [""] * len(first)
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(runs.text[first])), pa.array(phrases, pa.string()),
                                                  pa.array(times, pa.int64())], ["lang", "phrase", "n"])

    counts = coded.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return cut(counts.withColumn("size", size).where((F.col("n") >= support) | (F.col("size") == 0)))


def collocations(counts: DataFrame, most: int = 2000, covered: int = 80) -> DataFrame:
    """The `most` best phrases of each language, ranked by how strongly they hold together.

    counts is what frequent() returns.  A phrase is cut in two where its parts
    are tied together least: score is 2,000,000 * a / (l + r), rounded down,
    for a phrase that stands a times and parts that stand l and r times.  A
    phrase is left out if a longer one that holds it stands at least `covered`
    percent as often.  Ties go to the more frequent phrase, then in byte order.
    """
    phrases = counts.where("size > 0")
    words = F.split("phrase", " ")
    text = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    longer = (phrases.where("size > 2").withColumn("length", F.explode(F.expr("sequence(2, size - 1)")))
              .withColumn("start", F.explode(F.expr("sequence(1, size - length + 1)")))
              .groupBy("lang", text(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer")))
    kept = (phrases.where("size > 1").join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("n") * F.lit(covered).cast("decimal(3,0)"))))
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", text(F.lit(1), F.col("k")).alias("first"),
        text(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr("(2000000 * cast(a AS decimal(20,0))) div (cast(l AS decimal(20,0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    totals = counts.where("size = 0").select("lang", F.col("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language in the folder's documents."""
    return collocations(frequent(read_table(spark, folder, "documents")))
