"""Groups of documents whose word runs mostly agree.

Each document becomes a set of word runs (shingles), and each set a MinHash
signature.  Documents that agree on a whole band of the signature are
candidates.  A candidate pair's signatures are then compared a batch at a time
and the pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below `miss`.  Survivors are verified on
their full sets, so every link is exact.

Groups of copies are never expanded into all their pairs.  Equal sets are one
class.  In a band's bucket, all classes are first compared with the smallest;
after that only classes of a bucket that are still in different components are
compared with each other.  This finds every link that can join two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.native import read_table, within
from starloom.llm.word_codes import LOWER, coded_runs, coded_words, mixed
from starloom.llm.workers import in_slices, send_package
from starloom.operators.lineage import cut

#: 48 bands of 6 values: a pair at similarity 0.8 shares no band with a chance below one in a million.
BANDS, BAND_SIZE, BATCH = 48, 6, 32
HASHES = BANDS * BAND_SIZE
#: A sketch holds one bit of each signature value, in this many 64-bit numbers.
SKETCH_LONGS = -(-HASHES // 64)
#: Lists of ids up to this length are broadcast (8 bytes each).
MOST_BROADCAST = 500_000

_RANDOM = np.random.default_rng(10).integers(0, 2**32, (2, HASHES, 1), dtype=np.uint32)
_FACTOR, _SHIFT = _RANDOM[0] | 1, _RANDOM[1]


def shingles(text: str | None, size: int) -> np.ndarray:
    """Distinct codes of runs of `size` words; a shorter text is one run, one without words has none."""
    codes = coded_words((text or "").encode().translate(LOWER))[0]
    return np.unique(coded_runs(codes, min(size, len(codes)))) if len(codes) else codes


def signature(runs: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(runs), 2048):
        part = (runs[at:at + 2048] >> np.uint64(32)).astype(np.uint32)
        np.minimum(least, (part * _FACTOR + _SHIFT).min(axis=1), out=least)
    return least


def least_matches(similarity: float, miss: float) -> list[int]:
    """After each batch, the fewest matching values with which a pair stays.

    With a uniform prior, similarity given m matches of n follows Beta(m + 1,
    n - m + 1); it exceeds s with the chance that a Binomial(n + 1, s) is m at most.
    """
    stays = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity)**(n + 1 - m)
        stays.append(m)
    return stays


def most_different(similarity: float, miss: float) -> int:
    """The most sketch bits in which a pair may differ and still be looked at.

    Half of the differing signature values show in the sketch, so a pair at the
    threshold differs in Binomial(HASHES, (1 - similarity) / 2) bits.  It is
    more than the returned number with a chance below `miss`.
    """
    p, most = (1 - similarity) / 2, HASHES
    chance = p**HASHES
    while most and chance < miss:
        most -= 1
        chance += comb(HASHES, most) * p**most * (1 - p)**(HASHES - most)
    return most


def _different(left: str, right: str) -> Column:
    """Number of bits in which two sketch columns differ."""
    return sum(F.bit_count(F.col(left)[i].bitwiseXOR(F.col(right)[i])) for i in range(SKETCH_LONGS))


def _described(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, number of shingles, a 128-bit mark of the whole set, band values, signature and its sketch."""

    def lists(numbers: np.ndarray, length: int) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(numbers) + 1, length, dtype=np.int32)), pa.array(numbers))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = batch.column("text").to_pylist()
            n, marks, signatures = np.zeros(len(texts), np.int64), np.zeros((len(texts), 2), np.uint64), []
            for i, text in enumerate(texts):
                runs = shingles(text, size)
                n[i] = len(runs)
                marks[i] = mixed(runs).sum(dtype=np.uint64), mixed(runs * np.uint64(0xA24BAED4963EE407)).sum(dtype=np.uint64)
                signatures.append(signature(runs))
            values = np.array(signatures, np.uint32).reshape(len(texts), BANDS, BAND_SIZE).astype(np.uint64)
            bits = np.zeros((len(texts), 64 * SKETCH_LONGS), np.uint8)
            bits[:, :HASHES] = values.reshape(len(texts), HASHES) >> np.uint64(15) & np.uint64(1)
            sketches = np.packbits(bits.ravel()).view(np.int64)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
            for i in range(BAND_SIZE):
                bands = mixed(bands + values[:, :, i])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), *(pa.array(m.view(np.int64)) for m in np.ascontiguousarray(marks.T)),
                 lists(bands.view(np.int64).ravel(), BANDS), pa.array([s.tobytes() for s in signatures], pa.binary()),
                 lists(sketches, SKETCH_LONGS)],
                ["doc_id", "n", "mark1", "mark2", "bands", "signature", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n long, mark1 long, mark2 long, bands array<long>, signature binary, sketch array<long>")


def _plausible(pairs: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs (a, b) whose signatures, compared batch by batch, keep the threshold possible."""
    stays = least_matches(similarity, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, len(whole), 1000)):
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES)
                           for c in ("signature_a", "signature_b"))
            alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for i, fewest in enumerate(stays):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= fewest]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return pairs.mapInArrow(compare, "a long, b long")


def _with_both(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Pairs with `column` of both documents."""
    for side in "ab":
        pairs = pairs.join(rows.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _ids(pairs: DataFrame) -> DataFrame:
    return within(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), MOST_BROADCAST)


def _links(pairs: DataFrame, described: DataFrame, docs: DataFrame, size: int, percent: int, miss: float) -> DataFrame:
    """The candidate pairs that truly reach the threshold."""
    pairs = cut(pairs)
    signatures = described.select("doc_id", "signature").join(_ids(pairs), "doc_id", "left_semi")
    pairs = cut(_plausible(_with_both(pairs, signatures, "signature"), percent / 100, miss))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingles(text, size).view(np.int64) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "runs"])

    wanted = docs.select(F.col("doc_id").cast("long"), "text").join(_ids(pairs), "doc_id", "left_semi")
    sets = cut(wanted.mapInArrow(full_sets, "doc_id long, runs array<long>").dropDuplicates(["doc_id"]))
    common = F.size(F.array_intersect("runs_a", "runs_b"))
    union = F.size("runs_a") + F.size("runs_b") - common
    return cut(_with_both(pairs, sets, "runs").where(100 * common >= percent * union).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """doc_id and component_id (the smallest id that links lead to) of every linked document.

    Neighbours are hung onto the smallest id around them, in turn for larger
    and for smaller ones, until every component is a star.
    """
    edges = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("doc_id"), F.col("b").alias("component_id")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = cut(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())


def grouped(docs: DataFrame, size: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Two documents are linked if 100 * common shingles >= percent * all their
    shingles.  component_id is the smallest doc_id that links lead to, and kept
    marks the document that has it.  Texts without words are linked with
    nothing.  Rows that repeat a doc_id share its fate, and a null doc_id is
    linked with nothing and kept.
    """
    send_package(docs.sparkSession)
    described = cut(_described(docs, size))
    real = described.where("n > 0 AND doc_id IS NOT NULL")
    mark = ["n", "mark1", "mark2"]
    repeated = real.groupBy(*mark).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    light = described.select("doc_id", *mark).join(within(repeated.drop("last"), MOST_BROADCAST), mark, "left")
    light = cut(light.select("doc_id", "n", F.when(F.col("n") > 0, F.coalesce("first", "doc_id")).alias("first")))

    others = light.where("first < doc_id").select("doc_id")
    classes = real.select("doc_id", "n", "bands").join(within(others, MOST_BROADCAST), "doc_id", "left_anti")
    banded = classes.select("doc_id", "n", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min(F.struct("doc_id", "n")).alias("hub"), F.count(F.lit(1)).alias("members"))
    members = cut(banded.join(buckets.where("members > 1"), "bucket"))
    near_size = lambda m, n: 100 * F.least(m, n) >= percent * F.greatest(m, n)

    to_hub = members.where((F.col("doc_id") > F.col("hub.doc_id")) & near_size(F.col("n"), F.col("hub.n")))
    # Most pairs that share a band by chance differ in so many bits that their signatures need not be fetched.
    most, sketches = most_different(percent / 100, miss), real.select("doc_id", "sketch")
    pairs = cut(to_hub.select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = _links(_with_both(pairs, sketches, "sketch").where(_different("sketch_a", "sketch_b") <= most).select("a", "b"),
                   described, docs, size, percent, miss)
    # Buckets of two are done; in larger ones, what the hub did not join is compared across components.
    joined = members.where("members > 2").join(components(links), "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")).select("bucket", "doc_id", "n", "component_id")
    joined = cut(joined)
    columns = "doc_id", "n", "component_id", "sketch"
    split = joined.groupBy("bucket").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y")).where("x < y")
    apart = joined.join(split.select("bucket"), "bucket", "left_semi")
    apart = cut(apart.join(sketches, "doc_id"))
    left, right = (apart.select("bucket", *(F.col(c).alias(f"{c}_{s}") for c in columns)) for s in "ab")
    across = left.join(right, "bucket").where(
        (F.col("component_id_a") < F.col("component_id_b")) & near_size(F.col("n_a"), F.col("n_b"))
        & (_different("sketch_a", "sketch_b") <= most))
    more = _links(across.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct(),
                  described, docs, size, percent, miss)
    found = components(links.unionByName(more)).withColumnRenamed("doc_id", "first")
    component = F.coalesce("component_id", "first", "doc_id")
    return light.join(within(found, MOST_BROADCAST), "first", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by runs of two words."""
    return grouped(read_table(spark, folder, "documents"), size=2)
