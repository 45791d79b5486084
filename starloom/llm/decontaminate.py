"""Benchmark questions in documents, also with other numbers, names or units.

Texts are brought to templates: a number, a capitalised name and a unit each
become a typed placeholder.  Windows of eight template words are joined by
hash.  A question that was merely re-parameterised then still matches, and its
slots tell a true copy from chance: along one alignment, equal slot values of
the question must stand for equal values in the document, and different ones
for different values.  Changed windows that break this rule do not count;
windows with the question's own values always do.

What is a name depends on letter case, so every text has a second set of
windows in which names are plain words.  Letter case never tells words apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.native import read_table, within
from starloom.llm.word_codes import coded_runs, coded_words
from starloom.llm.workers import in_slices, send_package
from starloom.operators.lineage import cut

WINDOW = 8
#: Words that count as units right after a number.
UNITS = frozenset(b"""mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr hours minutes seconds days weeks months
    years metres meters kilometres kilometers miles feet inches grams kilograms pounds litres liters dollars euros cents
    usd eur percent degrees mph kmh""".split())
#: ASCII punctuation, which templates leave out.
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
_SLOT_CODES = {slot: code for slot, code in zip((NUMBER, NAME, UNIT), coded_words(b"<number> <name> <unit>")[0], strict=True)}


class Template:
    """A text's words, with numbers, units and, in a second reading, capitalised names as typed slots."""

    def __init__(self, text: str | None):
        own = (text or "").encode().translate(None, MARKS)
        self.data = (text or "").casefold().encode().translate(None, MARKS)
        self.codes, self.starts, self.ends = coded_words(self.data)
        self.slots: dict[int, str] = {}
        self.names = np.zeros(len(self.codes), bool)
        if not len(self.codes):
            return
        starts = self.starts if len(own) == len(self.data) else coded_words(own)[1]
        letters = np.frombuffer(own + b" ", np.uint8)
        first, second = letters[starts], letters[starts + 1]
        self.names = (first >= 65) & (first <= 90) & (second >= 97)
        for i in np.flatnonzero((first >= 48) & (first <= 57)).tolist():
            if self.word(i).isdigit():
                self.slots[i] = NUMBER
                if i + 1 < len(self.codes) and self.word(i + 1) in UNITS:
                    self.slots[i + 1] = UNIT
        for i, slot in self.slots.items():
            self.codes[i] = _SLOT_CODES[slot]
            self.names[i] = False

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]]

    def windows(self, size: int, among: Callable[[np.ndarray], np.ndarray] | None = None
                ) -> Iterator[tuple[int, int, str, list[str | None]]]:
        """Place, hash, template and slot values (null at other words) of windows, or of those whose hash passes `among`.

        A window with names comes twice: with the names as words, and as slots.
        """
        plain = coded_runs(self.codes, size)
        readings = [(plain, np.ones(len(plain), bool), False)]
        if self.names.any():
            named = coded_runs(np.where(self.names, _SLOT_CODES[NAME], self.codes), size)
            readings.append((named, named != plain, True))
        for codes, new, with_names in readings:
            hashes = codes.view(np.int64)
            if among:
                new &= among(hashes)
            for at in np.flatnonzero(new).tolist():
                yield at, int(hashes[at]), *self._window(at, size, with_names)

    def _window(self, at: int, size: int, with_names: bool) -> tuple[str, list[str | None]]:
        words, values = [], []
        for i in range(at, at + size):
            slot = self.slots.get(i) or (NAME if with_names and self.names[i] else None)
            words.append(slot or self.word(i).decode())
            values.append(self.word(i).decode() if slot else None)
        return " ".join(words), values


WINDOWS = "at int, hash long, template string, slots array<string>"


def _batch(rows: list[tuple], key: str) -> pa.RecordBatch:
    types = pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.list_(pa.string())
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      [key, "at", "hash", "template", "slots"])


def question_windows(items: DataFrame) -> DataFrame:
    """item_id, place, hash, template and slot values of every window; a short question is one window."""
    send_package(items.sparkSession)

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                template = Template(text)
                if size := min(len(template.codes), WINDOW):
                    rows += [(item, *window) for window in template.windows(size)]
            yield _batch(rows, "item_id")

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(cut_up, f"item_id long, {WINDOWS}")


def _membership(wanted: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Tells which of many hashes are in `wanted` (sorted); a table of their low bits rules most out at once."""
    mask = (1 << max(16, (8 * len(wanted)).bit_length())) - 1
    table = np.zeros(mask + 1, bool)
    table[wanted & mask] = True

    def among(hashes: np.ndarray) -> np.ndarray:
        found = table[hashes & mask]
        at = np.flatnonzero(found)
        found[at] = wanted[np.minimum(np.searchsorted(wanted, hashes[at]), len(wanted) - 1)] == hashes[at]
        return found

    return among


def windows_among(docs: DataFrame, hashes: np.ndarray, sizes: list[int]) -> DataFrame:
    """The documents' windows, as those of questions, whose hash is in `hashes` (sorted)."""
    send_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(hashes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        among = _membership(known.value)
        for batch in in_slices(batches):
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                template = Template(text)
                for size in sizes:
                    rows += [(doc, *window) for window in template.windows(size, among)]
            yield _batch(rows, "doc_id")

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, {WINDOWS}")


def _longest_run(places: Column) -> Column:
    """Most neighbouring numbers in an array of different ones."""
    start = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(a: Column, at: Column) -> Column:
        run = F.when(at == a["last"] + 1, a["run"] + 1).otherwise(1)
        return F.struct(at.alias("last"), run.alias("run"), F.greatest(a["best"], run).alias("best"))

    return F.aggregate(F.array_sort(places), start, step, lambda a: a["best"])


def leaks(docs: DataFrame, items: DataFrame, least_share: float = 0.4, least_run: int = 13,
          block: int = 2_000_000) -> DataFrame:
    """Documents that hold at least least_share of a question's windows, or least_run of its words in a row.

    Words in a row count if none was changed, whatever share of the question they are.

    Returns doc_id, item_id, n_matched and n_windows (of the question), share,
    and verbatim (no slot was changed).  Questions without words match nothing,
    null texts hold none, and repeated rows of a doc_id or item_id count as one.
    The benchmark's distinct hashes are searched for in blocks of `block`
    (8 bytes each), one pass over the documents for each.
    """
    questions = cut(question_windows(items))
    distinct = cut(questions.select("hash", F.size("slots").alias("size")).distinct())
    n_blocks = max(1, -(-distinct.count() // block))
    hits = None
    for number in range(n_blocks):
        part = distinct.where(F.pmod(F.xxhash64("hash"), F.lit(n_blocks)) == number).toPandas()
        if len(part):
            found = windows_among(docs, np.sort(part["hash"].to_numpy()), sorted(set(part["size"].tolist())))
            hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        hits = windows_among(docs.limit(0), np.zeros(1, np.int64), [])
    questions = questions.withColumnsRenamed({"at": "item_at", "slots": "item_slots"})
    hits = cut(hits).withColumnsRenamed({"at": "doc_at", "slots": "doc_slots"})
    joined = hits.join(within(questions, 100_000), ["hash", "template"])
    pairs = F.filter(F.arrays_zip("item_slots", "doc_slots"), lambda s: s["item_slots"].isNotNull())
    is_changed = lambda s: s["item_slots"] != s["doc_slots"]
    aligned = joined.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct(F.col("item_at").alias("place"), F.filter(pairs, is_changed).alias("changed"))).alias("windows"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    clashing = F.filter("pairs", lambda p: is_changed(p) & F.exists("pairs", lambda q: (
        (p["item_slots"] == q["item_slots"]) != (p["doc_slots"] == q["doc_slots"]))))
    consistent = aligned.withColumn("clashing", clashing).withColumn(
        "windows", F.filter("windows", lambda w: ~F.arrays_overlap(w["changed"], F.col("clashing")))).where(F.size("windows") > 0)
    same = F.array_distinct(F.transform(F.filter("windows", lambda w: F.size(w["changed"]) == 0), lambda w: w["place"]))
    placed = consistent.select(
        "doc_id", "item_id", F.col("windows.place").alias("places"), _longest_run(same).alias("run"),
        F.exists("windows", lambda w: ~F.array_contains(same, w["place"])).alias("changed"))
    matched = placed.groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("n_matched"),
        (~F.max("changed")).alias("verbatim"), F.max("run").alias("run"))
    sizes = questions.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows"))
    share = F.col("n_matched") / F.col("n_windows")
    return matched.join(sizes, "item_id").where((share >= least_share) | (F.col("run") > least_run - WINDOW)).select(
        "doc_id", "item_id", "n_matched", "n_windows", share.alias("share"), "verbatim")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark question that it gives away."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
