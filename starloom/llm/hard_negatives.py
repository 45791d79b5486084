"""Hard negatives: rows of another label that score nearly as well with an anchor as its positives.

Scores are inner products of vectors rounded down to whole numbers, so they are
exact and ties are real.  Anchors are compared with all rows in blocks.  Each
block of anchors has a least spanning tree.  A row's score with a child anchor
differs from that with its parent by at most the length of the edge times the
length of the row's vector.  Only rows whose bounds reach into a window of
wanted scores are scored again.  Edges too long to exclude anything are cut,
and the roots that this leaves are scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.workers import send_package

#: Anchors in a tree, and trees that are broadcast at once (2 MB for each tree of 256 dimensions).
TREE_SIZE, TREES = 1024, 16
#: Edges longer than this share of the anchor's own length are cut.
LONGEST_EDGE = 0.5

FOUND = "anchor_id long, positive_id long, positive_score long, row_id long, score long"


@dataclass
class Tree:
    """Anchors in an order that puts parents first; parent is -1 for a root."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


@dataclass
class Wanted:
    """Scores from low to high that an anchor looks for, and the positive that sets them, if any."""

    low: float = -np.inf
    high: float = np.inf
    positive_id: int | None = None
    positive_score: int | None = None


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The least spanning tree of some anchors, grown by the nearest anchor each time."""
    n = len(ids)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    order, place = np.empty(n, np.int64), np.empty(n, np.int64)
    parents, edges = np.full(n, -1), np.full(n, np.inf)
    waiting = np.arange(n)
    for i in range(n):
        at = waiting[np.argmin(edges[waiting])]
        order[i], place[at] = at, i
        waiting = waiting[waiting != at]
        length = np.sqrt(np.maximum(squares[waiting] + squares[at] - 2 * vectors[waiting] @ vectors[at], 0))
        closer = length < edges[waiting]
        edges[waiting[closer]], parents[waiting[closer]] = length[closer], at
    parents = np.where(edges <= LONGEST_EDGE * np.sqrt(squares), place[parents], -1)
    return Tree(ids[order], labels[order], vectors[order], parents[order], edges[order])


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores, ties by smaller id, each row once."""
    if len(scores) > 8 * most:
        high = scores >= np.partition(scores, -4 * most)[-4 * most]
        if len(set(zip(scores[high].tolist(), ids[high].tolist(), strict=True))) >= most:
            scores, ids = scores[high], ids[high]
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    first = np.ones(len(ids), bool)
    first[1:] = (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])
    return scores[first][:most], ids[first][:most]


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width) if width else np.zeros((len(lists), 0))


class Search:
    """The best rows of a partition for each anchor and window of wanted scores."""

    def __init__(self, trees: list[Tree], wanted: dict[int, list[Wanted]], same_label: bool, most: int):
        self.trees, self.wanted, self.same_label, self.most = trees, wanted, same_label, most
        self.found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        for tree in self.trees:
            scores, slack = np.zeros((len(tree.ids), len(ids))), np.zeros((len(tree.ids), len(ids)))
            roots = tree.parents < 0
            scores[roots] = tree.vectors[roots] @ vectors.T
            for at, (anchor, parent) in enumerate(zip(tree.ids.tolist(), tree.parents.tolist(), strict=True)):
                windows = self.wanted.get(anchor, [])
                lows = [self._low(anchor, i, w) for i, w in enumerate(windows)]
                allowed = (labels == tree.labels[at]) & (ids != anchor) if self.same_label else labels != tree.labels[at]
                if parent >= 0:
                    scores[at], slack[at] = scores[parent], slack[parent] + tree.edges[at] * lengths
                    if windows:  # scores are whole numbers, so half a point covers all rounding
                        reach = slack[at] + 0.5
                        near = np.flatnonzero(allowed & (scores[at] + reach >= min(lows))
                                              & (scores[at] - reach <= max(w.high for w in windows)))
                        scores[at, near], slack[at, near] = vectors[near] @ tree.vectors[at], 0
                exact = allowed & (slack[at] == 0)
                for i, (low, window) in enumerate(zip(lows, windows, strict=True)):
                    hits = np.flatnonzero(exact & (scores[at] >= low) & (scores[at] <= window.high))
                    if len(hits):
                        old = self.found.get((anchor, i), (np.empty(0), np.empty(0, np.int64)))
                        self.found[anchor, i] = _best(np.concatenate([old[0], scores[at, hits]]),
                                                      np.concatenate([old[1], ids[hits]]), self.most)

    def _low(self, anchor: int, window: int, wanted: Wanted) -> float:
        """No score below the last of a full list can enter it."""
        held = self.found.get((anchor, window), ((), ()))[0]
        return max(wanted.low, held[-1]) if len(held) == self.most else wanted.low

    def rows(self) -> pa.RecordBatch:
        out = [(anchor, self.wanted[anchor][i].positive_id, self.wanted[anchor][i].positive_score, row, int(score))
               for (anchor, i), (scores, ids) in self.found.items()
               for score, row in zip(scores.tolist(), ids.tolist(), strict=True)]
        columns = zip(*out, strict=True) if out else [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          [c.split()[0] for c in FOUND.split(", ")])


def _searched(rows: DataFrame, width: int, trees: list[Tree], wanted: dict[int, list[Wanted]], same_label: bool,
              most: int, rank_by: list[str]) -> DataFrame:
    """The `most` best rows for each window, of all rows, ranked from 1."""
    held = rows.sparkSession.sparkContext.broadcast((trees, wanted))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*held.value, same_label, most)
        for batch in batches:
            ids, labels, vectors = batch.columns
            search.add(ids.to_numpy(), labels.to_numpy(), _matrix(vectors, width))
        yield search.rows()

    order = Window.partitionBy(*rank_by).orderBy(F.desc("score"), "row_id")
    return (rows.select("id", "label", "vector").mapInArrow(find, FOUND).distinct()
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def usable(rows: DataFrame, scale: int) -> DataFrame:
    """id, label and vector in whole numbers, of rows that have all of them and only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def mined(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, greatest: int = 90,
          scale: int = 256) -> DataFrame:
    """The best negatives of every anchor and positive.

    rows has vec_id, label and embedding; other columns don't matter.  anchor
    says which rows are anchors.  An anchor's positives are the rows of its
    label with the highest scores, itself left out; its negatives are rows of
    another label whose score is between `least` and `greatest` percent of the
    positive's.  Ties go to the smaller vec_id.  Components are multiplied by
    `scale` and rounded down; scores must stay below 2**53.

    Rows without a vec_id, a label or a vector, or with a component that is
    null or not finite, take no part.  A shorter vector ends in zeros.  A
    repeated row counts once; of different anchors with one vec_id the smallest
    counts.  An empty table has no negatives.
    """
    spark = rows.sparkSession
    send_package(spark)
    width = usable(rows, scale).agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    made = usable(rows, scale).withColumn("vector", padded)
    anchors = (usable(rows.where(anchor), scale).withColumn("vector", padded)
               .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    parts, blocks = [], max(1, -(-anchors.count() // (TREE_SIZE * TREES)))
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        ids, labels = (chosen[c].to_numpy() for c in ("id", "label"))
        vectors = _matrix(chosen["vector"].combine_chunks(), width)
        trees = [spanning_tree(ids[at:at + TREE_SIZE], labels[at:at + TREE_SIZE], vectors[at:at + TREE_SIZE])
                 for at in range(0, len(ids), TREE_SIZE)]
        near = _searched(made, width, trees, {a: [Wanted()] for a in ids.tolist()}, True, positives, ["anchor_id"])
        wanted: dict[int, list[Wanted]] = {}
        for a, row, score in near.select("anchor_id", "row_id", "score").collect():
            low, high = -(-least * score // 100), greatest * score // 100
            if low <= high:
                wanted.setdefault(a, []).append(Wanted(low, high, row, score))
        parts.append(_searched(made, width, trees, wanted, False, negatives, ["anchor_id", "positive_id", "positive_score"]))
    return reduce(DataFrame.unionByName, parts).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
