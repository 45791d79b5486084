"""Makes this package importable in the executors' Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import starloom

_SENT: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Sends the package's source to every executor, once for each application.

    Functions that run in Python workers then find their module there, whether
    or not the package is installed on the workers' machines.
    """
    context = spark.sparkContext
    if context.applicationId in _SENT:
        return
    _SENT.add(context.applicationId)
    root = Path(starloom.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="starloom-"), "starloom_package.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, source.relative_to(root.parent))
    context.addPyFile(archive)


def in_slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of batches with a column `text` in slices of about most_bytes of it, so that workers need little memory."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(ends // most_bytes)) + 1).tolist(), len(batch)]):
            yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()


class Memo:
    """What was made of the words used most recently, at most about `most` of them, none longer than `longest`.

    Words move from an older half to a newer one whenever they recur, so that
    common words are never made again however many rare ones pass.
    """

    def __init__(self, most: int, longest: int):
        self.most, self.longest = most, longest
        self.newer: dict = {}
        self.older: dict = {}
        self.too_long: list = []

    def of(self, words: set, make: Callable[[list], dict]) -> dict:
        """A dict that holds all of words until the next call; make is called once for those not remembered."""
        for word in self.too_long:
            self.newer.pop(word, None)
        if len(self.newer) > self.most // 2:
            self.newer, self.older = {}, self.newer
        missing = words.difference(self.newer)
        new = missing.difference(self.older)
        self.newer.update({w: self.older[w] for w in missing - new})
        self.newer.update(make(list(new)))
        self.too_long = [w for w in new if len(w) > self.longest]
        return self.newer
