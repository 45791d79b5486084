"""Token ids on disk as compressed byte planes.

Ids of one tokenizer are small numbers whose high bytes hardly vary.  A block
of ids is transposed so that all lowest bytes stand together, then all second
bytes, and so on, and each plane is compressed with zstandard.  High planes
shrink to almost nothing.

The store is a Parquet folder with one row for each chunk of whole documents:
its shard, the documents' ids and lengths, its place in the shard, and the
planes.  The small columns are the chunk index; reading them touches no ids.
Spark's own writer commits the files, so lost executors leave no halves behind.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.bpe import in_groups
from starloom.llm.native import read_table
from starloom.llm.workers import Memo, send_package
from starloom.operators.lineage import scratch_path

WORD_FILE = "word_bpe_49k.json"
#: Ids in a block, and ids after which a chunk is closed.
BLOCK, CHUNK = 1 << 16, 1 << 18
#: Words remembered by a worker, and the longest word worth remembering: at most some 240 MB.
MOST_REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 64

#: Letters that no normal form joins with each other, and marks that may follow them.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "\xaa\xb5\xba")
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{re.escape(MARKS)}]*)").fullmatch

CHUNKS = "shard int, chunk int, first long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


def pack(ids: np.ndarray) -> list[bytes]:
    """Four compressed planes, lowest byte first, for each block of ids."""
    compress = zstandard.ZstdCompressor(level=3).compress
    blocks = (ids[at:at + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4).T for at in range(0, len(ids), BLOCK))
    return [compress(plane.tobytes()) for block in blocks for plane in block]


def unpack(planes: list[bytes]) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    blocks = [np.array([np.frombuffer(expand(p), np.uint8) for p in planes[at:at + 4]]).T for at in range(0, len(planes), 4)]
    return np.concatenate([np.ascontiguousarray(b).view("<u4").ravel() for b in blocks] or [np.empty(0, "<u4")])


class WordTokenizer:
    """A tokenizer whose pre-tokenizer splits at white space, so that words can be encoded once each.

    Most words are letters, perhaps with marks after them.  If the tokenizer
    keeps letters together and apart from marks, its model encodes such words
    directly, without the regular expressions that come before it.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.words = Tokenizer.from_str(definition), Memo(MOST_REMEMBERED, LONGEST_REMEMBERED)
        self.model = self.tokenizer.model
        #: What the model gets for each letter, or nothing if it gets letters in another way.
        self.letters = {ord(c): "".join(self._pieces(c)) for c in LETTERS}
        if any(self._pieces(LETTERS + mark) != [LETTERS.translate(self.letters), *self._pieces(mark)] for mark in MARKS):
            self.letters = {}

    def _pieces(self, text: str) -> list[str]:
        """The parts of a text that the model encodes one by one."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _encode_whole(self, words: list[str]) -> list[bytes]:
        return [array("I", c.ids).tobytes() for c in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        found, others, ends = {}, {}, {"": b""}
        tokenize, letters = self.model.tokenize, self.letters
        for word in words:
            text = word.decode()
            parts = PLAIN_WORD(text) if letters else None
            if not parts:
                others[word] = text
                continue
            start, end = parts.groups()
            if end not in ends:
                ends[end] = self._encode_whole([end])[0]
            found[word] = array("I", [t.id for t in tokenize(start.translate(letters))]).tobytes() + ends[end]
        found.update(zip(others, self._encode_whole(list(others.values())), strict=True))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, without special tokens."""
        cut = [text.encode().split() for text in texts]
        known = self.words.of(set().union(*cut), self._encode_words)
        return [b"".join(map(known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """This worker's tokenizer, kept from task to task."""
    return WordTokenizer(definition)


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Writes every document's ids and end_id, in ascending doc_id order over all shards.

    A null text has end_id alone.  An empty table makes an empty store.
    """
    send_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())
    end = np.array([end_id], "<u4").tobytes()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        shard, chunk, first, held = TaskContext.get().partitionId(), 0, 0, []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            row = {"shard": shard, "chunk": chunk, "first": first, "n_ids": len(ids), "doc_ids": [d for d, _ in held],
                   "lengths": [len(x) // 4 for _, x in held], "planes": pack(ids)}
            return pa.RecordBatch.from_pylist([row], schema)

        longs = pa.list_(pa.int64())
        schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", longs), ("lengths", longs), ("planes", pa.list_(pa.binary()))])
        size = 0
        for batch in batches:
            bodies = (x for group in in_groups(t or "" for t in batch["text"].to_pylist()) for x in tokenizer.encode(group))
            for doc, body in zip(batch["doc_id"].to_pylist(), bodies, strict=True):
                held.append((doc, body + end))
                size += len(held[-1][1]) // 4
                if size >= CHUNK:
                    yield close()
                    chunk, first, held, size = chunk + 1, first + size, [], 0
        if held:
            yield close()

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(store, CHUNKS).write.parquet(path)


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and CRC-32 of its ids, read back from a store."""
    chunks = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = unpack(row["planes"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["offset"] + row["first"] + ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each shard, and there are no more shards than shuffle partitions.
    return chunks.join(F.broadcast(shards), "shard").select("first", "offset", "doc_ids", "lengths", "planes").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the ids of all documents, each ended by id 1, and reads them back."""
    path = scratch_path(spark, "tokens")
    write(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), end_id=1)
    return checksums(spark, path)
