"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the tokenizer's split pattern, and each piece is
encoded alone.  Inside a piece the lowest-ranked pair of neighbouring tokens
merges first, the leftmost on a tie.  A segment tree over the piece's byte
positions holds that minimum at its root; a merge changes the pairs at three
positions, each updated in logarithmic time, so that a piece of a million
bytes is no trouble.

Words recur, so each Python worker remembers the ids of space-separated parts
it has seen, up to a fixed number.  Memory is bounded by that and by one batch.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from starloom.llm.native import read_table
from starloom.llm.workers import Memo, send_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Parts remembered by a worker, and the longest part worth remembering: at most some 70 MB.
MOST_REMEMBERED, LONGEST_REMEMBERED = 300_000, 64

#: No piece of the split pattern goes across a space that something other than white space follows.
BEFORE_WORD = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
NO_PAIR = 1 << 62
#: Byte positions merged together, few enough for their trees to stay in a processor's cache.
ROW_LEAVES = 1 << 15


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, which is also the id, from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The ranks of a vocabulary, by token bytes and by pairs of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {ranks[token[:at]] << 32 | ranks[token[at:]]: rank for token, rank in ranks.items()
                 for at in range(1, len(token)) if token[:at] in ranks and token[at:] in ranks}
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.of_bytes = self.entry(np.repeat(self.bytes, 256), np.tile(self.bytes, 256), np.int64(0))

    def entry(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and position, in one number, of each pair of ids; NO_PAIR where they don't merge."""
        key = left << 32 | right
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        merges = (self.keys[found] == key) & (left >= 0) & (right >= 0)
        return np.where(merges, self.merged[found] << 32 | at, NO_PAIR)

    def first_entries(self, data: np.ndarray) -> np.ndarray:
        """The same for each byte and the next one, with position 0; the last byte has no pair."""
        return np.append(self.of_bytes[data[:-1].astype(np.int64) << 8 | data[1:]], NO_PAIR)


def merge_pieces(pieces: set[str], merges: Merges) -> dict[str, bytes]:
    """Each piece's ids, packed as little-endian unsigned 32-bit integers.

    Pieces of like length are merged together: their trees are the rows of one
    array, and each pass takes the root's pair in every row that has one left.
    """
    done, by_leaves = {"": b""}, {}
    for piece in pieces:
        data = piece.encode()
        if data in merges.ranks:
            done[piece] = merges.ranks[data].to_bytes(4, "little")
        elif data:
            by_leaves.setdefault(1 << (len(data) - 1).bit_length(), {})[piece] = data
    for leaves, group in by_leaves.items():
        data, rows = list(group.values()), max(1, ROW_LEAVES // leaves)
        ids = chain.from_iterable(_merge_rows(data[at:at + rows], leaves, merges) for at in range(0, len(data), rows))
        done.update(zip(group, ids, strict=True))
    return done


def _merge_rows(pieces: list[bytes], leaves: int, merges: Merges) -> list[bytes]:
    n, width = len(pieces), leaves + 2
    places = np.arange(leaves)
    lengths = np.array([len(p) for p in pieces])
    # Column 0 and the columns after a piece's end hold no token (-1), so pairs there never merge.
    tokens = np.full((n, width), -1, np.int64)
    data, used = np.frombuffer(b"".join(pieces), np.uint8), places < lengths[:, None]
    tokens[:, 1:-1][used] = merges.bytes[data]
    following = np.tile(np.minimum(np.arange(width) + 1, width - 1), (n, 1))
    previous = np.tile(np.maximum(np.arange(width) - 1, 0), (n, 1))
    least = np.full((n, 2 * leaves), NO_PAIR, np.int64)
    least[:, leaves:][used] = merges.first_entries(data)
    least[np.arange(n), leaves + lengths - 1] = NO_PAIR
    least[:, leaves:] |= np.where(least[:, leaves:] == NO_PAIR, 0, places)
    level = leaves
    while level > 1:
        level //= 2
        least[:, level:2 * level] = np.minimum(least[:, 2 * level:4 * level:2], least[:, 2 * level + 1:4 * level:2])

    rows = np.arange(n)
    while True:
        root = least[rows, 1]
        rows, root = rows[root != NO_PAIR], root[root != NO_PAIR]
        if not len(rows):
            break
        left = (root & 0xFFFFFFFF) + 1
        gone = following[rows, left]
        after, before = following[rows, gone], previous[rows, left]
        tokens[rows, left], tokens[rows, gone] = root >> 32, -1
        following[rows, left], previous[rows, after] = after, left
        # The pairs that start at the merged token, at the one that went, and at the one before.
        at = np.stack([left, gone, np.where(before > 0, before, gone)]) - 1
        value = np.stack([merges.entry(root >> 32, tokens[rows, after], left - 1), np.full(len(rows), NO_PAIR),
                          merges.entry(tokens[rows, before], root >> 32, before - 1)])
        at += leaves
        least[rows, at] = value
        while at[0, 0] > 1:
            at >>= 1
            least[rows, at] = np.minimum(least[rows, 2 * at], least[rows, 2 * at + 1])

    left_over = tokens >= 0
    ids = tokens[left_over].astype("<u4").tobytes()
    ends = (4 * np.cumsum(left_over.sum(axis=1))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts, and remembers the packed ids of parts that follow a space."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.merges, self.pieces = Merges(ranks), regex.compile(pattern)
        self.parts = Memo(MOST_REMEMBERED, LONGEST_REMEMBERED)

    def _encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        # Most parts are one piece, which then needs no list of its own.
        cut = [pieces[0] if len(pieces) == 1 else pieces for pieces in map(self.pieces.findall, parts)]
        ids = merge_pieces({piece for pieces in cut for piece in ([pieces] if isinstance(pieces, str) else pieces)}, self.merges)
        return {part: ids[pieces] if isinstance(pieces, str) else b"".join(map(ids.__getitem__, pieces))
                for part, pieces in zip(parts, cut, strict=True)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [BEFORE_WORD.split(t) if LOOSE_SPACE.search(t) else t.split(" ") for t in texts]
        starts = self._encode_parts(list({parts[0] for parts in cut}))
        known = self.parts.of(set().union(*(parts[1:] for parts in cut)), self._encode_after_space)
        return [starts[parts[0]] + b"".join(map(known.__getitem__, parts[1:])) for parts in cut]

    def _encode_after_space(self, parts: list[str]) -> dict[str, bytes]:
        return {part[1:]: ids for part, ids in self._encode_parts([" " + part for part in parts]).items()}


_ENCODERS: dict[tuple[int, str], Encoder] = {}


def _encoder(ranks: dict[bytes, int], pattern: str) -> Encoder:
    """This worker's encoder, kept from task to task."""
    key = hash(frozenset(ranks.items())), pattern
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(ranks, pattern)
    return _ENCODERS[key]


def in_groups(texts: Iterable[str], most_chars: int = 1_000_000) -> Iterator[list[str]]:
    """Neighbouring texts in groups of about most_chars characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most_chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def rows_of(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """The numbers of each list; none for a null list."""
    values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))


class Tokenizer:
    """Column functions for one rank file, which is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        send_package(spark)
        ranks = spark.sparkContext.broadcast(read_ranks(rank_file))
        held: dict[str, object] = {}

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            if "encoder" not in held:
                held["encoder"] = _encoder(ranks.value, pattern)
            whole = (t or "" for t in texts.to_pylist())
            ids = [x for group in in_groups(whole) for x in held["encoder"].encode(group)]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))

        @arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            if "tokens" not in held:
                held["tokens"] = {rank: token for token, rank in ranks.value.items()}
            return pa.array([b"".join(map(held["tokens"].__getitem__, row.tolist())) for row in rows_of(ids)], pa.binary())

        # Declared nondeterministic, so that the optimizer never encodes again for each use of the ids.
        self._encode, self._decode = encode.asNondeterministic(), decode

    def encode(self, text: Column) -> Column:
        """Token ids of a whole text, without special tokens; none for null."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; none for null."""
        return self._decode(ids)


@arrow_udf(StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """Hexadecimal SHA-256 of ids as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in rows_of(ids)])


def encoded(docs: DataFrame, rank_file: str) -> DataFrame:
    """Every document's ids and the bytes they decode to, as checksums, with the number of tokens."""
    tokenizer = Tokenizer(docs.sparkSession, rank_file)
    ids = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_sha256("ids").alias("ids_sha256"),
                      F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document with the rank file in the folder TOKENIZER_DIR."""
    return encoded(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
