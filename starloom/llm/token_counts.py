"""How many tokens each text has, without encoding most of it.

Before anything is counted, every entry of the vocabulary that starts a word is
encoded alone; those that stay one token are known to count as one wherever
they stand as a whole word.  That holds because no entry has a space behind
another character, so nothing ever merges across the start of a word.  Only
words that are no such entry are merged, once for each worker that remembers them.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.bpe import in_groups
from starloom.llm.native import read_table
from starloom.llm.workers import send_package

MODEL_FILE = "piece_bpe_32k.model"
#: The character that stands for a space in the vocabulary.
SPACE = "▁"
#: Words remembered by a worker, and the longest word worth remembering: at most some 50 MB.
MOST_REMEMBERED, LONGEST_REMEMBERED = 250_000, 48

#: The one space before a word, where a text has runs of spaces: the others belong to the word.
BEFORE_WORD = re.compile("(?<! ) ")


class Counter:
    """Counts the tokens of texts with one SentencePiece model, given as the bytes of its file.

    Words are held without the space before them, which the tokenizer adds again.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the vocabulary has entries that go on behind a space, so words can't be counted alone")
        counts = self._merged([p[1:].replace(SPACE, " ") for p in pieces if p.startswith(SPACE)])
        self.whole = {word: 1 for word, n in counts.items() if n == 1}
        self.known = dict(self.whole)

    def _merged(self, words: list[str]) -> dict[str, int]:
        """Tokens by word; a space with no word behind it is one."""
        return {w: len(ids) or 1 for w, ids in zip(words, self.model.encode(words, num_threads=1), strict=True)}

    def count(self, texts: list[str]) -> list[int]:
        cut = [self._words(t.replace(SPACE, " ")) for t in texts]
        words = set().union(*cut)
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > MOST_REMEMBERED:
            self.known = dict(self.whole)
            new = [w for w in words if w not in self.known]
        self.known.update(self._merged(new))
        counts = [sum(map(self.known.__getitem__, parts)) for parts in cut]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return counts

    def _words(self, text: str) -> list[str]:
        if not text:
            return []
        return BEFORE_WORD.split(" " + text)[1:] if text[0] == " " or "  " in text else text.split(" ")


_COUNTERS: dict[int, Counter] = {}


def counted(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit, whether a text has more than `limit` tokens.

    Counts are those of the tokenizer's library for the whole text, without
    begin or end tokens; names of special tokens inside a text are plain text.
    A null or empty text has none.  Every row of docs gets a row, repeated ones
    too, and other columns of docs don't matter.
    """
    send_package(docs.sparkSession)
    with open(model_file, "rb") as source:
        model = docs.sparkSession.sparkContext.broadcast(source.read())

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        key = hash(model.value)
        if key not in _COUNTERS:
            _COUNTERS[key] = Counter(model.value)
        whole = (t or "" for t in texts.to_pylist())
        return pa.array([n for group in in_groups(whole) for n in _COUNTERS[key].count(group)], pa.int64())

    # Declared nondeterministic, so that the optimizer never counts again for each use of the number.
    found = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        n_tokens.asNondeterministic()("text").alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with the model in the folder TOKENIZER_DIR."""
    return counted(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
