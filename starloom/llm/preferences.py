"""Chosen and rejected conversations as one prompt with two masked completions.

Two answers to the same conversation share its first turns.  The longest
common prefix of turns is rendered once, as the prompt, and what follows in
each conversation becomes a completion.  Completions are lists of segments,
and only what the assistant says is marked to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.native import let


def rendered(turn: Column) -> Column:
    """A turn between the markers that training expects."""
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def completion(turns: Column) -> Column:
    """Segments (text, learned) of turns: the role marker is given, an assistant's words are learned."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit("<|"), t["role"], F.lit("|>\n")).alias("text"), F.lit(False).alias("learned")),
        F.struct(F.concat(t["text"], F.lit("<|end|>\n")).alias("text"), (t["role"] == "assistant").alias("learned")))))


def formatted(turns: DataFrame) -> DataFrame:
    """pair_id, n_shared turns, prompt, chosen and rejected from rows of (pair_id, side, turn, role, text).

    `side` is 'chosen' or 'rejected'; rows with another or no side are no part
    of a pair.  Turns are ordered by `turn`, then role and text; repeated rows
    count once, and null roles and texts are taken as empty.  A side that is
    missing, or that ends where the other goes on, has an empty completion.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(side("chosen"), side("rejected"))
    said = lambda t: F.struct(t["role"], t["text"])
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(said(a) == said(b), F.lit(False)) & a.isNotNull() & b.isNotNull())
    first_other = let(same, lambda s: F.coalesce(F.nullif(F.array_position(s, False), F.lit(0)), F.size(s) + 1))
    pairs = pairs.withColumn("n_shared", (first_other - 1).cast("int"))
    rest = lambda name: completion(F.slice(name, F.col("n_shared") + 1, F.size(name))).alias(name)
    return pairs.select("pair_id", "n_shared", F.array_join(F.transform(
        F.slice("chosen", F.lit(1), F.col("n_shared")), rendered), "").alias("prompt"), rest("chosen"), rest("rejected"))
