"""Merging validated candidate rows into dimensions, in arrival order.

A dimension has a hash key (its primary key) and a natural key (unique).  A
candidate whose natural key is already stored matches that row: an overwrite
dimension takes the latest attributes, a keep-first dimension ignores it.  A
candidate with a new natural key, or with a NULL part in it (NULL never
matches), inserts unless its hash key is already stored; then it is refused.

The result must equal applying the candidates one at a time in seq order.  It
is computed set-wise:

* Candidates are grouped by natural key (a NULL-key candidate is its own
  group).  Stored keys only grow, so once a key is refused every later
  candidate with that key is refused too; each group therefore only needs the
  first candidate of each distinct hash key.
* Candidates whose hash key is stored already are refused at once.
* In rounds, each unresolved group offers its earliest remaining candidate,
  which inserts if it is also the earliest remaining one of its hash key.  Then
  all candidates of groups that inserted, and all candidates of other groups
  with the keys taken, leave together, however many there are.  The earliest
  remaining candidate of all always inserts, so the loop ends; ordinary data
  needs one round, because for most dimensions the hash key is a function of
  the natural key.

Every step is an aggregation with map-side partial aggregation, or a join of
its results: one row for each natural key and hash key.  Only refused candidates
are looked up among all rows, by both keys, so a hot natural key (one email on a
third of all rows) never lands in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.model import Dimension
from starloom.operators.lineage import cut


MAX_NATURAL_KEY_PARTS = 5


def group_id(dim: Dimension) -> Column:
    """Struct identifying a candidate's natural-key group, with no NULL inside.

    It carries the table name, so candidates of all dimensions can be resolved
    in one set of shuffles.  Rows whose natural key has a NULL part never match
    anything, so each of them is its own group, told apart by its seq.
    """
    parts = [F.col(c).cast("string") for c in dim.natural_key]
    has_null = reduce(or_, [p.isNull() for p in parts])
    return _gid(dim, parts, has_null, F.when(has_null, F.col("seq")).otherwise(F.lit(-1)))


def stored_group_id(dim: Dimension) -> Column:
    """Group id of a stored row; NULL when its natural key cannot match."""
    parts = [F.col(c).cast("string") for c in dim.natural_key]
    has_null = reduce(or_, [p.isNull() for p in parts])
    return F.when(~has_null, _gid(dim, parts, F.lit(False), F.lit(-1)))


def _gid(dim: Dimension, parts: list[Column], has_null: Column, s: Column) -> Column:
    fields = [F.lit(dim.table).alias("t"), has_null.alias("nk_null")]
    padded = parts + [F.lit("")] * (MAX_NATURAL_KEY_PARTS - len(parts))
    fields += [F.coalesce(p, F.lit("")).alias(f"k{i}") for i, p in enumerate(padded)]
    fields.append(s.cast("bigint").alias("s"))
    return F.struct(*fields)


def resolve_inserts(fresh: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Which groups insert, with which key, at which seq.

    fresh: t (table), gid, key and the first seq of valid candidates that match
    no stored natural key.  stored_keys: t, key of every stored row.  Returns
    t, gid, key, seq of inserts.  Hash keys compete only within a table.
    """
    remaining = fresh.join(stored_keys, ["t", "key"], "left_anti")
    inserts: list[DataFrame] = []
    while True:
        heads = remaining.groupBy("t", "gid").agg(F.min(F.struct("seq", "key")).alias("h")).select("t", "gid", "h.*")
        firsts = remaining.groupBy("t", "key").agg(F.min("seq").alias("first"))
        # Each round is materialized to the shared checkpoint folder, so plans
        # stay short however many rounds run and a lost executor costs a round.
        offers = cut(heads.join(firsts, ["t", "key"]).withColumn("inserts", F.col("seq") == F.col("first")))
        won = offers.where("inserts").select("t", "gid", "key", "seq")
        inserts.append(won)
        if offers.where("NOT inserts").isEmpty():
            break
        remaining = cut(remaining.join(won.select("gid"), "gid", "left_anti")
                        .join(won.select("t", "key"), ["t", "key"], "left_anti"))
        if remaining.isEmpty():
            break
    return reduce(DataFrame.unionByName, inserts)


def merge_dimensions(valid: dict[str, DataFrame], stored: dict[str, DataFrame],
                     dims: tuple[Dimension, ...]) -> dict[str, dict]:
    """Merge validated candidates (seq, key column, stored columns) into dimensions.

    valid and stored map table names to DataFrames.  Returns per table a dict:
      table      - the whole dimension after the merge
      new_rows   - rows inserted by these candidates
      changed    - stored rows whose attributes now differ, as they are now
      collisions - seq, row_key of candidates refused because their key was taken
    """
    fresh_parts, stored_key_parts, cand = [], [], {}
    for dim in dims:
        c = valid[dim.table].select("seq", *dim.column_names).withColumn("gid", group_id(dim))
        cand[dim.table] = c
        s = stored[dim.table].select(*dim.column_names)
        stored_gids = s.select(stored_group_id(dim).alias("gid")).where(F.col("gid").isNotNull())
        firsts = c.groupBy("gid", F.col(dim.key).alias("key")).agg(F.min("seq").alias("seq"))
        fresh_parts.append(firsts.join(stored_gids, "gid", "left_anti")
                           .select(F.lit(dim.table).alias("t"), "gid", "seq", "key"))
        stored_key_parts.append(s.select(F.lit(dim.table).alias("t"), F.col(dim.key).alias("key")))
    fresh = cut(reduce(DataFrame.unionByName, fresh_parts))
    inserts = resolve_inserts(fresh, reduce(DataFrame.unionByName, stored_key_parts))
    # Refused: every candidate of a fresh group before its insert, or all of
    # them when the group never inserts.
    refused = cut(fresh.join(inserts.select("gid", F.col("seq").alias("inserted")), "gid", "left")
                  .where(F.col("inserted").isNull() | (F.col("seq") < F.col("inserted")))
                  .select("t", "gid", "key", "inserted"))
    out = {}
    for dim in dims:
        out[dim.table] = _assemble(dim, cand[dim.table], stored[dim.table].select(*dim.column_names),
                                   inserts.where(F.col("t") == dim.table).drop("t"))
        pairs = refused.where(F.col("t") == dim.table).select("gid", F.col("key").alias(dim.key), "inserted")
        out[dim.table]["collisions"] = (
            cand[dim.table].select("seq", "gid", dim.key).join(pairs, ["gid", dim.key])
            .where(F.col("inserted").isNull() | (F.col("seq") < F.col("inserted")))
            .select("seq", F.col(dim.key).alias("row_key")))
    return out


def _assemble(dim: Dimension, cand: DataFrame, stored: DataFrame, inserts: DataFrame) -> dict:
    cols = dim.column_names
    attrs = [c for c in cols if c != dim.key]
    inserted = inserts.select("gid", F.col("key").alias(dim.key))
    if dim.policy == "overwrite":
        last = cand.groupBy("gid").agg(F.max_by(F.struct(*attrs), "seq").alias("row"))
        new_rows = inserted.join(last, "gid").select(dim.key, "row.*")
        found = stored.select(stored_group_id(dim).alias("gid"), dim.key, F.struct(*attrs).alias("old"))
        changed = (found.join(last, "gid").where(~F.col("old").eqNullSafe(F.col("row")))
                   .select(dim.key, "row.*"))
        now = found.join(last, "gid", "left").select(dim.key, F.coalesce("row", "old").alias("row"))
        table = now.select(dim.key, "row.*").unionByName(new_rows)
    else:
        # The first row of each pair of keys travels inside the aggregation, so
        # only one row for each pair is shuffled, not every candidate.
        first = cand.groupBy("gid", dim.key).agg(F.min_by(F.struct(*attrs), "seq").alias("row"))
        new_rows = inserted.join(first, ["gid", dim.key]).select(dim.key, "row.*")
        changed = stored.limit(0)
        table = stored.unionByName(new_rows)
    return {"table": table, "new_rows": new_rows, "changed": changed}
