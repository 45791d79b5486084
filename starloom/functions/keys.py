"""Deterministic hash keys for dimension rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import sql


def surrogate_key(*parts: str) -> Column:
    """16 lower-case hex digits of the MD5 of the non-empty parts joined by '|'.

    Parts are column names.  NULL and '' parts leave no placeholder; '0' and
    ' ' count.  Nothing is trimmed or case-folded, and the digest is over
    UTF-8.  The result is NULL when no part is left.  Argument order matters.
    """
    return F.expr(sql.surrogate_key(*[sql.ident(p) for p in parts]))
