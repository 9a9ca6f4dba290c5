"""Matching two tables on keys and classifying rows as paired or lone.

Keys that are null never match, except for ``null_safe`` key parts, where
two nulls match.  Lone rows are found with anti joins against the other
side's distinct keys: a key repeated on many rows is collapsed before the
shuffle, and no pairs are built just to be thrown away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = (),
                  strict: Sequence[str] = ()) -> DataFrame:
    """Distinct key tuples whose ``strict`` parts are non-null."""
    out = df.select(*keys, *null_safe)
    for k in strict:
        out = out.where(F.col(k).isNotNull())
    return out.distinct()


def unmatched(left: DataFrame, right: DataFrame, keys: Sequence[str],
              null_safe: Sequence[str] = ()) -> DataFrame:
    """Rows of ``left`` with no partner in ``right``; repeats kept.

    ``keys`` match by equality (null never matches), ``null_safe`` parts
    match when equal or both null.
    """
    right_keys = distinct_keys(right, keys, null_safe, strict=keys)
    if not null_safe:
        return left.join(right_keys, list(keys), "left_anti")
    renamed = right_keys.select(*[F.col(k).alias(f"_r_{k}") for k in (*keys, *null_safe)])
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_r_{k}"))
    for k in null_safe:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return left.join(renamed, cond, "left_anti")


def presence_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = (),
                  left_cols: Sequence[str] = (), right_cols: Sequence[str] = (),
                  left_names: Sequence[str] = (), right_names: Sequence[str] = ()) -> DataFrame:
    """Full matching: every pair with ``both``, every lone row with ``left_only`` or ``right_only``.

    Pairs come from an inner join; lone rows from anti joins.  Output: the
    shared key columns (the partner's value on lone rows), ``presence``, and
    the requested columns of each side renamed, null on the other side's lone
    rows.
    """
    all_keys = [*keys, *null_safe]
    lsel = [F.col(c).alias(n) for c, n in zip(left_cols, left_names)]
    rsel = [F.col(c).alias(n) for c, n in zip(right_cols, right_names)]
    lnull = [F.lit(None).cast(left.schema[c].dataType).alias(n) for c, n in zip(left_cols, left_names)]
    rnull = [F.lit(None).cast(right.schema[c].dataType).alias(n) for c, n in zip(right_cols, right_names)]

    l = left.select(*all_keys, *lsel)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in all_keys], *rsel)
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_r_{k}"))
    for k in null_safe:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    both = l.join(r, cond, "inner").select(*all_keys, F.lit("both").alias("presence"), *left_names, *right_names)
    left_only = (unmatched(left, right, keys, null_safe)
                 .select(*all_keys, F.lit("left_only").alias("presence"), *lsel, *rnull))
    right_only = (unmatched(right, left, keys, null_safe)
                  .select(*all_keys, F.lit("right_only").alias("presence"), *lnull, *rsel))
    return both.unionByName(left_only).unionByName(right_only)
