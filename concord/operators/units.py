"""Unit-based filtering and routing of clinical lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.config import EXCLUDED_UNIT, SESSION_UNITS
from concord.functions.keys import trim_key


@dataclass(frozen=True)
class UnitRules:
    """Which clinical lines are left out (none without ``excluded``) and which are sessions."""

    excluded: str | None = EXCLUDED_UNIT
    sessions: tuple[str, ...] = SESSION_UNITS


def kept_by_unit(unit: Column, code: str | None = EXCLUDED_UNIT) -> Column:
    """True for lines to keep: no unit, or a unit not containing ``code``; all lines without a code.

    Written as ``IS NULL OR NOT contains`` so the predicate reaches the scan.
    """
    if code is None:
        return F.lit(True)
    return unit.isNull() | ~unit.contains(code)


def exclude_units(df: DataFrame, unit_col: str = "unit", code: str | None = EXCLUDED_UNIT) -> DataFrame:
    """Drop lines whose raw unit contains ``code`` as a substring; keep null units."""
    return df.where(kept_by_unit(F.col(unit_col), code))


def is_session_unit(unit: Column, codes: Sequence[str] = SESSION_UNITS) -> Column:
    """True when the trimmed unit equals one of ``codes``; null units are stays."""
    return F.coalesce(trim_key(unit).isin(*codes), F.lit(False))


def route_by_unit(df: DataFrame, unit_col: str = "unit", codes: Sequence[str] = SESSION_UNITS,
                  route_col: str = "route") -> DataFrame:
    """Add ``route``: ``session`` for session units, otherwise ``stay``."""
    return df.withColumn(
        route_col, F.when(is_session_unit(F.col(unit_col), codes), F.lit("session")).otherwise(F.lit("stay")))
