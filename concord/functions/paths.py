"""Path helpers: file name, folder and extension of a path column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name_of(col: Column | str) -> Column:
    """Last segment of a ``/``-separated path."""
    return F.substring_index(_col(col), "/", -1)


def folder_of(col: Column | str) -> Column:
    """Part of a path before its last ``/`` (empty when there is none)."""
    return F.regexp_extract(_col(col), r"^(.*)/[^/]*$", 1)


def extension_of(col: Column | str) -> Column:
    """Lower-cased text after the last ``.`` of a file name, empty when there is none."""
    c = _col(col)
    return F.when(c.contains("."), F.lower(F.substring_index(c, ".", -1))).otherwise(F.lit(""))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
