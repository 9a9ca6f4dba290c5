"""Name splitting for the administrative ``LAST/FIRST`` field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_name(col: Column | str) -> tuple[Column, Column]:
    """Split on the first ``/`` only, without trimming.

    Returns (last, first).  Text without ``/`` gives itself as last name and a
    null first name; ``'A/'`` gives an empty first name.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, "/", 2)
    return F.get(parts, 0), F.get(parts, 1)
