"""Keeping the first row of each key in file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: Sequence[str],
                      order: Sequence[str] = ("source_path", "source_row")) -> DataFrame:
    """One row per key: the first by ``order``; null keys form one group.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key repeated on many lines sends at most one row per input
    partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")
