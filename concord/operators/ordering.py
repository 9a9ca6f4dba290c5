"""Stable 1-based positions over a total order, computed without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Instead the rows are range-partitioned and sorted, the result is
checkpointed so its partitions are fixed, each partition's row count is
aggregated (one small row per partition), and every row gets its
partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.session import ensure_checkpoint_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  within: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the 1-based rank of each row by ``order``.

    With ``within``, positions restart at 1 for each group of those columns.
    ``order`` must be total up to identical rows, which may take either
    position.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort_cols = [F.col(c).asc_nulls_last() for c in within] + list(order)
    fixed = df.orderBy(*sort_cols).checkpoint(eager=True)

    pid = F.spark_partition_id().cast("long")
    tagged = (fixed.withColumn("_pid", pid)
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid, _PARTITION_SHIFT)))
    # One row per partition: its size is bounded by the partition count.
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Broadcast, so that the rows also stay where the sort has put them.
    ranked = (tagged.join(F.broadcast(offsets), "_pid")
              .withColumn(name, F.col("_offset") + F.col("_local") + 1))
    if within:
        # One row per group; the groups are folders, bounded by the manifest.
        starts = ranked.groupBy(*within).agg(F.min(name).alias("_start")).select(
            *[F.col(c).alias(f"_w_{c}") for c in within], "_start")
        cond = [F.col(c).eqNullSafe(F.col(f"_w_{c}")) for c in within]
        ranked = (ranked.join(F.broadcast(starts), cond)
                  .withColumn(name, F.col(name) - F.col("_start") + 1)
                  .drop("_start", *[f"_w_{c}" for c in within]))
    return ranked.drop("_pid", "_local", "_offset")
