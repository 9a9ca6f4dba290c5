"""Tables that a job writes together and replaces together.

Every write goes to a new version, ``<root>/<name>/version=<v>``, which readers
don't see until one row in ``<root>/published`` names it.  So a rerun replaces
all tables at once without removing anything, and what a stopped run left
behind is never read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` by name as a new version and make it the current one."""
    version = f"v{time.time_ns():020d}"
    for name, table in tables.items():
        table.write.parquet(f"{root.rstrip('/')}/{name}/version={version}")
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(f"{root.rstrip('/')}/published")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as last published."""
    last = spark.read.parquet(f"{root.rstrip('/')}/published").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{root.rstrip('/')}/{name}/version={last}")
