"""Reports per export folder, replaced whole and seen only when complete.

A run writes its reports as a new version below each report's dated folder:
``<root>/<stem>_<yyyyMMdd>/version=<v>/folder=<f>``.  Nobody sees them until
one row per export folder is committed to ``<root>/published_<yyyyMMdd>``.
Readers take each folder's rows from the version committed last, so a report
that has become empty reads as empty, and what a stopped run left behind is
never read.

A run that was stopped goes on where it stopped: its committed folders are
done.  A run that has ended is over, and the next one of that day replaces
what it wrote.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from concord.session import path_exists
from concord.sources.sinks import report_folder, run_stamp

COMMITS = "run string, version string, folder string"


@dataclass(frozen=True)
class ReportStore:
    """The per-folder reports of one run date under an output root."""

    spark: SparkSession
    root: str
    run_date: dt.date

    @property
    def _commits_path(self) -> str:
        return f"{self.root.rstrip('/')}/published_{run_stamp(self.run_date)}"

    def commits(self) -> DataFrame:
        """One row per folder and version made visible, and one with a null folder per ended run."""
        if not path_exists(self.spark, self._commits_path):
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).parquet(self._commits_path)

    def _commit(self, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(self._commits_path)

    def begin(self) -> str:
        """The name of the run to work on: the last one if it was stopped, else a new one."""
        runs = self.commits().groupBy("run").agg(F.bool_or(F.col("folder").isNull()).alias("ended"))
        last = runs.orderBy(F.desc("run")).first()
        return last.run if last and not last.ended else _stamp()

    def done(self, run: str, times: int = 1) -> DataFrame:
        """(folder) whose reports the run has committed at least ``times`` times."""
        return self.commits().where((F.col("run") == run) & F.col("folder").isNotNull()).groupBy("folder") \
            .agg(F.count_distinct("version").alias("versions")).where(F.col("versions") >= times).select("folder")

    def publish(self, run: str, folders: DataFrame, reports: dict[str, DataFrame]) -> None:
        """Write reports, which have a ``folder`` column, and make them visible for ``folders``."""
        version = _stamp()
        for stem, report in reports.items():
            report.write.partitionBy("folder").parquet(f"{report_folder(self.root, stem, self.run_date)}/version={version}")
        self._commit(folders.select(F.lit(run).alias("run"), F.lit(version).alias("version"), "folder").distinct())

    def end(self, run: str) -> None:
        self._commit(self.spark.createDataFrame([(run, _stamp(), None)], COMMITS))

    def read(self, stem: str, schema: StructType) -> DataFrame:
        """A report of all folders as last published; ``schema`` is that of its rows, with ``folder``."""
        path = report_folder(self.root, stem, self.run_date)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        stored = StructType([*schema.fields, StructField("version", StringType())])
        current = self.commits().where(F.col("folder").isNotNull()).groupBy("folder").agg(F.max("version").alias("version"))
        return self.spark.read.schema(stored).parquet(path).join(current, ["folder", "version"]) \
            .select([f"`{name}`" for name in schema.names])


def _stamp() -> str:
    """A name that sorts after all earlier ones."""
    return f"v{time.time_ns():020d}"
