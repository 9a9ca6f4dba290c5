"""Reconcile export folders as their files and rows land.

Arriving manifest rows and export rows are appended to arrival tables
partitioned by folder and batch id.  Each batch re-audits and re-reconciles
only the folders it touched, replacing their report partitions and their
status rows, so a folder is re-run whenever its file set or rows change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from concord.functions.paths import folder_of
from concord.plans import runs as RUN
from concord.plans.prepare import prepare_main_inputs
from concord.sources.tables import MAIN_ROW_TABLES, MANIFEST_TABLE
from concord.streaming.state import (
    frozen, read_or_empty, replace_partitions, run_to_end, stream_table, with_fields,
)

TABLES = (MANIFEST_TABLE, *MAIN_ROW_TABLES)


def reconcile_new_folders_stream(spark: SparkSession, root: str, state_root: str,
                                 run_date: dt.date) -> DataFrame:
    state = state_root.rstrip("/")
    streams = {t: stream_table(spark, root, t) for t in TABLES}
    schemas = {t: s.schema for t, s in streams.items()}
    union = None
    for table, stream in streams.items():
        folder = F.col("folder") if table == MANIFEST_TABLE else folder_of("source_path")
        tagged = stream.withColumn("_table", F.lit(table)).withColumn("_folder", folder)
        union = tagged if union is None else union.unionByName(tagged, allowMissingColumns=True)

    def arrived(table: str, folders: list[str], upto: int) -> DataFrame:
        schema = with_fields(schemas[table], _folder=StringType(), batch_id=LongType())
        df = read_or_empty(spark, f"{state}/arrived/{table}", schema)
        return df.where(F.col("_folder").isin(folders) & (F.col("batch_id") <= upto)).drop("_folder", "batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = frozen(batch)
        folders = sorted(r._folder for r in batch.select("_folder").distinct().collect()
                         if r._folder is not None)  # folder paths only
        if not folders:
            return
        for table in TABLES:
            rows = (batch.where(F.col("_table") == table).select(*schemas[table].fieldNames(), "_folder")
                    .withColumn("batch_id", F.lit(batch_id)))
            replace_partitions(rows, f"{state}/arrived/{table}", ["_folder", "batch_id"])
        files = arrived(MANIFEST_TABLE, folders, batch_id)
        inputs = prepare_main_inputs(files, arrived("clinical_export", folders, batch_id),
                                     arrived("admin_stays", folders, batch_id),
                                     arrived("admin_sessions", folders, batch_id), scope=("folder",))
        status = RUN.reconcile_folders(inputs, files, run_date, f"{state}/reports")
        status = frozen(status.where(F.col("folder").isin(folders)))
        replace_partitions(status.withColumn("_part", F.col("folder")), f"{state}/status", ["_part"])

    run_to_end(union.writeStream.foreachBatch(handle), f"{state}/_checkpoint")
    return spark.read.parquet(f"{state}/status").drop("_part")
