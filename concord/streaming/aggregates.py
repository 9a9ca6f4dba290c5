"""Streams kept current by Spark's checkpointed streaming aggregation.

The aggregation state lives in the query's checkpoint; every micro-batch
emits the keys it changed (update mode) and they are upserted into a
bucketed table, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.functions.dates import with_timestamps
from concord.functions.keys import pad_key
from concord.functions.paths import file_name_of
from concord.operators.ordering import with_position
from concord.plans import reports as R
from concord.plans.prepare import THREE_WAY_SOURCES
from concord.sources import manifest as MF
from concord.sources.tables import MANIFEST_TABLE, ROW_TABLES
from concord.streaming.state import frozen, replace_partitions, run_to_end, stream_table, upsert_by_key


def three_way_status_stream(spark: SparkSession, root: str, state_root: str) -> DataFrame:
    """Per-key presence flags and earliest times kept current as rows arrive; returns the final status."""
    parts = []
    for system, _, table, date_col in THREE_WAY_SOURCES:
        rows = with_timestamps(stream_table(spark, root, table), {"_ts": date_col})
        parts.append(rows.select(F.lit(system).alias("system"), pad_key("patient_id").alias("patient_id"),
                                 pad_key("stay_id").alias("stay_id"), F.col("_ts").alias("ref_ts")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    flags = R.multiway_presence(union)
    path = f"{state_root.rstrip('/')}/flags"
    writer = flags.writeStream.outputMode("update").foreachBatch(
        lambda df, _: upsert_by_key(df, path, ["patient_id", "stay_id"]))
    run_to_end(writer, f"{state_root.rstrip('/')}/_checkpoint")
    state = spark.read.parquet(path).drop("bucket")
    a, c, p = F.col("in_admin"), F.col("in_clinical"), F.col("in_procedures")
    status = state.select(R.status_of(a, c, p).alias("status"), "patient_id", "stay_id",
                          R.found_in(a, c, p).alias("found_in"), "admin_ts", "clinical_ts", "procedures_ts")
    order = [F.col("status").asc_nulls_last(), F.col("stay_id").asc_nulls_last(),
             F.col("patient_id").asc_nulls_last()]
    return with_position(status, order).select(*R.THREE_WAY_COLUMNS, "position")


def input_volumes_stream(spark: SparkSession, root: str, state_root: str) -> DataFrame:
    """Running line counts per (table, file) as lines land; returns the final counts."""
    union = None
    for table in ROW_TABLES:
        part = stream_table(spark, root, table).select(F.lit(table).alias("source_table"),
                                                       F.col("source_path").alias("path"))
        union = part if union is None else union.unionByName(part)
    counts = union.groupBy("source_table", "path").agg(F.count(F.lit(1)).alias("row_count"))
    path = f"{state_root.rstrip('/')}/volumes"
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, _: upsert_by_key(df, path, ["source_table", "path"]))
    run_to_end(writer, f"{state_root.rstrip('/')}/_checkpoint")
    return (spark.read.parquet(path)
            .select("source_table", "path", file_name_of("path").alias("file_name"), "row_count"))


def manifest_watch(spark: SparkSession, root: str, state_root: str) -> DataFrame:
    """Handle each newly listed file once: assign families and check its header."""
    files = stream_table(spark, root, MANIFEST_TABLE).dropDuplicates(["path"])
    out = f"{state_root.rstrip('/')}/checks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        checks = MF.header_check(frozen(batch)).withColumn("batch_id", F.lit(batch_id))
        (checks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))

    run_to_end(files.writeStream.foreachBatch(handle), f"{state_root.rstrip('/')}/_checkpoint")
    return spark.read.parquet(out).drop("batch_id")
