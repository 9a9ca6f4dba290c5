"""Bucketed state tables shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from concord.session import ensure_checkpoint_dir, path_exists
from concord.sources.tables import table_path

# Number of hash buckets that partition stream state; a batch rewrites only
# the buckets its keys fall in.
STATE_BUCKETS = 64


def bucket_of(*keys: Column, buckets: int = STATE_BUCKETS) -> Column:
    """Bucket of a key: a hash modulo ``buckets``, or -1 when every part is null."""
    all_null = F.lit(True)
    for k in keys:
        all_null = all_null & k.isNull()
    return F.when(all_null, F.lit(-1)).otherwise(F.pmod(F.xxhash64(*keys), F.lit(buckets))).cast("int")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """A copy of ``schema`` with extra fields appended."""
    return StructType(list(schema.fields) + [StructField(name, t) for name, t in fields.items()])


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A state table, or an empty one with ``schema`` before its first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One export table as an unbounded stream of its Parquet files.

    A table stored as a folder streams every file landing in it; a table
    stored as one file in the export root streams that file.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Run a streaming query over everything available now, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def frozen(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def upsert_by_key(updates: DataFrame, path: str, keys: Sequence[str], buckets: int = STATE_BUCKETS) -> None:
    """Replace the state rows of updated keys; keys are matched null-safely.

    Rows are bucketed by key, and only the buckets holding updated keys are
    read and rewritten.
    """
    spark = updates.sparkSession
    updates = frozen(updates.withColumn("bucket", bucket_of(*[F.col(k) for k in keys], buckets=buckets)))
    touched = [r.bucket for r in updates.select("bucket").distinct().collect()]  # at most buckets + 1
    if not touched:
        return
    old = read_or_empty(spark, path, updates.schema).where(F.col("bucket").isin(touched))
    renamed = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_u_{k}"))
    kept = old.join(renamed, cond, "left_anti")
    merged = frozen(kept.unionByName(updates.select(*old.columns)))
    replace_partitions(merged, path, ["bucket"])
