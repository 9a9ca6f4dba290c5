"""Incremental clinical-versus-admin reconciliation over arriving export rows.

Every micro-batch appends its rows to arrival tables partitioned by the
bucket of their cleaned stay key and by batch id.  The gap, discharge and
counter states of the touched buckets are then recomputed from the arrived
rows of those buckets only, and replace the earlier state partitions.  A
change log records, per batch, the gap rows that appeared or were retracted.

Manifest rows arrive like any others.  A file's rows count once the manifest
lists it with a header that passes, so a batch that lists a file also touches
the buckets holding rows of it that came earlier.

Because a batch only ever recomputes from arrival tables, replaying it after
a restart rewrites the same partitions with the same content.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from concord import config as C
from concord.functions.keys import strip_key_prefix, trim_key
from concord.operators.ordering import with_position
from concord.plans import reports as R
from concord.plans.prepare import prepare_main_inputs
from concord.sources.tables import MAIN_ROW_TABLES, MANIFEST_TABLE
from concord.streaming.state import (
    STATE_BUCKETS, bucket_of, frozen, path_exists, read_or_empty, replace_partitions, run_to_end, stream_table,
    with_fields,
)

KEY_CLEANERS = {"clinical_export": trim_key, "admin_stays": strip_key_prefix, "admin_sessions": trim_key}
OUTPUTS = ("stays", "sessions", "discharge")
# Columns of the cleaned lines that the reports don't use.
UNREPORTED = ("folder", "ghs_value", "admit_date_raw", "discharge_date_raw", "visit_date_raw", "fallback")


class ReconcileStream:
    """State of an incremental reconciliation kept under ``state_root``.

    ``files`` is the whole manifest, or ``None`` if its rows arrive in the
    batches; ``schemas`` then has the manifest's, too.
    """

    def __init__(self, spark: SparkSession, files: DataFrame | None, schemas: dict, state_root: str,
                 change_log: bool = True, buckets: int = STATE_BUCKETS):
        self.spark = spark
        self.files = files
        self.schemas = schemas
        self.root = state_root.rstrip("/")
        self.change_log = change_log
        self.buckets = buckets

    def _arrived(self, table: str, buckets: list[int], upto: int) -> DataFrame:
        path = f"{self.root}/arrived/{table}"
        schema = with_fields(self.schemas[table], bucket=IntegerType(), batch_id=LongType())
        df = read_or_empty(self.spark, path, schema)
        return df.where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= upto)).drop("bucket", "batch_id")

    def _listed(self, upto: int) -> DataFrame:
        """The manifest as known after batch ``upto``: each file as listed last."""
        if self.files is not None:
            return self.files
        schema = with_fields(self.schemas[MANIFEST_TABLE], batch_id=LongType())
        rows = read_or_empty(self.spark, f"{self.root}/arrived/{MANIFEST_TABLE}", schema).where(F.col("batch_id") <= upto)
        newest = Window.partitionBy("path").orderBy(F.desc("batch_id"), F.desc_nulls_last("modified_at"))
        return rows.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "batch_id")

    def _list_files(self, batch: DataFrame, batch_id: int) -> set[int]:
        """Store a batch's manifest rows; returns the buckets that hold earlier rows of these files."""
        listed = frozen(batch.where(F.col("_table") == MANIFEST_TABLE).select(*self.schemas[MANIFEST_TABLE].fieldNames())
                        .withColumn("batch_id", F.lit(batch_id)))
        if listed.isEmpty():
            return set()
        replace_partitions(listed, f"{self.root}/arrived/{MANIFEST_TABLE}", ["batch_id"])
        paths, waiting = listed.select(F.col("path").alias("source_path")), set()
        for table in MAIN_ROW_TABLES:
            schema = with_fields(self.schemas[table], bucket=IntegerType(), batch_id=LongType())
            rows = read_or_empty(self.spark, f"{self.root}/arrived/{table}", schema)
            held = rows.where(F.col("batch_id") < batch_id).join(paths, "source_path", "left_semi").select("bucket").distinct()
            waiting.update(r.bucket for r in held.collect())  # bounded by the bucket count
        return waiting

    def _state(self, buckets: list[int], upto: int) -> dict[str, DataFrame]:
        tables = {t: self._arrived(t, buckets, upto) for t in MAIN_ROW_TABLES}
        inputs = prepare_main_inputs(self._listed(upto), tables["clinical_export"], tables["admin_stays"],
                                     tables["admin_sessions"])
        bucket = bucket_of(F.col("stay_id"), buckets=self.buckets)
        # Every report reads these lines several times, so the arrived rows are cleaned once for all.
        inputs = replace(
            inputs,
            clinical_lines=frozen(inputs.clinical_lines.withColumn("bucket", bucket).drop(*UNREPORTED)),
            admin_stays=frozen(inputs.admin_stays.withColumn("bucket", bucket).drop(*UNREPORTED)),
            admin_sessions=frozen(inputs.admin_sessions.withColumn("bucket", bucket).drop(*UNREPORTED)),
            scope_values=self.spark.createDataFrame([(b,) for b in buckets], "bucket int"),
            scope=("bucket",), require_admin=False)
        stays = R.stay_gap_rows(inputs)
        sessions = R.session_gap_rows(inputs)
        discharge = R.missing_discharge_rows(inputs)
        return {"stays": stays, "sessions": sessions, "discharge": discharge,
                "counters": R.summary_counts(inputs)}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = frozen(batch)
        touched = self._list_files(batch, batch_id) if self.files is None else set()
        for table, clean in KEY_CLEANERS.items():
            rows = (batch.where(F.col("_table") == table).select(*self.schemas[table].fieldNames())
                    .withColumn("bucket", bucket_of(clean("stay_id"), buckets=self.buckets))
                    .withColumn("batch_id", F.lit(batch_id)))
            found = Observation()
            replace_partitions(rows.observe(found, F.collect_set("bucket").alias("buckets")),
                               f"{self.root}/arrived/{table}", ["bucket", "batch_id"])
            touched.update(found.get["buckets"])  # bounded by the bucket count
        if not touched:
            return
        buckets = sorted(touched)
        new = {k: frozen(v) for k, v in self._state(buckets, batch_id).items()}
        old = self._previous(buckets, batch_id, new) if self.change_log else None
        marker_rows = self.spark.createDataFrame([(b,) for b in buckets], "bucket int")
        for name in OUTPUTS:
            marked = new[name].withColumn("_marker", F.lit(False))
            markers = marker_rows.withColumn("_marker", F.lit(True))
            rows = marked.unionByName(markers, allowMissingColumns=True).withColumn("_batch", F.lit(batch_id))
            replace_partitions(rows, f"{self.root}/{name}", ["bucket"])
        replace_partitions(new["counters"], f"{self.root}/counters", ["bucket"])
        if old is None:
            return
        for name in ("stays", "sessions"):
            added = new[name].exceptAll(old[name]).withColumn("change", F.lit("+"))
            removed = old[name].exceptAll(new[name]).withColumn("change", F.lit("-"))
            (added.unionByName(removed).withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{self.root}/changes/{name}"))

    def _previous(self, buckets: list[int], batch_id: int, new: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Gap rows of the touched buckets before this batch, for the change log.

        Each state partition records the batch that last wrote it; a bucket
        already written by this batch (a replay after a restart) has its
        earlier state recomputed from the arrival tables, all others are read.
        """
        out = {}
        replayed: set[int] = set()
        stored: dict[str, DataFrame] = {}
        for name in ("stays", "sessions"):
            path = f"{self.root}/{name}"
            if not path_exists(self.spark, path):
                stored[name] = new[name].where(F.lit(False))
                continue
            current = self.spark.read.parquet(path).where(F.col("bucket").isin(buckets))
            replayed.update(r.bucket for r in current.where(F.col("_batch") == batch_id)
                            .select("bucket").distinct().collect())  # bounded by the bucket count
            stored[name] = current.where(~F.col("_marker") & (F.col("_batch") != batch_id)).select(
                *new[name].columns)
        recomputed = self._state(sorted(replayed), batch_id - 1) if replayed else None
        for name in ("stays", "sessions"):
            rows = stored[name]
            if recomputed is not None:
                rows = rows.unionByName(recomputed[name].select(*new[name].columns))
            out[name] = frozen(rows)
        return out

    # Readers of the current state -----------------------------------------

    def _rows(self, name: str) -> DataFrame:
        return (self.spark.read.parquet(f"{self.root}/{name}").where(~F.col("_marker"))
                .drop("_marker", "bucket", "_batch"))

    def _admin_counts(self, counters: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        if counters is None:
            counters = self.spark.read.parquet(f"{self.root}/counters")
        stays = counters.where(F.col("position") == 5).agg(F.coalesce(F.sum("value"), F.lit(0)).alias("n"))
        sessions = counters.where(F.col("position") == 6).agg(F.coalesce(F.sum("value"), F.lit(0)).alias("n"))
        return stays, sessions

    def current_gap_rows(self) -> tuple[DataFrame, DataFrame]:
        """Current stay and session gap rows, clinical-only gaps kept only once admin rows exist."""
        stays_n, sessions_n = self._admin_counts()
        lone = F.col("gap_origin") == C.MISSING_IN_CLINICAL
        stays = self._rows("stays").where(lone | (stays_n.select("n").scalar() > 0))
        sessions = self._rows("sessions").where(lone | (sessions_n.select("n").scalar() > 0))
        return stays, sessions

    def stay_gaps(self) -> DataFrame:
        admin, _ = self._admin_counts()
        rows = self._rows("stays")
        rows = rows.where((F.col("gap_origin") == C.MISSING_IN_CLINICAL) | (admin.select("n").scalar() > 0))
        order = [F.col("admit_date").desc_nulls_last(), F.col("stay_id").asc_nulls_last(),
                 F.col("source_path").asc_nulls_last(), F.col("source_row").asc_nulls_last()]
        return with_position(rows, order).select(*R.STAY_GAP_COLUMNS, "position")

    def session_gaps(self) -> DataFrame:
        _, admin = self._admin_counts()
        rows = self._rows("sessions")
        rows = rows.where((F.col("gap_origin") == C.MISSING_IN_CLINICAL) | (admin.select("n").scalar() > 0))
        order = [F.col("visit_date").desc_nulls_last(), F.col("stay_id").asc_nulls_last(),
                 F.col("source_path").asc_nulls_last(), F.col("source_row").asc_nulls_last()]
        return with_position(rows, order).select(*R.SESSION_GAP_COLUMNS, "position")

    def summary(self) -> DataFrame:
        counters = self.spark.read.parquet(f"{self.root}/counters")
        # Fifteen rows, used three times below.
        totals = frozen(counters.groupBy("position").agg(F.sum("value").alias("value")))
        stays_n, sessions_n = self._admin_counts(totals)
        zero_stays = F.col("position").isin(7, 8, 9) & (stays_n.select("n").scalar() == 0)
        zero_sessions = F.col("position").isin(10, 11, 12) & (sessions_n.select("n").scalar() == 0)
        fixed = totals.select("position", F.when(zero_stays | zero_sessions, F.lit(0))
                              .otherwise(F.col("value")).cast("long").alias("value"))
        return R.label_counters(fixed.select(F.col("position").cast("int"), "value"))

    def changes(self, name: str) -> DataFrame:
        path = f"{self.root}/changes/{name}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None


def start_reconcile_stream(spark: SparkSession, root: str, state_root: str,
                           buckets: int = STATE_BUCKETS) -> ReconcileStream:
    """Consume the manifest and the main export tables as streams until no data is left; return the state.

    ``buckets`` sets how finely the state is partitioned by key: a batch
    rewrites the buckets its keys fall in, so more buckets mean less work per
    batch on large state (keep it fixed for the life of a state folder).
    """
    streams = {t: stream_table(spark, root, t) for t in (MANIFEST_TABLE, *MAIN_ROW_TABLES)}
    schemas = {t: s.schema for t, s in streams.items()}
    union = None
    for table, stream in streams.items():
        tagged = stream.withColumn("_table", F.lit(table))
        union = tagged if union is None else union.unionByName(tagged, allowMissingColumns=True)
    state = ReconcileStream(spark, None, schemas, state_root, buckets=buckets)
    run_to_end(union.writeStream.foreachBatch(state.process), f"{state_root.rstrip('/')}/_checkpoint")
    return state
