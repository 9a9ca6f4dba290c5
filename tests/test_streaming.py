"""Streams fed in installments, stopped and restarted, end equal to the batch jobs."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from concord import jobs
from concord.sources.tables import MAIN_ROW_TABLES, ROW_TABLES, table_path
from concord.streaming import reconcile
from concord.streaming.aggregates import input_volumes_stream
from concord.streaming.reconcile import start_reconcile_stream
from concord.streaming.state import frozen


def _deliver(spark, source_root, target_root, tables, part):
    """Append one installment (rows whose line number has the given parity) of each table."""
    for name in tables:
        rows = spark.read.parquet(table_path(source_root, name)).where(F.col("source_row") % 2 == part)
        rows.coalesce(1).write.mode("append").parquet(table_path(target_root, name))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_reconcile_stream_restarts_and_ends_equal_to_batch(spark, small_root):
    """Half of the files are listed only after some of their rows have come."""
    target = tempfile.mkdtemp(prefix="run-concord-stream-")
    state = tempfile.mkdtemp(prefix="run-concord-state-")
    files = spark.read.parquet(table_path(small_root, "export_files"))
    files.where(F.col("file_id") % 2 == 0).coalesce(1).write.parquet(table_path(target, "export_files"))
    _deliver(spark, small_root, target, MAIN_ROW_TABLES, 1)
    start_reconcile_stream(spark, target, state)
    files.where(F.col("file_id") % 2 == 1).coalesce(1).write.mode("append").parquet(table_path(target, "export_files"))
    _deliver(spark, small_root, target, MAIN_ROW_TABLES, 0)
    final = start_reconcile_stream(spark, target, state)
    assert _rows(final.stay_gaps()) == _rows(jobs.stay_gaps(spark, small_root))
    assert _rows(final.summary()) == _rows(jobs.reconciliation_summary(spark, small_root))
    changes = final.changes("stays")
    assert changes.where(F.col("change") == "-").count() > 0, "late partners retract earlier gaps"
    columns = ["stay_id", "gap_origin", "source_path", "source_row"]
    net = Counter()
    for r in changes.select(*columns, "change").collect():
        net[tuple(r[c] for c in columns)] += 1 if r.change == "+" else -1
    stored = Counter(tuple(r) for r in final._rows("stays").select(*columns).collect())
    assert +net == stored, "added minus retracted rows equal the stored gaps"


def test_files_listed_after_all_their_rows_count(spark, small_root):
    target = tempfile.mkdtemp(prefix="run-concord-stream-")
    state = tempfile.mkdtemp(prefix="run-concord-state-")
    files = spark.read.parquet(table_path(small_root, "export_files"))
    files.limit(0).write.parquet(table_path(target, "export_files"))
    for part in (0, 1):
        _deliver(spark, small_root, target, MAIN_ROW_TABLES, part)
    assert start_reconcile_stream(spark, target, state).stay_gaps().isEmpty()
    files.coalesce(1).write.mode("append").parquet(table_path(target, "export_files"))
    final = start_reconcile_stream(spark, target, state)
    assert _rows(final.stay_gaps()) == _rows(jobs.stay_gaps(spark, small_root))


def test_reports_of_a_batch_share_the_cleaned_lines(spark, small_root):
    """The rows that have arrived are read and cleaned once, not again for every report."""
    final = start_reconcile_stream(spark, small_root, tempfile.mkdtemp(prefix="run-concord-state-"))
    for name, rows in final._state(list(range(-1, final.buckets)), 0).items():
        assert rows.inputFiles() == [], f"{name} reads the arrival tables itself"


def test_arriving_rows_are_stored_without_another_copy(spark, small_root, monkeypatch):
    copied = []
    monkeypatch.setattr(reconcile, "frozen", lambda df: copied.append(set(df.columns)) or frozen(df))
    start_reconcile_stream(spark, small_root, tempfile.mkdtemp(prefix="run-concord-state-"))
    assert copied, "the batch itself is copied, as its source is read only once"
    assert not [columns for columns in copied if {"bucket", "batch_id"} <= columns]


def test_summary_reads_the_counters_once(spark):
    root = tempfile.mkdtemp(prefix="run-concord-state-")
    counters = [(b, p, 0 if p == 6 else p) for b in (0, 1) for p in range(1, 16)]
    spark.createDataFrame(counters, "bucket int, position int, value long").write.parquet(f"{root}/counters")
    summary = reconcile.ReconcileStream(spark, None, {}, root).summary()
    assert "FileScan" not in summary._jdf.queryExecution().executedPlan().toString()
    # Without admin sessions (6), no session gap (10 to 12) counts.
    assert {r.position: r.value for r in summary.collect()} == {
        p: 0 if p in (6, 10, 11, 12) else 2 * p for p in range(1, 16)}


def test_lines_without_key_and_repeated_lines_end_equal_to_batch(spark, small_root):
    """The rows are altered for the test: some lose their stay number, some come twice."""
    target = tempfile.mkdtemp(prefix="run-concord-stream-")
    spark.read.parquet(table_path(small_root, "export_files")).write.parquet(table_path(target, "export_files"))
    for name in MAIN_ROW_TABLES:
        rows = spark.read.parquet(table_path(small_root, name)).withColumn(
            "stay_id", F.when(F.col("source_row") % 7 != 0, F.col("stay_id")))
        rows.unionByName(rows.where("source_row % 5 = 0")).write.parquet(table_path(target, name))
    final = start_reconcile_stream(spark, target, tempfile.mkdtemp(prefix="run-concord-state-"))
    assert _rows(final.stay_gaps()) == _rows(jobs.stay_gaps(spark, target))
    assert _rows(final.session_gaps()) == _rows(jobs.session_gaps(spark, target))
    assert _rows(final.summary()) == _rows(jobs.reconciliation_summary(spark, target))


def test_volume_stream_restarts_without_double_counting(spark, small_root):
    target = tempfile.mkdtemp(prefix="run-concord-stream-")
    state = tempfile.mkdtemp(prefix="run-concord-state-")
    _deliver(spark, small_root, target, ROW_TABLES, 1)
    input_volumes_stream(spark, target, state)
    _deliver(spark, small_root, target, ROW_TABLES, 0)
    final = input_volumes_stream(spark, target, state)
    assert _rows(final) == _rows(jobs.input_volumes(spark, small_root))


def test_three_way_stream_restarts_and_ends_equal_to_batch(spark, small_root):
    from concord.streaming.aggregates import three_way_status_stream
    from concord.plans import reports as R
    from concord.plans.prepare import load_three_way_rows
    tables = ("admin_visits", "clinical_documents", "procedure_acts")
    target = tempfile.mkdtemp(prefix="run-concord-stream-")
    state = tempfile.mkdtemp(prefix="run-concord-state-")
    spark.read.parquet(table_path(small_root, "export_files")).write.parquet(table_path(target, "export_files"))
    _deliver(spark, small_root, target, tables, 0)
    three_way_status_stream(spark, target, state)
    _deliver(spark, small_root, target, tables, 1)
    final = three_way_status_stream(spark, target, state)
    assert _rows(final) == _rows(R.three_way_status(load_three_way_rows(spark, small_root)))


def test_manifest_watch_handles_a_relisted_file_once(spark, small_root):
    from concord.streaming.aggregates import manifest_watch
    target = tempfile.mkdtemp(prefix="run-concord-stream-")
    state = tempfile.mkdtemp(prefix="run-concord-state-")
    files = spark.read.parquet(table_path(small_root, "export_files"))
    files.where(F.col("file_id") % 2 == 0).coalesce(1).write.parquet(table_path(target, "export_files"))
    manifest_watch(spark, target, state)
    files.coalesce(1).write.mode("append").parquet(table_path(target, "export_files"))
    final = manifest_watch(spark, target, state)
    expected = jobs.header_check(spark, small_root)
    def key(r):
        return (r.family, r.path, r.passes, tuple(r.missing), tuple(r.found))
    assert Counter(map(key, final.collect())) == Counter(map(key, expected.collect()))
