"""The reconciliation reports against reference SQL run in DuckDB, and their laws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from concord import config as C
from concord.operators.ordering import with_position
from concord.plans import reports as R
from concord.plans import reports_sql as Q
from concord.plans.prepare import load_main_inputs, load_three_way_rows, prepare_main_inputs
from concord.sources.tables import MANIFEST_TABLE, TRIPLE_ROW_TABLES, read_table, table_path
from tests.conftest import data_root
from tests.oracle import assert_same

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_stay_gaps_match_reference_sql(spark, scale):
    root = data_root(scale)
    assert_same(R.stay_gaps(load_main_inputs(spark, root)), root, Q.STAY_GAPS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_session_gaps_match_reference_sql(spark, scale):
    root = data_root(scale)
    assert_same(R.session_gaps(load_main_inputs(spark, root)), root, Q.SESSION_GAPS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_missing_discharge_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert_same(R.missing_discharge(load_main_inputs(spark, root)), root, Q.MISSING_DISCHARGE_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_summary_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert_same(R.reconciliation_summary(load_main_inputs(spark, root)), root, Q.RECONCILIATION_SUMMARY_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_three_way_status_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert_same(R.three_way_status(load_three_way_rows(spark, root)), root, Q.THREE_WAY_STATUS_SQL)


def test_three_way_reports_count_rows_of_unlisted_files(spark, small_root, tmp_path):
    tables = [read_table(spark, small_root, name) for name in TRIPLE_ROW_TABLES]
    for name, table in zip(TRIPLE_ROW_TABLES, tables):
        table.write.parquet(table_path(str(tmp_path), name))
    read_table(spark, small_root, MANIFEST_TABLE).limit(0).write.parquet(table_path(str(tmp_path), MANIFEST_TABLE))
    counted = R.earliest_per_key(load_three_way_rows(spark, str(tmp_path))).agg(F.sum("row_count")).first()[0]
    assert counted == sum(table.count() for table in tables)
    assert load_three_way_rows(spark, str(tmp_path), listed_only=True).count() == 0


def test_lone_presence_rows_are_exactly_the_stay_gaps(spark, small_root):
    inputs = load_main_inputs(spark, small_root)
    lone = R.stay_presence(inputs).where(F.col("presence") != "both")
    gaps = R.stay_gap_rows(inputs)
    assert lone.count() == gaps.count()
    left = lone.where(F.col("presence") == "left_only").count()
    assert left == gaps.where(F.col("gap_origin") == C.MISSING_IN_ADMIN).count()


def test_lone_session_presence_rows_are_exactly_the_session_gaps(spark, small_root):
    inputs = load_main_inputs(spark, small_root)
    lone = R.session_presence(inputs).where(F.col("presence") != "both")
    assert lone.count() == R.session_gap_rows(inputs).count()


def test_clinical_stays_against_themselves_leave_only_null_keys(spark, small_root):
    inputs = load_main_inputs(spark, small_root)
    stays = inputs.clinical_stays
    mirrored = stays.select("folder", "source_path", "source_row", "source_file", "stay_id", "last_name",
                            "first_name", "birth_date", "admit_date", "discharge_date",
                            F.col("admit_date_raw"), F.col("discharge_date_raw"))
    swapped = inputs.__class__(clinical_lines=inputs.clinical_lines, admin_stays=mirrored,
                               admin_sessions=inputs.admin_sessions, scope_values=inputs.scope_values)
    gaps = R.stay_gap_rows(swapped)
    assert gaps.where(F.col("stay_id").isNotNull()).count() == 0


def test_summary_classes_add_up_to_totals(spark, small_root):
    rows = {r.position: r.value for r in R.reconciliation_summary(load_main_inputs(spark, small_root)).collect()}
    assert rows[7] == rows[8] + rows[9]
    assert rows[10] == rows[11] + rows[12]
    assert rows[13] == rows[14] + rows[15]
    assert rows[1] >= rows[2] >= rows[3]


def test_skipped_admin_sessions_give_empty_session_report(spark, small_root):
    inputs = load_main_inputs(spark, small_root, skip=("admin_sessions",))
    assert R.session_gaps(inputs).count() == 0
    counters = {r.position: r.value for r in R.reconciliation_summary(inputs).collect()}
    assert counters[6] == 0 and counters[10] == 0 and counters[4] > 0


def test_zero_row_admin_family_behaves_like_a_skipped_one(spark, small_root):
    files = read_table(spark, small_root, "export_files")
    clinical = read_table(spark, small_root, "clinical_export")
    empty_admin = read_table(spark, small_root, "admin_stays").where(F.lit(False))
    inputs = prepare_main_inputs(files, clinical, empty_admin, read_table(spark, small_root, "admin_sessions"))
    assert R.stay_gaps(inputs).count() == 0
    assert R.missing_discharge(inputs).count() == 0


def test_repartitioning_inputs_changes_nothing(spark, small_root):
    files = read_table(spark, small_root, "export_files")
    tables = {t: read_table(spark, small_root, t) for t in ("clinical_export", "admin_stays", "admin_sessions")}
    base = prepare_main_inputs(files, *tables.values())
    shuffled = prepare_main_inputs(files, *[t.repartition(7, "source_row") for t in tables.values()])
    a = Counter(map(tuple, R.stay_gaps(base).collect()))
    b = Counter(map(tuple, R.stay_gaps(shuffled).collect()))
    assert a == b


def test_positions_equal_a_single_window_ranking(spark):
    rows = [(i % 7, f"k{i % 13}", i) for i in range(500)] + [(None, None, 1000), (None, "z", 1001)]
    df = spark.createDataFrame(rows, "d int, k string, r int").repartition(5)
    order = [F.col("d").desc_nulls_last(), F.col("k").asc_nulls_last(), F.col("r").asc_nulls_last()]
    got = {r.r: r.position for r in with_position(df, order).collect()}
    expected = sorted(rows, key=lambda x: (x[0] is None, -(x[0] or 0), x[1] is None, x[1] or "", x[2]))
    assert got == {row[2]: i + 1 for i, row in enumerate(expected)}


def test_positions_restart_within_groups(spark):
    rows = [("a", 3), ("a", 1), ("b", 2), ("b", 5), ("b", 4), ("c", 9)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {(r.g, r.v): r.position for r in with_position(df, [F.col("v").asc()], within=("g",)).collect()}
    assert got == {("a", 1): 1, ("a", 3): 2, ("b", 2): 1, ("b", 4): 2, ("b", 5): 3, ("c", 9): 1}


def test_per_folder_stays_are_reconciled_within_their_folder(spark, small_root):
    per_folder = R.stay_gaps(load_main_inputs(spark, small_root, scope=("folder",)))
    assert per_folder.groupBy("folder").agg(F.min("position").alias("p")).where("p <> 1").count() == 0
    whole = R.stay_gaps(load_main_inputs(spark, small_root))
    assert per_folder.count() >= whole.count()


def test_skipped_admin_stays_give_empty_stay_reports(spark, small_root):
    inputs = load_main_inputs(spark, small_root, skip=("admin_stays",))
    assert R.stay_gaps(inputs).count() == 0 and R.missing_discharge(inputs).count() == 0
    counters = {r.position: r.value for r in R.reconciliation_summary(inputs).collect()}
    assert counters[5] == 0 and counters[7] == 0 and counters[13] == 0
    assert counters[3] > 0 and counters[10] == R.session_gaps(inputs).count()
