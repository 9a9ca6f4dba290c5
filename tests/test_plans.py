"""Physical plan properties that matter at scale."""

import contextlib
import io
import re

from concord.plans import reports as R
from concord.plans.prepare import load_main_inputs


def _formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_unit_exclusion_reaches_the_clinical_scan(spark, small_root):
    plan = _formatted(R.stay_gap_rows(load_main_inputs(spark, small_root)))
    assert "Or(IsNull(unit),Not(StringContains(unit,1402)))" in plan


def test_key_only_branches_read_only_their_columns(spark, small_root):
    plan = _formatted(R.stay_gap_rows(load_main_inputs(spark, small_root)))
    assert "ReadSchema: struct<stay_id:string,source_path:string>" in plan


def test_reports_run_without_python_or_cartesian_products(spark, small_root):
    inputs = load_main_inputs(spark, small_root)
    for rows in (R.stay_gap_rows(inputs), R.session_gap_rows(inputs), R.missing_discharge_rows(inputs)):
        plan = _formatted(rows)
        for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert op not in plan


def test_first_line_per_stay_limits_groups_before_the_shuffle(spark, small_root):
    plan = _formatted(load_main_inputs(spark, small_root).clinical_stays)
    assert plan.count("WindowGroupLimit") >= 2


def test_rows_meet_the_manifest_without_being_sent_round(spark, small_root):
    inputs = load_main_inputs(spark, small_root)
    for rows in (inputs.clinical_lines, inputs.admin_stays, inputs.admin_sessions):
        plan = _formatted(rows.select("stay_id"))
        assert "SortMergeJoin" not in plan and "BuildLeft" not in plan


def test_session_pairs_broadcast_file_facts_only(spark, small_root):
    plan = _formatted(R.session_presence(load_main_inputs(spark, small_root)))
    assert "BuildLeft" not in plan


def test_no_task_gathers_a_folder(spark, small_root):
    plan = _formatted(R.session_gap_rows(load_main_inputs(spark, small_root, scope=("folder",))))
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin LeftSemi" not in plan


def test_code_that_prepares_lines_is_short_enough_for_java_to_compile(spark, small_root):
    """Java interprets methods over 8,000 bytes for ever, several times as slowly."""
    inputs = load_main_inputs(spark, small_root)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans show no code before they run
    try:
        for lines in (inputs.clinical_lines, inputs.admin_stays, inputs.admin_sessions):
            out = io.StringIO()
            with contextlib.redirect_stdout(out):
                lines.select("*").explain("codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
