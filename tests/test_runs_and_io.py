"""Runs that write, delivery-format round trips, the gap register, components and profiles."""

import datetime as dt
import io
import tempfile
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from concord import config as C
from concord import jobs
from concord.operators.components import component_summary, connected_components
from concord.plans.register import merge_run, REGISTER_SCHEMA
from concord.sources.tables import  read_table


def _scratch():
    return tempfile.mkdtemp(prefix="run-concord-test-")


def test_register_merge_inserts_refreshes_and_closes(spark):
    register = spark.createDataFrame([], REGISTER_SCHEMA)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    run1 = spark.createDataFrame([("stay_gaps", "1", None, "g", 1), ("stay_gaps", None, None, "g", 2)],
                                 "report string, stay_id string, day date, gap_origin string, n long")
    after1 = merge_run(register, run1, d1)
    run2 = spark.createDataFrame([("stay_gaps", None, None, "g", 3)],
                                 "report string, stay_id string, day date, gap_origin string, n long")
    after2 = {r.stay_id: r for r in merge_run(after1, run2, d2).collect()}
    assert after2["1"].closed_on == d2 and after2["1"].last_seen == d1 and after2["1"].occurrences == 1
    assert after2[None].first_seen == d1 and after2[None].last_seen == d2 and after2[None].closed_on is None
    assert after2[None].occurrences == 3


def test_incremental_register_equals_full_recomputation_and_reruns_are_no_ops(spark, small_root):
    from concord.plans import register as G
    files = read_table(spark, small_root, "export_files")
    t = {n: read_table(spark, small_root, n) for n in ("clinical_export", "admin_stays", "admin_sessions")}
    expected = spark.createDataFrame([], REGISTER_SCHEMA)
    for d in G.run_dates(files):
        full = G.gap_keys(files, t["clinical_export"], t["admin_stays"], t["admin_sessions"], d)
        expected = merge_run(expected, full, d).checkpoint()
    root = _scratch()
    got = G.maintain_register(spark, files, t["clinical_export"], t["admin_stays"], t["admin_sessions"], root)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    again = G.maintain_register(spark, files, t["clinical_export"], t["admin_stays"], t["admin_sessions"], root)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, expected.collect()))


def test_gaps_follow_from_the_number_of_lines_of_each_system(spark):
    from concord.plans.register import counted_gap_keys
    day = dt.date(2024, 1, 1)
    rows = [("stay_gaps", "1", None, 2, 0), ("stay_gaps", "2", None, 0, 1), ("stay_gaps", "2", None, 0, 1),
            ("stay_gaps", "3", None, 1, 0), ("stay_gaps", "3", None, 0, 1), ("stay_gaps", None, None, 3, 2),
            ("session_gaps", "1", day, 2, 0), ("session_gaps", "1", None, 0, 4)]
    lines = spark.createDataFrame(rows, "report string, stay_id string, day date, clinical long, admin long")
    stays = {("stay_gaps", "1", None, C.MISSING_IN_ADMIN, 1), ("stay_gaps", "2", None, C.MISSING_IN_CLINICAL, 2),
             ("stay_gaps", None, None, C.MISSING_IN_ADMIN, 1), ("stay_gaps", None, None, C.MISSING_IN_CLINICAL, 2)}
    late = ("session_gaps", "1", None, C.MISSING_IN_CLINICAL, 4)
    lone = ("session_gaps", "1", day, C.MISSING_IN_ADMIN, 2)
    assert set(map(tuple, counted_gap_keys(lines, ["stay_gaps"]).collect())) == stays | {late}
    assert set(map(tuple, counted_gap_keys(lines, ["stay_gaps", "session_gaps"]).collect())) == stays | {late, lone}


def test_components_match_a_brute_force_union(spark):
    # Patients 1-2 share stay a, 2-3 share b; 4 alone; 5-6 share c and d.
    edges = spark.createDataFrame([("1", "a"), ("2", "a"), ("2", "b"), ("3", "b"), ("4", "e"),
                                   ("5", "c"), ("6", "c"), ("6", "d"), ("5", "d"), (None, "a"), ("7", None)],
                                  "patient_id string, stay_id string")
    clean = edges.where(F.col("patient_id").isNotNull() & F.col("stay_id").isNotNull())
    got = {r.patient_id: (r.component, r.size, r.stays)
           for r in component_summary(clean, connected_components(clean, "patient_id", "stay_id"),
                                      "patient_id", "stay_id").collect()}
    assert got == {"1": ("1", 3, 2), "2": ("1", 3, 2), "3": ("1", 3, 2), "4": ("4", 1, 1),
                   "5": ("5", 2, 2), "6": ("5", 2, 2)}


def test_distinct_stay_estimates_are_within_two_percent(spark, small_root):
    approx = {(r.source_table, r.folder): r.distinct_stays for r in jobs.approx_distinct_stays(spark, small_root)
              .collect()}
    exact = jobs.trim_keys(spark, small_root)  # touch the cleaning path once more
    assert exact.count() > 0
    clinical = read_table(spark, small_root, "clinical_export")
    from concord.functions.keys import trim_key
    from concord.functions.paths import folder_of
    for r in clinical.groupBy(folder_of("source_path").alias("f")).agg(
            F.count_distinct(trim_key("stay_id")).alias("n")).collect():
        assert abs(approx[("clinical_export", r.f)] - r.n) <= 0.02 * r.n


def test_heavy_units_hold_every_unit_above_two_percent(spark, small_root):
    clinical = read_table(spark, small_root, "clinical_export")
    from concord.functions.keys import trim_key
    total = clinical.count()
    exact = {r.u: r.n for r in clinical.groupBy(trim_key("unit").alias("u")).agg(F.count(F.lit(1)).alias("n"))
             .collect()}
    got = {r.unit: r.est_lines for r in jobs.approx_heavy_units(spark, small_root).collect()}
    for unit, n in exact.items():
        if n >= 0.02 * total:
            assert unit in got and abs(got[unit] - n) <= 0.05 * n
        if n < 0.01 * total:
            assert unit not in got


def test_display_layouts_render_headers_and_day_text(spark, small_root):
    shown = jobs.stay_gaps_display(spark, small_root)
    assert shown.columns == ["NDA", "Nom", "Prénom", "Date Naissance", "Date entrée", "Date sortie",
                             "Origine de l'écart", "Exclu", "Comm. codif. in", "Comm. ctrl. DIM"]
    days = [r[0] for r in shown.select("`Date entrée`").where("`Date entrée` IS NOT NULL").limit(20).collect()]
    assert days and all(len(d) == 10 and d[2] == "/" and d[5] == "/" for d in days)
    assert jobs.missing_discharge_display(spark, small_root).columns[3] == "Date naissance"
    assert "Date de venue" in jobs.session_gaps_display(spark, small_root).columns


def test_command_line_writes_a_job_result(spark, small_root):
    from concord.__main__ import main
    out = _scratch() + "/units"
    main(["approx_heavy_units", small_root, "--out", out, "--format", "csv"])
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["unit", "est_lines", "share"] and written.count() > 0
