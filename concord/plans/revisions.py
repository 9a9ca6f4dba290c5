"""Revising each folder's gap reports with what other deliveries brought.

A line can miss its delivery and come with another one.  The folder that
lacked it then reports a gap that is none.  Once all folders are at hand,
such gaps are settled and leave the folder's reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord import config as C
from concord.plans import reports as R
from concord.plans.prepare import MainInputs
from concord.plans.runs import DISPLAYS, render_by_folder
from concord.session import ensure_checkpoint_dir
from concord.sources.report_store import ReportStore


def _day_of(report: str) -> Column:
    """The day on which lines must agree, too: none for stays."""
    return F.col("visit_date") if report == "session_gaps" else F.lit(None).cast("date")


def matching_folders(inputs: MainInputs) -> DataFrame:
    """For every stay, and every day of a session stay, the first folder that holds it, per system.

    Folders are in order of their last path segment, the delivery date.
    ``gap_origin`` is the label of the gaps that the folder's line settles.
    """
    def held(lines: DataFrame | None, report: str, gap_origin: str) -> DataFrame | None:
        return None if lines is None else lines.where(F.col("stay_id").isNotNull()).select(
            F.lit(report).alias("report"), F.lit(gap_origin).alias("gap_origin"), "stay_id",
            _day_of(report).alias("visit_day"), "folder")

    parts = [held(inputs.clinical_stay_lines, "stay_gaps", C.MISSING_IN_CLINICAL),
             held(inputs.clinical_sessions, "session_gaps", C.MISSING_IN_CLINICAL),
             held(inputs.admin_stays, "stay_gaps", C.MISSING_IN_ADMIN),
             held(inputs.admin_sessions, "session_gaps", C.MISSING_IN_ADMIN)]
    lines = None
    for part in parts:
        if part is not None:
            lines = part if lines is None else lines.unionByName(part)
    delivery = F.struct(F.substring_index("folder", "/", -1).alias("date"), "folder")
    return lines.groupBy("report", "gap_origin", "stay_id", "visit_day").agg(F.min(delivery)["folder"].alias("settled_by"))


def settle(gaps: DataFrame, report: str, holders: DataFrame) -> DataFrame:
    """Add ``settled_by`` to a folder gap report: the folder that holds the missing line, or null."""
    found = holders.where(F.col("report") == report).select(
        F.col("gap_origin").alias("_origin"), F.col("stay_id").alias("_stay"), F.col("visit_day").alias("_day"), "settled_by")
    return gaps.join(found, (F.col("gap_origin") == F.col("_origin")) & (F.col("stay_id") == F.col("_stay"))
                     & _day_of(report).eqNullSafe(F.col("_day")), "left").drop("_origin", "_stay", "_day")


def revise_folder_reports(inputs: MainInputs, run_date: dt.date, out_root: str) -> DataFrame:
    """Write every folder's gap reports, replace them by revised ones and return each first row's fate.

    Returns (folder, report, stay_id, day, gap_origin, settled_by), one row
    per row of the first reports; the revised reports hold those without
    ``settled_by``.  Reports are kept in a ``ReportStore``: readers see a
    folder's first or its revised reports, and a run that was stopped redoes
    only the folders that it had not finished.
    """
    spark = inputs.clinical_lines.sparkSession
    ensure_checkpoint_dir(spark)
    inputs = inputs.scoped(("folder",)).materialized()
    holders = matching_folders(inputs)
    stays = settle(R.stay_gaps(inputs), "stay_gaps", holders).checkpoint()
    sessions = settle(R.session_gaps(inputs), "session_gaps", holders).checkpoint()
    reports = {C.STAY_GAPS_STEM: stays, C.SESSION_GAPS_STEM: sessions}

    store = ReportStore(spark, out_root, run_date)
    run = store.begin()
    for times, revised in ((1, False), (2, True)):
        todo = inputs.scope_values.join(store.done(run, times), "folder", "left_anti").checkpoint()
        if todo.isEmpty():
            continue
        store.publish(run, todo, {
            stem: render_by_folder((gaps.where("settled_by IS NULL") if revised else gaps).join(F.broadcast(todo), "folder", "left_semi"),
                                   DISPLAYS[stem])
            for stem, gaps in reports.items()})
    store.end(run)

    columns = ("gap_origin", "settled_by")
    return stays.select("folder", F.lit("stay_gaps").alias("report"), "stay_id", F.col("admit_date").alias("day"), *columns) \
        .unionByName(sessions.select("folder", F.lit("session_gaps").alias("report"), "stay_id",
                                     F.col("visit_date").alias("day"), *columns))
