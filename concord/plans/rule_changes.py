"""What a change of the unit rules would do to the gap reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord import config as C
from concord.operators.units import UnitRules, is_session_unit, kept_by_unit
from concord.plans import reports as R
from concord.plans.prepare import MainInputs

NEXT_UNIT_RULES = UnitRules(excluded=None, sessions=("1400", "1401"))

REPORT_ROW = ("report", "stay_id", "last_name", "first_name", "birth_date", "day", "discharge_date", "finding",
              "date_source", *R.NOTE_COLUMNS)


def _use(unit: Column, rules: UnitRules) -> Column:
    """What the rules do with a line: 0 leave it out, 1 compare it as a session, 2 as a stay."""
    return F.when(~kept_by_unit(unit, rules.excluded), 0).when(is_session_unit(unit, rules.sessions), 1).otherwise(2)


def _report_rows(inputs: MainInputs, everything: MainInputs) -> DataFrame:
    """Rows of the three gap reports in one form.

    ``everything`` tells whether an admin family was delivered at all:
    without it its reports are empty.
    """
    none_text, none_day = F.lit(None).cast("string"), F.lit(None).cast("date")
    stays = R.stay_gap_rows(inputs).withColumns({
        "report": F.lit("stay_gaps"), "day": F.col("admit_date"), "finding": F.col("gap_origin"), "date_source": none_text})
    discharge = R.missing_discharge_rows(inputs).withColumns({
        "report": F.lit("missing_discharge"), "day": F.col("admit_date"), "finding": F.col("found_elsewhere")})
    sessions = R.session_gap_rows(inputs).withColumns({
        "report": F.lit("session_gaps"), "day": F.col("visit_date"), "finding": F.col("gap_origin"),
        "discharge_date": none_day, "date_source": none_text})
    # Rows that only the clinical system has are gaps only where the other system delivered something.
    missing_there = F.col("finding") == C.MISSING_IN_ADMIN

    def reported(rows: DataFrame, admin: DataFrame | None) -> DataFrame:
        rows = rows.select(*REPORT_ROW)
        return R.in_scopes_with_rows(rows.where(missing_there), admin, ()).unionByName(rows.where(~missing_there))

    return reported(stays, everything.admin_stays).unionByName(reported(sessions, everything.admin_sessions)) \
        .unionByName(discharge.select(*REPORT_ROW))


def rule_change_impact(inputs: MainInputs, old: UnitRules = UnitRules(), new: UnitRules = NEXT_UNIT_RULES) -> DataFrame:
    """Report rows that two sets of unit rules give a different number of times.

    ``old_rows`` and ``new_rows`` count how often each set gives the row.
    A stay's report rows follow from its own lines alone, so only stays with
    a line that the sets treat differently are reconciled, under both sets.
    """
    unit = F.col("unit")
    moved = inputs.clinical_lines.where(_use(unit, old) != _use(unit, new)).select(F.col("stay_id").alias("_moved")).distinct()

    def touched(lines: DataFrame | None) -> DataFrame | None:
        return None if lines is None else lines.join(moved, F.col("stay_id").eqNullSafe(F.col("_moved")), "left_semi")

    some = replace(inputs.under(old), clinical_lines=touched(inputs.clinical_lines), admin_stays=touched(inputs.admin_stays),
                   admin_sessions=touched(inputs.admin_sessions), require_admin=False).materialized()
    before = _report_rows(some, inputs).withColumns({"old": F.lit(1), "new": F.lit(0)})
    after = _report_rows(some.under(new), inputs).withColumns({"old": F.lit(0), "new": F.lit(1)})
    return before.unionByName(after).groupBy(*REPORT_ROW).agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows")) \
        .where(F.col("old_rows") != F.col("new_rows"))
