"""Whole stay records, doubled stays, holes in series, rule changes and revised reports."""

import datetime as dt

import pytest
from concord import jobs
from concord.operators.units import UnitRules
from concord.plans import records as RC
from concord.plans import reports_sql as Q
from concord.plans.prepare import load_main_inputs
from concord.plans.revisions import revise_folder_reports
from concord.plans.rule_changes import NEXT_UNIT_RULES, rule_change_impact
from concord.sources.versions import read_published
from tests.oracle import assert_same
from tests.test_followups import inputs


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_a_stay_takes_each_field_from_the_first_line_that_has_it(spark):
    clinical = [dict(stay_id=" 1", last_name=" ", first_name="Zoé ", admit_date="junk"),
                dict(stay_id="1", last_name="Durand", first_name="other", admit_date="03/01/2024"),
                dict(stay_id="2", discharge_date="04/01/2024"), dict(stay_id=" "), dict(stay_id=None)]
    stays = [dict(stay_id="H 1", full_name="DUPONT/Zoe", birth_date="01/02/1950", discharge_date="05/01/2024"),
             dict(stay_id="H 3", full_name="SEUL")]
    lines = RC.stay_lines(inputs(spark, clinical, stays))
    assert {tuple(r) for r in RC.consolidated_stays(lines).collect()} == {
        ("1", "Durand", "Zoé", dt.date(1950, 2, 1), day(3), day(5), "hospit.xlsx", True, True),
        ("2", None, None, None, None, day(4), "Orbis", True, False),
        ("3", "SEUL", None, None, None, None, "Aucun", False, True)}
    assert lines.where(~RC.has_number()).count() == 2


def test_stays_overlap_by_a_night_or_by_equal_dates(spark):
    born = dt.date(1950, 2, 1)
    stays = [("a", "Durand", born, 1, 5), ("b", "DURAND", born, 5, 7), ("c", "Durand", born, 4, 6), ("d", "Durand", born, 7, 7),
             ("e", "Durand", born, 7, 7), ("f", "Durand", born, 20, 19), ("g", "Martin", born, 1, 5), ("h", None, born, 1, 5),
             ("i", "Durand", born, 8, 20), ("j", "Durand", born, 10, 11), ("k", "Durand", born, 12, 13)]
    rows = [(s, last, "Zoé", b, day(x), day(y), "Orbis", True, s in "ac") for s, last, b, x, y in stays]
    found = RC.overlapping_stays(spark.createDataFrame(
        rows, "stay_id string, last_name string, first_name string, birth_date date, admit_date date, discharge_date date, "
              "discharge_source string, in_clinical boolean, in_admin boolean")).collect()
    assert sorted((r.stay_id, r.other_stay_id, r.nights, r.both_in_admin) for r in found) == [
        ("a", "c", 1, True), ("b", "c", 1, False), ("d", "e", 0, False), ("i", "j", 1, False), ("i", "k", 1, False)]


def test_a_hole_is_twice_the_usual_interval(spark):
    def visits(stay, days):
        return [dict(stay_id=stay, unit="1400", visit_date=f"{n:02}/01/2024") for n in days]
    clinical = visits("1", [1, 3, 5, 5]) + visits("2", [1, 20]) + visits("", [1, 2, 9]) + [dict(stay_id="1", unit="1400")]
    found = RC.holes_in_series(inputs(spark, clinical, [], visits("1", [5, 9, 11]))).collect()
    assert [tuple(r) for r in found] == [("1", day(5), day(9), 2.0, 1)]


def test_equal_rules_change_nothing_and_swapped_rules_swap_the_counts(spark, small_root):
    prepared = load_main_inputs(spark, small_root)
    assert rule_change_impact(prepared, UnitRules(), UnitRules()).isEmpty()
    forth = rule_change_impact(prepared).collect()
    back = rule_change_impact(prepared, NEXT_UNIT_RULES, UnitRules()).collect()
    assert forth and {(*r[:-2], r.new_rows, r.old_rows) for r in forth} == {tuple(r) for r in back}


def test_without_admin_stays_a_rule_change_adds_no_stay_gap(spark):
    clinical = [dict(stay_id="1", unit="1402"), dict(stay_id="2", unit="1048", visit_date="01/01/2024")]
    found = rule_change_impact(inputs(spark, clinical, [], [dict(stay_id="9", visit_date="01/01/2024")])).collect()
    assert [(r.report, r.stay_id, r.old_rows, r.new_rows) for r in found] == [("session_gaps", "2", 1, 0)]


def test_a_rerun_replaces_the_stay_register(spark, small_root, tmp_path):
    rows = [jobs.consolidated_stays(spark, small_root, str(tmp_path)).count() for _ in range(2)]
    assert rows[0] == rows[1] == read_published(spark, str(tmp_path), "stays").select("stay_id").distinct().count() > 0
    assert not read_published(spark, str(tmp_path), "lines_without_number").isEmpty()


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
@pytest.mark.parametrize("job, sql", [
    (jobs.consolidated_stays, Q.CONSOLIDATED_STAYS_SQL), (jobs.overlapping_stays, Q.OVERLAPPING_STAYS_SQL),
    (jobs.sessions_missing_everywhere, Q.SESSIONS_MISSING_EVERYWHERE_SQL), (jobs.rule_change_impact, Q.RULE_CHANGE_IMPACT_SQL),
    (jobs.revise_folder_reports, Q.REVISE_FOLDER_REPORTS_SQL)],
    ids=["consolidated", "overlapping", "holes", "rules", "revised"])
def test_jobs_agree_with_their_sql(spark, request, job, sql, scale):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), root, sql)
