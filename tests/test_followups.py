"""Shifted sessions, conflicting details and unbilled value on made-up rows, and against reference SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from concord import jobs
from concord.plans import reports_sql as Q
from concord.plans.followups import conflicting_details, shifted_sessions, unbilled_value
from concord.plans.prepare import prepare_main_inputs
from tests.oracle import assert_same

HEXA, ORBIS = "Manquant dans Hexagone", "Manquant dans Orbis"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_neighbouring_days_of_the_two_systems_pair_in_order(spark):
    gaps = [("a", day(10), HEXA), ("a", day(11), ORBIS), ("a", day(12), HEXA), ("a", day(13), ORBIS),  # two pairs
            ("b", day(1), ORBIS), ("b", day(2), HEXA), ("b", day(2), HEXA), ("b", day(3), ORBIS),  # one pair, one left
            ("c", day(1), HEXA), ("c", day(2), HEXA), ("c", day(4), ORBIS),
            ("", day(1), HEXA), ("", day(2), ORBIS), (None, day(1), HEXA), (None, day(2), ORBIS), ("d", None, HEXA)]
    result = shifted_sessions(spark.createDataFrame(gaps, "stay_id string, visit_date date, gap_origin string"))
    expected = {("a", day(10), day(11), "Décalée", 2), ("a", day(12), day(13), "Décalée", 2),
                ("b", day(2), day(1), "Décalée", 3), ("b", None, day(3), ORBIS, 1),
                ("c", day(1), None, HEXA, 1), ("c", day(2), None, HEXA, 1), ("c", None, day(4), ORBIS, 1),
                ("", day(1), None, HEXA, 1), ("", None, day(2), ORBIS, 1), (None, day(1), None, HEXA, 1),
                (None, None, day(2), ORBIS, 1), ("d", None, None, HEXA, 1)}
    rows = [tuple(r) for r in result.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


CLINICAL = ("source_path", "source_row", "stay_id", "admit_date", "discharge_date", "visit_date", "last_name", "first_name",
            "birth_date", "unit", "ghs_value", "excluded", "coding_comment", "review_comment")
STAYS = ("source_path", "source_row", "stay_id", "full_name", "birth_date", "admit_date", "discharge_date")
SESSIONS = ("source_path", "source_row", "stay_id", "full_name", "birth_date", "visit_date")


def inputs(spark, clinical, stays, sessions=()):
    from concord.config import REQUIRED_COLUMNS
    files = [(f"/main/{name}.xlsx", "/main", f"{name}.xlsx", list(REQUIRED_COLUMNS[family]) + extra)
             for name, family, extra in (("orbis", "clinical", ["Entrée le"]), ("hospit", "admin_stays", []),
                                         ("chimio", "admin_sessions", []))]

    def table(columns, rows, name):
        full = [tuple({"source_path": f"/main/{name}.xlsx", "source_row": i, **row}.get(c) for c in columns)
                for i, row in enumerate(rows, 1)]
        return spark.createDataFrame(full, ", ".join(f"{c} {'long' if c == 'source_row' else 'string'}" for c in columns))

    return prepare_main_inputs(
        spark.createDataFrame(files, "path string, folder string, file_name string, header array<string>"),
        table(CLINICAL, clinical, "orbis"), table(STAYS, stays, "hospit"), table(SESSIONS, sessions, "chimio"))


def test_only_values_that_both_sides_hold_can_conflict(spark):
    clinical = [dict(stay_id=" 1", last_name="Durand ", first_name="Zoé", birth_date="1950-02-01", admit_date="03/01/2024",
                     discharge_date=None), dict(stay_id="1", last_name="other, later line")]
    stays = [dict(stay_id="H 1", full_name="DURAND/Zoe", birth_date="01/02/1950", admit_date="2024-01-03 10:00:00",
                  discharge_date="05/01/2024"),
             dict(stay_id="H 1", full_name="DUPONT", birth_date="32/02/1950", admit_date="04/01/2024")]
    found = {tuple(r) for r in conflicting_details(inputs(spark, clinical, stays)).collect()}
    path = "/main/hospit.xlsx"
    assert found == {("1", "first_name", "Zoé", "Zoe", path, 1), ("1", "last_name", "Durand", "DUPONT", path, 2),
                     ("1", "admit_date", "2024-01-03", "2024-01-04", path, 2)}


def test_each_gap_is_valued_once(spark):
    stay = dict(stay_id="1", unit=" 3110", ghs_value="1 234,5")
    session = dict(stay_id="2", unit="1400", visit_date="05/01/2024", ghs_value="10.25")
    undated = dict(stay_id="2", unit="1400", ghs_value="1,234")
    clinical = [stay, stay | dict(ghs_value="9"), dict(stay_id="3", unit=None, ghs_value="-4"), dict(stay_id="8", ghs_value="5"),
                session, session | dict(ghs_value="99"), undated, undated | dict(source_row=7)]
    result = unbilled_value(inputs(spark, clinical, [dict(stay_id="H 8")], [dict(stay_id="9", visit_date="01/01/2024")]))
    assert {tuple(r) for r in result.collect()} == {
        ("stay_gaps", "3110", 1, 1, Decimal("1234.50")), ("stay_gaps", None, 1, 0, Decimal("0.00")),
        ("session_gaps", "1400", 2, 1, Decimal("10.25"))}


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
@pytest.mark.parametrize("job, sql", [
    (jobs.shifted_sessions, Q.SHIFTED_SESSIONS_SQL), (jobs.conflicting_stay_details, Q.CONFLICTING_STAY_DETAILS_SQL),
    (jobs.unbilled_value, Q.UNBILLED_VALUE_SQL)], ids=["shifted", "conflicting", "unbilled"])
def test_follow_ups_agree_with_their_sql(spark, request, job, sql, scale):
    root = request.getfixturevalue(scale)
    result = job(spark, root)
    assert_same(result, root, sql)
    assert result.count() > 0
