"""Value-level rules of the key, name and date cleaning functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from concord.functions import (
    date_form, normalize_day, pad_key, parse_timestamp, split_name, strip_key_prefix, trim_key,
    with_days, with_timestamps,
)


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_trim_key_strips_every_kind_of_white_space(spark):
    values = [" 123\t", "123 ", "\u001c12\u001f", " x y　", "  ", None, "a\nb"]
    got = [r.k for r in _one_column(spark, values).select(trim_key("s").alias("k")).collect()]
    assert got == ["123", "123", "12", "x y", "", None, "a\nb"]


def test_trim_key_is_idempotent(spark):
    df = _one_column(spark, [" \t 7  ", "x"])
    once = [r.k for r in df.select(trim_key("s").alias("k")).collect()]
    twice = [r.k for r in df.select(trim_key(trim_key("s")).alias("k")).collect()]
    assert once == twice


def test_strip_key_prefix_removes_one_leading_capital_and_space(spark):
    values = ["H 12", "H  12", "H\t12", " H 12", "h 12", "H12", "HH 12", "12 ", None]
    got = [r.k for r in _one_column(spark, values).select(strip_key_prefix("s").alias("k")).collect()]
    assert got == ["12", "12", "12", "H 12", "h 12", "H12", "HH 12", "12", None]


def test_pad_key_pads_without_truncating(spark):
    values = ["0010001", "10001", "12345678901", "-12", "", " 42 ", "+5"]
    got = [r.k for r in _one_column(spark, values).select(pad_key("s").alias("k")).collect()]
    assert got == ["0000010001", "0000010001", "12345678901", "-000000012", "0000000000", "0000000042",
                   "+000000005"]


def test_split_name_on_first_slash_only(spark):
    last, first = split_name("s")
    rows = _one_column(spark, ["A/B/C", "A/", "A", "A /B ", None]).select(
        last.alias("l"), first.alias("f")).collect()
    assert [(r.l, r.f) for r in rows] == [("A", "B/C"), ("A", ""), ("A", None), ("A ", "B "), (None, None)]


def test_split_name_never_fails_without_any_slash(spark):
    last, first = split_name("s")
    rows = _one_column(spark, ["A", "B"]).select(last.alias("l"), first.alias("f")).collect()
    assert [(r.l, r.f) for r in rows] == [("A", None), ("B", None)]


DAY_CASES = [
    ("45966.0", dt.date(2025, 11, 5), "serial"),
    ("45966.99", dt.date(2025, 11, 5), "serial"),
    ("2025", dt.date(1905, 7, 17), "serial"),
    ("1", None, "unreadable"),
    ("110000", None, "unreadable"),
    ("12d", None, "unreadable"),
    ("5/11/2025", dt.date(2025, 11, 5), "d/M/yyyy"),
    ("05/11/2025 09:12", dt.date(2025, 11, 5), "d/M/yyyy"),
    ("05.11.2025", dt.date(2025, 11, 5), "d/M/yyyy"),
    ("05/11/25", dt.date(2025, 11, 5), "d/M/yy"),
    ("20251105", dt.date(2025, 11, 5), "yyyyMMdd"),
    ("11/25/2025", dt.date(2025, 11, 25), "M/d/yyyy"),
    ("31/02/2025", None, "unreadable"),
    ("5 Nov 2025", None, "unreadable"),
    ("2025-11-05", dt.date(2025, 11, 5), "yyyy/M/d"),
    ("2025-11-05 00:00:00", dt.date(2025, 11, 5), "yyyy/M/d"),
    ("2025-11-05T10:00:00", dt.date(2025, 11, 5), "yyyy/M/d"),
    (" NaT ", None, "token"),
    ("None", None, "token"),
    (" ", None, "token"),
    (None, None, "null"),
    ("29/02/2024", dt.date(2024, 2, 29), "d/M/yyyy"),
    ("29/02/2023", None, "unreadable"),
]


@pytest.mark.parametrize("staged", [False, True])
def test_day_reading_rules(spark, staged):
    df = _one_column(spark, [v for v, _, _ in DAY_CASES])
    if staged:
        out = with_days(df, {"day": "s"}, {"form": "s"})
    else:
        out = df.select("s", normalize_day("s").alias("day"), date_form("s").alias("form"))
    got = [(r.day, r.form) for r in out.collect()]
    assert got == [(d, f) for _, d, f in DAY_CASES]


TS_CASES = [
    ("01/05/2024", dt.datetime(2024, 5, 1)),
    ("2024-05-01 14:30:00", dt.datetime(2024, 5, 1, 14, 30)),
    ("2024-05-01T14:30:00", dt.datetime(2024, 5, 1, 14, 30)),
    ("01/05/2024 14:30", dt.datetime(2024, 5, 1, 14, 30)),
    ("11/25/2024 10:00", dt.datetime(2024, 11, 25, 10, 0)),
    ("2024-02-30", None),
    ("2024-05-01 25:00", None),
    ("2024-05-01 10:00:60", None),
    ("2024-05-01 10:00:30.25", dt.datetime(2024, 5, 1, 10, 0, 30, 250000)),
    ("nan", None),
    (" 2024/5/1 ", dt.datetime(2024, 5, 1)),
    ("01.05.2024", dt.datetime(2024, 5, 1)),
    ("junk", None),
    (None, None),
]


@pytest.mark.parametrize("staged", [False, True])
def test_timestamp_reading_rules(spark, staged):
    df = _one_column(spark, [v for v, _ in TS_CASES])
    if staged:
        out = with_timestamps(df, {"ts": "s"})
    else:
        out = df.select("s", parse_timestamp("s").alias("ts"))
    assert [r.ts for r in out.collect()] == [t for _, t in TS_CASES]
    assert str(out.schema["ts"].dataType) == "TimestampNTZType()"


def test_staged_day_reading_has_no_python_and_one_stage(spark):
    df = with_days(_one_column(spark, ["05/11/2025"]), {"day": "s"})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEval" not in plan
    assert df.select(F.col("day")).first().day == dt.date(2025, 11, 5)
