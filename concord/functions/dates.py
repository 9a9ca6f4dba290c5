"""Reading mixed-format dates into calendar days and timestamps.

Exports mix typed-in text (``05/11/2025``, ``5.11.2025``, ``2025-11-05 09:12``),
spreadsheet serial numbers (``45966.0``) and placeholders (``NaT``).  The
functions here decide per cell, so one column may mix encodings, and give
null for anything they cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.keys import trim_key

# Text placeholders that mean "no date" once trimmed.
DATE_NULL_TOKENS: tuple[str, ...] = ("", "nan", "NaN", "NaT", "None")

# Day readings tried in order on the date part; two-digit years are 20xx.
DAY_READINGS: tuple[str, ...] = ("d/M/yyyy", "yyyy/M/d", "M/d/yyyy", "d/M/yy", "yyyyMMdd")

# Spreadsheet serial days: a plain decimal number strictly between these
# bounds counts days from 1899-12-30.
SERIAL_EPOCH = "1899-12-30"
SERIAL_LOW = 1
SERIAL_HIGH = 110000

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_CLOCK = r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?$"
_YEAR_FIRST = r"^[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}" + _CLOCK
_DAY_FIRST = r"^[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}" + _CLOCK

_COMPACT = r"^[0-9]{8}" + _CLOCK

# Every reading but M/d/yyyy at once, with the parts of a day in the order year, month, day; and M/d/yyyy.
# Text of another shape has no parts and gives "--".  There is no year 0.
_YEAR = "((?!0000)[0-9]{4})"
_OTHER = _CLOCK + "|(?s)^.*$"
_DAY = (r"^(?:([0-9]{1,2})[./-]([0-9]{1,2})[./-]((?!0000)[0-9]{4}|[0-9]{2})"
        rf"|{_YEAR}[./-]([0-9]{{1,2}})[./-]([0-9]{{1,2}})|{_YEAR}([0-9]{{2}})([0-9]{{2}}))" + _OTHER)
_DAY_PARTS = "$3$4$7-$2$5$8-$1$6$9"
_MONTH_FIRST = rf"^([0-9]{{1,2}})[./-]([0-9]{{1,2}})[./-]{_YEAR}" + _OTHER
_MONTH_FIRST_PARTS = "$3-$1-$2"


def clean_date_text(col: Column | str) -> Column:
    """Trimmed text, or null for placeholders."""
    t = trim_key(col)
    return F.when(~t.isin(*DATE_NULL_TOKENS), t)


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date for parts given as text, or null when they name no calendar day; never raises, even under ANSI mode."""
    return F.when(year != "0000", F.concat_ws("-", year, month, day).try_cast("date"))


# Day reading in stages.  Each stage only refers to the previous stage's
# outputs, so a DataFrame can hold every stage as a column and compute each
# regular expression once per cell (see ``with_days``); the Column
# functions below compose the same stages directly.

def _day_stage_parts(t: Column) -> dict[str, Column]:
    """The value as a plain decimal number, and its parts as ``year-month-day``."""
    return {"n": F.when(t.rlike(_DECIMAL), t.try_cast("double")), "p": F.regexp_replace(t, _DAY, _DAY_PARTS)}


def _day_candidates(t: Column, n: Column, p: Column) -> tuple[Column, Column, Column]:
    """The day by serial number, by ``_DAY`` and by ``_MONTH_FIRST``, in the order they are tried.

    The generated code must stay short: Java never compiles methods over 8,000 bytes.
    """
    serial = F.when((n > SERIAL_LOW) & (n < SERIAL_HIGH),
                    F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(n).cast("int")))
    full = F.when(F.substring(p, 3, 1) == "-", F.concat(F.lit("20"), p)).otherwise(p)
    return serial, full.try_cast("date"), F.regexp_replace(t, _MONTH_FIRST, _MONTH_FIRST_PARTS).try_cast("date")


def _form(raw_null: Column, t: Column, serial: Column, day: Column, month_first: Column) -> Column:
    return (F.when(raw_null, F.lit("null")).when(t.isNull(), F.lit("token")).when(serial.isNotNull(), F.lit("serial"))
            .when(day.isNull(), F.when(month_first.isNotNull(), F.lit("M/d/yyyy")).otherwise(F.lit("unreadable")))
            .when(t.rlike(_DAY_FIRST), F.lit("d/M/yyyy")).when(t.rlike(_YEAR_FIRST), F.lit("yyyy/M/d"))
            .when(t.rlike(_COMPACT), F.lit("yyyyMMdd")).otherwise(F.lit("d/M/yy")))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.get(F.transform(F.array(value), body), 0)


def _read_day(t: Column, as_form: bool, raw_null: Column | None = None) -> Column:
    stage = _day_stage_parts(t)

    def with_parts(p: Column) -> Column:
        cands = _day_candidates(t, stage["n"], p)
        return _form(raw_null, t, *cands) if as_form else F.coalesce(*cands)
    return _let(stage["p"], with_parts)


def normalize_day(col: Column | str) -> Column:
    """Calendar day of a date cell, or null when it cannot be read.

    Convenient for a few values; for tables use ``with_days``, which keeps
    each stage in whole-stage code generation.
    """
    return _let(clean_date_text(col), lambda t: _read_day(t, False))


def date_form(col: Column | str) -> Column:
    """Name of the rule that decides a date cell.

    ``null`` for a null cell, ``token`` for a placeholder, ``serial``, the first
    successful reading in ``DAY_READINGS``, else ``unreadable``.
    """
    raw = _as_col(col)
    return _let(clean_date_text(raw), lambda t: _read_day(t, True, raw.isNull()))


def with_days(df: DataFrame, days: dict[str, Column | str] | None = None,
              forms: dict[str, Column | str] | None = None) -> DataFrame:
    """Add calendar-day columns (``days``) and form columns (``forms``) read from raw text.

    Each stage of the reading is its own projection, so every regular
    expression runs once per cell and the generated code stays small.
    """
    specs = [(name, src, "day") for name, src in (days or {}).items()] + \
            [(name, src, "form") for name, src in (forms or {}).items()]
    tmp = [f"__d{i}" for i in range(len(specs))]
    # Placeholders have no day either, so only forms need to know them.
    out = df.withColumns({f"{k}_t": clean_date_text(src) if kind == "form" else trim_key(src)
                          for k, (_, src, kind) in zip(tmp, specs)}
                         | {f"{k}_z": _as_col(src).isNull() for k, (_, src, kind) in zip(tmp, specs) if kind == "form"})
    out = out.withColumns({f"{k}_{part}": expr for k in tmp
                           for part, expr in _day_stage_parts(F.col(f"{k}_t")).items()})
    results = {}
    for k, (name, _, kind) in zip(tmp, specs):
        cands = _day_candidates(*[F.col(f"{k}_{x}") for x in ("t", "n", "p")])
        results[name] = F.coalesce(*cands) if kind == "day" else _form(F.col(f"{k}_z"), F.col(f"{k}_t"), *cands)
    out = out.withColumns(results)
    return out.drop(*[c for c in out.columns if c.startswith("__d")])


def _timestamp(date: Column, hour: Column, minute: Column, second: Column) -> Column:
    """Date plus a clock time, or null when the time is out of range."""
    ok = hour.between(0, 23) & minute.between(0, 59) & (second >= 0) & (second < 60)
    return F.when(date.isNotNull() & ok,
                  F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hour, minute, second))


def _ts_stage_tokens(t: Column) -> dict[str, Column]:
    """Layout code (1 year-first, 2 day-first) and the numeric tokens of a date-time."""
    tokens = F.split(t, "[ T:./-]")
    n = [F.get(tokens, i) for i in range(7)]
    return {
        "kind": F.when(t.rlike(_YEAR_FIRST), F.lit(1)).when(t.rlike(_DAY_FIRST), F.lit(2)),
        "x": n[0], "y": n[1], "z": n[2],
        "h": F.coalesce(n[3].try_cast("int"), F.lit(0)), "mi": F.coalesce(n[4].try_cast("int"), F.lit(0)),
        "s": F.concat(F.coalesce(n[5], F.lit("0")), F.lit("."),
                      F.coalesce(F.substring(n[6], 1, 6), F.lit("0"))).try_cast("decimal(16,6)"),
    }


def _ts_final(kind: Column, x: Column, y: Column, z: Column, h: Column, mi: Column, s: Column) -> Column:
    year_first = calendar_date(x, y, z)
    day_first = F.coalesce(calendar_date(z, y, x), calendar_date(z, x, y))
    date = F.when(kind == 1, year_first).when(kind == 2, day_first)
    return _timestamp(date, h, mi, s)


def parse_timestamp(col: Column | str) -> Column:
    """Timestamp without zone of a date-time cell, keeping the time of day.

    Year-first text reads year-month-day; other text reads day-month-year,
    or month-day-year when the day-first reading is not a valid date.
    A time (``H:mm``, optional ``:ss`` and fraction) may follow after a space
    or ``T``.  Anything else, invalid dates and times included, is null.
    For tables use ``with_timestamps``.
    """
    def body(t: Column) -> Column:
        tok = _ts_stage_tokens(t)
        return _ts_final(*[tok[k] for k in ("kind", "x", "y", "z", "h", "mi", "s")])
    return _let(clean_date_text(col), body)


def with_timestamps(df: DataFrame, stamps: dict[str, Column | str]) -> DataFrame:
    """Add timestamp columns read from raw text, one projection per stage."""
    tmp = {name: f"__s{i}" for i, name in enumerate(stamps)}
    out = df.withColumns({f"{tmp[name]}_t": clean_date_text(src) for name, src in stamps.items()})
    out = out.withColumns({f"{tmp[name]}_{k}": e for name in stamps
                           for k, e in _ts_stage_tokens(F.col(f"{tmp[name]}_t")).items()})
    out = out.withColumns({name: _ts_final(*[F.col(f"{tmp[name]}_{k}") for k in ("kind", "x", "y", "z", "h", "mi", "s")])
                           for name in stamps})
    return out.drop(*[c for c in out.columns if c.startswith("__s")])


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
