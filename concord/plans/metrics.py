"""Run metrics and profiles: date coverage, input volumes, anomaly counts,
column widths, date samples and forms, gap breakdowns, unit activity.

Each metric is one or a few aggregations over prepared inputs or reports;
wide fan-in is handled with partial aggregation, and per-group top-k with a
window whose group limit runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord import config as C
from concord.functions.dates import with_days
from concord.functions.keys import trim_key
from concord.functions.paths import file_name_of
from concord.operators.units import is_session_unit, kept_by_unit
from concord.plans.prepare import MainInputs


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _date_columns(inputs: MainInputs) -> list[tuple[str, str, DataFrame, str, str]]:
    """(source, column_name, rows, typed column, raw column) for the six date checks."""
    kept = inputs.clinical_kept
    out = [("clinical", "admit_date", kept, "admit_date", "admit_date_raw"),
           ("clinical", "visit_day", kept, "visit_date", "visit_date_raw"),
           ("clinical", "discharge_date", kept, "discharge_date", "discharge_date_raw")]
    if inputs.admin_stays is not None:
        out += [("admin_stays", "admit_date", inputs.admin_stays, "admit_date", "admit_date_raw"),
                ("admin_stays", "discharge_date", inputs.admin_stays, "discharge_date", "discharge_date_raw")]
    if inputs.admin_sessions is not None:
        out += [("admin_sessions", "visit_date", inputs.admin_sessions, "visit_date", "visit_date_raw")]
    return out


def date_coverage(inputs: MainInputs) -> DataFrame:
    """Readable values against rows present for each reconciliation date column."""
    parts = []
    by_source: dict[str, tuple[DataFrame, list[str]]] = {}
    for source, name, rows, typed, _ in _date_columns(inputs):
        by_source.setdefault(source, (rows, []))[1].append((name, typed))
    for source, (rows, cols) in by_source.items():
        aggs = [F.count(F.lit(1)).alias("_total")] + [F.count(F.col(t)).alias(f"_p_{n}") for n, t in cols]
        stacked = ", ".join(f"'{n}', _p_{n}" for n, _ in cols)
        parts.append(rows.agg(*aggs).selectExpr(
            f"'{source}' as source", f"stack({len(cols)}, {stacked}) as (column_name, parsed)", "_total as total"))
    return _union(parts).select("source", "column_name", F.col("parsed").cast("long"), F.col("total").cast("long"))


def sample_dates(raw_inputs: MainInputs, n: int = 3) -> DataFrame:
    """The first ``n`` readable values of each date column in file order."""
    parts = []
    for source, name, rows, typed, raw_col in _date_columns(raw_inputs):
        parts.append(rows.where(F.col(typed).isNotNull()).select(
            F.lit(source).alias("source"), F.lit(name).alias("column_name"),
            F.col(raw_col).alias("raw"), F.col(typed).alias("day"), "source_path", "source_row"))
    w = Window.partitionBy("source", "column_name").orderBy("source_path", "source_row")
    return (_union(parts).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("source", "column_name", F.col("rank").cast("int"), "raw", "day"))


# Raw date columns of the main exports, per table.
MAIN_DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "clinical_export": ("admit_date", "discharge_date", "visit_date", "visit_end"),
    "admin_stays": ("admit_date", "discharge_date"),
    "admin_sessions": ("visit_date",),
}


def date_form_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table, date column, written form), every row counted."""
    parts = []
    for table, cols in MAIN_DATE_COLUMNS.items():
        typed = with_days(tables[table].select(*cols), forms={f"_f_{c}": c for c in cols})
        forms = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_f_{c}").alias("form")) for c in cols])
        parts.append(typed.select(F.lit(table).alias("source_table"), F.explode(forms).alias("f"))
                     .select("source_table", "f.column_name", "f.form"))
    return (_union(parts).groupBy("source_table", "column_name", "form")
            .agg(F.count(F.lit(1)).alias("value_count")))


def distinct_raw_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null raw texts of the main exports' date columns."""
    parts = [tables[t].select(F.col(c).alias("raw")) for t, cols in MAIN_DATE_COLUMNS.items() for c in cols]
    return _union(parts).where(F.col("raw").isNotNull()).distinct()


def normalize_dates(tables: dict[str, DataFrame]) -> DataFrame:
    return with_days(distinct_raw_dates(tables), {"day": "raw"})


def input_volumes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows delivered per file for every row table, repeats counted."""
    parts = [df.groupBy("source_path").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("source_table"), F.col("source_path").alias("path"),
                     file_name_of("source_path").alias("file_name"), "row_count")
             for name, df in tables.items()]
    return _union(parts)


def label_counts(rows: DataFrame, report: str, label_col: str, labels: Sequence[str],
                 other_labels: bool = False) -> DataFrame:
    """(report, label, row_count) for a total, fixed labels (zeros included) and, optionally, other labels."""
    spark = rows.sparkSession
    counts = rows.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    fixed = spark.range(1).select(F.explode(F.array(*[F.lit(l) for l in labels])).alias("label"))
    how = "full_outer" if other_labels else "left"
    per_label = (fixed.join(counts, "label", how).where(F.col("label").isNotNull())
                 .select(F.lit(report).alias("report"), "label",
                         F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("row_count")))
    total = rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(report).alias("report"), F.lit("total").alias("label"), F.col("row_count").cast("long"))
    return total.unionByName(per_label)


def column_widths(reports: dict[str, DataFrame], pad: int = C.WIDTH_PADDING, cap: int = C.WIDTH_CAP) -> DataFrame:
    """Display width per column: longest text (header included) plus ``pad``, capped at ``cap``."""
    parts = []
    for name, display in reports.items():
        cols = [c for c in display.columns if c != "_position"]
        aggs = [F.max(F.length(F.col(f"`{c}`").cast("string"))).alias(f"_m{i}") for i, c in enumerate(cols)]
        stacked = ", ".join(f"{i}, {_sql_literal(c)}, _m{i}" for i, c in enumerate(cols))
        parts.append(display.agg(*aggs).selectExpr(
            f"'{name}' as report", f"stack({len(cols)}, {stacked}) as (_i, column_name, _m)"))
    out = _union(parts)
    longest = F.greatest(F.length("column_name"), F.coalesce(F.col("_m"), F.lit(0)))
    return out.select("report", "column_name", longest.cast("int").alias("longest"),
                      F.least(F.lit(cap), longest + pad).cast("int").alias("width"), "_i")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def gaps_by_source_file(stay_rows: DataFrame, session_rows: DataFrame) -> DataFrame:
    """Gap rows per (report, gap origin, delivering file)."""
    parts = [rows.select(F.lit(report).alias("report"), "gap_origin", F.col("source_path").alias("path"))
             for report, rows in (("stay_gaps", stay_rows), ("session_gaps", session_rows))]
    return (_union(parts).groupBy("report", "gap_origin", "path").agg(F.count(F.lit(1)).alias("gaps"))
            .select("report", "gap_origin", "path", file_name_of("path").alias("file_name"), "gaps"))


def gap_counts_by_month(stay_rows: DataFrame, session_rows: DataFrame) -> DataFrame:
    """Gap rows per (report, month of admission or visit, gap origin); null months grouped."""
    parts = [stay_rows.select(F.lit("stay_gaps").alias("report"), F.trunc("admit_date", "month").alias("month"),
                              "gap_origin"),
             session_rows.select(F.lit("session_gaps").alias("report"), F.trunc("visit_date", "month").alias("month"),
                                 "gap_origin")]
    return _union(parts).groupBy("report", "month", "gap_origin").agg(F.count(F.lit(1)).alias("gaps"))


def unit_activity(clinical: DataFrame) -> DataFrame:
    """Clinical lines per trimmed unit with its exclusion and route, and distinct stays."""
    unit = trim_key("unit")
    excluded = ~kept_by_unit(F.col("unit"))
    rows = clinical.select(unit.alias("u"), excluded.alias("x"),
                           F.when(excluded, F.lit(None)).when(is_session_unit(F.col("unit")), F.lit("session"))
                           .otherwise(F.lit("stay")).alias("r"),
                           trim_key("stay_id").alias("k"))
    return rows.groupBy(F.col("u").alias("unit")).agg(
        F.coalesce(F.bool_or("x"), F.lit(False)).alias("excluded"),
        F.max("r").alias("route"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("k").alias("stays"))


def repeated_admin_stays(admin_stays: DataFrame) -> DataFrame:
    """Admin stay keys listed on two or more lines, with the files holding them."""
    return (admin_stays.where(F.col("stay_id").isNotNull())
            .groupBy("stay_id").agg(F.count(F.lit(1)).alias("lines"),
                                    F.array_sort(F.collect_set("source_file")).alias("files"))
            .where(F.col("lines") >= 2))
