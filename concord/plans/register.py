"""A persistent register of reconciliation gaps across successive deliveries.

Deliveries are dated by their main folder (``.../main/yyyy-mm-dd``).  Run
``d`` reconciles every main folder dated on or before ``d`` and merges its
stay and session gaps into the register: new gaps are inserted, gaps seen
again are refreshed (and reopened), open gaps that disappeared are closed.
Each run writes a new version of the register and records itself in a run
log, so rerunning a merged date changes nothing and a restarted job resumes
at the first unmerged date.

A gap only depends on how many lines each system holds of a stay, or of a
session day.  So all new deliveries are read once and kept as such counts by
delivery date, and a run adds up the counts up to its date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord import config as C
from concord.functions.paths import folder_of
from concord.plans import reports as R
from concord.plans.prepare import prepare_main_inputs
from concord.session import path_exists
from concord.streaming.state import read_or_empty, replace_partitions

KEYS = ("report", "stay_id", "day", "gap_origin")
REGISTER_SCHEMA = ("report string, stay_id string, day date, gap_origin string, first_seen date, "
                   "last_seen date, closed_on date, occurrences long")
FILES_PER_DATE = 8  # at most so many files keep the counts of one delivery date


def folder_date(folder):
    return F.try_to_date(F.element_at(F.split(folder, "/"), -1), "yyyy-MM-dd")


def run_dates(files: DataFrame) -> list[dt.date]:
    """Distinct delivery dates of the main folders, ascending (one value per delivery)."""
    main = files.where(F.array_contains(F.split("folder", "/"), "main"))
    rows = main.select(folder_date(F.col("folder")).alias("d")).where("d IS NOT NULL").distinct().collect()
    return sorted(r.d for r in rows)


def gap_keys(files: DataFrame, clinical: DataFrame, admin_stays: DataFrame, admin_sessions: DataFrame,
             upto: dt.date) -> DataFrame:
    """Gap occurrences per register key for a run covering folders dated up to ``upto``."""
    def dated(df: DataFrame) -> DataFrame:
        return df.where(folder_date(folder_of("source_path")) <= F.lit(upto))
    inputs = prepare_main_inputs(files, dated(clinical), dated(admin_stays), dated(admin_sessions))
    stays = R.stay_gap_rows(inputs).select(F.lit("stay_gaps").alias("report"), "stay_id",
                                           F.lit(None).cast("date").alias("day"), "gap_origin")
    sessions = R.session_gap_rows(inputs).select(F.lit("session_gaps").alias("report"), "stay_id",
                                                 F.col("visit_date").alias("day"), "gap_origin")
    return stays.unionByName(sessions).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))


def merge_run(register: DataFrame, run: DataFrame, d: dt.date) -> DataFrame:
    """The register after merging one run's gap keys; keys match null-safely."""
    r = register.select(*[F.col(k).alias(f"_r_{k}") for k in KEYS], "first_seen", "last_seen", "closed_on",
                        "occurrences")
    cond = F.lit(True)
    for k in KEYS:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    joined = run.join(r, cond, "full_outer")
    seen = F.col("n").isNotNull()
    day = F.lit(d)
    return joined.select(
        *[F.when(seen, F.col(k)).otherwise(F.col(f"_r_{k}")).alias(k) for k in KEYS],
        F.coalesce(F.col("first_seen"), day).alias("first_seen"),
        F.when(seen, day).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(seen, F.lit(None).cast("date")).otherwise(F.coalesce(F.col("closed_on"), day)).alias("closed_on"),
        F.when(seen, F.col("n")).otherwise(F.col("occurrences")).cast("long").alias("occurrences"))


def lines_by_delivery(files: DataFrame, clinical: DataFrame, admin_stays: DataFrame, admin_sessions: DataFrame,
                      dates: list[dt.date]) -> DataFrame:
    """Number of ``clinical`` and ``admin`` lines per stay, or session day, in the deliveries of some dates."""
    inputs = prepare_main_inputs(files, clinical, admin_stays, admin_sessions)
    lines = None
    for rows, report, is_clinical in ((inputs.clinical_stay_lines, "stay_gaps", True), (inputs.admin_stays, "stay_gaps", False),
                                      (inputs.clinical_sessions, "session_gaps", True),
                                      (inputs.admin_sessions, "session_gaps", False)):
        day = F.col("visit_date") if report == "session_gaps" else F.lit(None).cast("date")
        part = rows.select(folder_date(F.col("folder")).alias("run_date"), F.lit(report).alias("report"), "stay_id",
                           day.alias("day"), F.lit(is_clinical).alias("is_clinical")).where(F.col("run_date").isin(dates))
        lines = part if lines is None else lines.unionByName(part)
    return lines.groupBy("run_date", "report", "stay_id", "day").agg(
        F.count_if("is_clinical").alias("clinical"), F.count_if(~F.col("is_clinical")).alias("admin"))


def counted_gap_keys(lines: DataFrame, with_admin: list[str]) -> DataFrame:
    """Gap occurrences per register key from the lines of all deliveries of a run.

    A stay that the admin system lacks is one gap however many lines it has;
    other gaps are lines.  Only reports ``with_admin`` lines have such gaps.
    """
    clinical, admin = F.col("clinical"), F.col("admin")
    held = lines.groupBy("report", "stay_id", "day").agg(F.sum("clinical").alias("clinical"), F.sum("admin").alias("admin"))
    missing_in_admin = F.when(~F.col("report").isin(with_admin), 0) \
        .when(F.col("report") == "stay_gaps", F.least(clinical, F.lit(1))).otherwise(clinical)
    gaps = F.inline(F.array(F.struct(F.lit(C.MISSING_IN_ADMIN).alias("gap_origin"), missing_in_admin.alias("n")),
                            F.struct(F.lit(C.MISSING_IN_CLINICAL).alias("gap_origin"), admin.alias("n"))))
    return held.where(F.col("stay_id").isNull() | (clinical == 0) | (admin == 0)) \
        .select("report", "stay_id", "day", gaps).where("n > 0")


def maintain_register(spark: SparkSession, files: DataFrame, clinical: DataFrame, admin_stays: DataFrame,
                      admin_sessions: DataFrame, root: str) -> DataFrame:
    """Merge every unmerged delivery date in order; return the register after the last run."""
    base = root.rstrip("/")
    log_path = f"{base}/_runs"
    done = set()
    if path_exists(spark, log_path):
        done = {r.run_date for r in spark.read.parquet(log_path).collect()}  # one row per delivery date
    current = _latest(spark, base, done)
    dates = [d for d in run_dates(files) if d not in done]
    if not dates:
        return current
    new = lines_by_delivery(files, clinical, admin_stays, admin_sessions, dates)
    replace_partitions(new.repartition("run_date", F.pmod(F.xxhash64("stay_id"), F.lit(FILES_PER_DATE))),
                       f"{base}/_lines", ["run_date"])
    lines = read_or_empty(spark, f"{base}/_lines", new.schema)
    first_admin = {r.report: r.since for r in lines.where("admin > 0").groupBy("report")
                   .agg(F.min("run_date").alias("since")).collect()}  # a row per report
    for d in dates:
        version = f"{base}/v_{d.strftime('%Y%m%d')}"
        run = counted_gap_keys(lines.where(F.col("run_date") <= F.lit(d)), [r for r, since in first_admin.items() if since <= d])
        merge_run(current, run, d).write.mode("overwrite").parquet(version)
        spark.createDataFrame([(d,)], "run_date date").write.mode("append").parquet(log_path)
        current = spark.read.parquet(version)
    return current


def _latest(spark: SparkSession, base: str, done: set) -> DataFrame:
    if not done:
        return spark.createDataFrame([], REGISTER_SCHEMA)
    return spark.read.parquet(f"{base}/v_{max(done).strftime('%Y%m%d')}")
