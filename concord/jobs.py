"""Runnable jobs: each takes a session and an export root and returns a DataFrame.

An export root is a folder holding one Parquet dataset per export table
(``export_files``, ``clinical_export``, ``admin_stays``, ``admin_sessions``,
``admin_visits``, ``clinical_documents``, ``procedure_acts``).  Jobs that
write output put it in a fresh folder under the session's checkpoint
folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord import config as C
from concord.functions.dates import with_days, with_timestamps
from concord.functions.keys import pad_key, strip_key_prefix, trim_key
from concord.functions.names import split_name
from concord.operators.dedup import first_row_per_key
from concord.operators.units import exclude_units, route_by_unit
from concord.plans import display as D
from concord.plans import followups as FU
from concord.plans import ingest as I
from concord.plans import metrics as M
from concord.plans import records as RC
from concord.plans import reports as R
from concord.plans import revisions, rule_changes
from concord.plans import runs as RUN
from concord.plans.prepare import load_main_inputs, load_three_way_rows
from concord.session import work_dir
from concord.sources import manifest as MF
from concord.sources.tables import MANIFEST_TABLE, MAIN_ROW_TABLES, ROW_TABLES, read_table
from concord.sources.versions import publish_tables, read_published


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MANIFEST_TABLE)


def _tables(spark: SparkSession, root: str, names=ROW_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def _today() -> dt.date:
    return dt.date.today()


# Main reports -----------------------------------------------------------------

def stay_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Inpatient stays held by only one system, newest admission first, with a 1-based position."""
    return R.stay_gaps(load_main_inputs(spark, root))


def session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Treatment-session lines held by only one system, newest visit first, every unmatched line kept."""
    return R.session_gaps(load_main_inputs(spark, root))


def missing_discharge(spark: SparkSession, root: str) -> DataFrame:
    """Stays known to both systems lacking a discharge date on either side, with the recovered date and its source."""
    return R.missing_discharge(load_main_inputs(spark, root))


def reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen run counters: input volumes per preparation stage and anomaly report sizes by class."""
    return R.reconciliation_summary(load_main_inputs(spark, root))


def stay_presence(spark: SparkSession, root: str) -> DataFrame:
    """Every (clinical stay, admin row) pair and every lone stay, marked both, left_only or right_only."""
    return R.stay_presence(load_main_inputs(spark, root))


def session_presence(spark: SparkSession, root: str) -> DataFrame:
    """Every same-day session pair and every lone session line, undated sessions of a stay matching each other."""
    return R.session_presence(load_main_inputs(spark, root))


def matched_stays(spark: SparkSession, root: str) -> DataFrame:
    """Stays known to both systems with both discharge dates side by side and the admin file of each row."""
    return R.matched_stays(load_main_inputs(spark, root))


# Following up gaps ------------------------------------------------------------

def shifted_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session gaps by day, with days that the two systems date one apart paired."""
    return FU.shifted_sessions(R.session_gap_rows(load_main_inputs(spark, root)))


def conflicting_stay_details(spark: SparkSession, root: str) -> DataFrame:
    """Names and dates on which the two systems disagree, one row per stay, admin line and field."""
    return FU.conflicting_details(load_main_inputs(spark, root))


def unbilled_value(spark: SparkSession, root: str) -> DataFrame:
    """Value of the stays and sessions that the admin system lacks, per report and medical unit."""
    return FU.unbilled_value(load_main_inputs(spark, root))


def consolidated_stays(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """The register of complete stay records, written with the lines that have no stay number and the rows set aside."""
    lines = RC.stay_lines(load_main_inputs(spark, root))
    out = report_root or work_dir(spark, "stay-register")
    publish_tables(spark, out, {
        "stays": RC.consolidated_stays(lines), "lines_without_number": lines.where(~RC.has_number()),
        "set_aside": I.quarantined_rows(_files(spark, root), _tables(spark, root, ("clinical_export", "admin_stays")))})
    return read_published(spark, out, "stays")


def overlapping_stays(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of inpatient stays that one patient can't both have had, the mark of a stay registered twice."""
    return RC.overlapping_stays(RC.consolidated_stays(RC.stay_lines(load_main_inputs(spark, root))))


def sessions_missing_everywhere(spark: SparkSession, root: str) -> DataFrame:
    """Holes in the rhythm of session series, where both systems may lack a session."""
    return RC.holes_in_series(load_main_inputs(spark, root))


def rule_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Gap report rows that the planned unit rules add or remove: no unit left out, sessions in 1400 and 1401 only."""
    return rule_changes.rule_change_impact(load_main_inputs(spark, root))


# Three-way check --------------------------------------------------------------

def three_way_status(spark: SparkSession, root: str) -> DataFrame:
    """Three-way status, written as the dated status report and returned as written."""
    status = R.three_way_status(load_three_way_rows(spark, root))
    return RUN.write_three_way(status, _today(), work_dir(spark, "three-way-report"))


def multiway_presence(spark: SparkSession, root: str) -> DataFrame:
    """Per (patient, stay) key of the three-way exports: which systems hold it and their earliest times."""
    return R.multiway_presence(load_three_way_rows(spark, root))


def earliest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per system and (patient, stay) key: the earliest readable time and the number of rows."""
    return R.earliest_per_key(load_three_way_rows(spark, root))


def three_way_display(spark: SparkSession, root: str) -> DataFrame:
    """The three-way status in its delivered layout and order."""
    return D.ordered(D.three_way_display(R.three_way_status(load_three_way_rows(spark, root))))


# Per-folder reports ----------------------------------------------------------

def stay_gaps_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Stay gaps with every main export folder reconciled on its own."""
    return R.stay_gaps(load_main_inputs(spark, root, scope=("folder",)))


def session_gaps_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Session gaps with every main export folder reconciled on its own."""
    return R.session_gaps(load_main_inputs(spark, root, scope=("folder",)))


def missing_discharge_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Missing discharge dates with every main export folder reconciled on its own."""
    return R.missing_discharge(load_main_inputs(spark, root, scope=("folder",)))


def summary_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen counters for every main export folder, zeros included."""
    return R.reconciliation_summary(load_main_inputs(spark, root, scope=("folder",)))


def three_way_status_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Three-way status computed separately for every three-way export folder."""
    return R.three_way_status(load_three_way_rows(spark, root), scope=("folder",))


# Runs that write ---------------------------------------------------------------

def reconcile_run(spark: SparkSession, root: str, report_root: str | None = None, run_date: dt.date | None = None,
                  go_on: bool = True) -> DataFrame:
    """Prepare once, write the four reports for the run date and return the rows written per report."""
    return RUN.run_exports(spark, root, run_date or _today(), report_root or work_dir(spark, "run"), go_on=go_on)


def reconcile_without_sessions(spark: SparkSession, root: str, report_root: str | None = None,
                               run_date: dt.date | None = None) -> DataFrame:
    """A whole run with the admin session family skipped: session reporting stays empty."""
    return RUN.run_exports(spark, root, run_date or _today(), report_root or work_dir(spark, "run"),
                           skip=("admin_sessions",), go_on=True)


def reconcile_without_stays(spark: SparkSession, root: str, report_root: str | None = None,
                            run_date: dt.date | None = None) -> DataFrame:
    """A whole run without admin stay files: sessions are reconciled, and the stay reports stay empty."""
    return RUN.run_exports(spark, root, run_date or _today(), report_root or work_dir(spark, "run"),
                           skip=("admin_stays",), go_on=True)


def reconcile_by_folder(spark: SparkSession, root: str, report_root: str | None = None,
                        run_date: dt.date | None = None) -> DataFrame:
    """Audit every main folder, reconcile and write each ready one, and report written or skipped folders."""
    inputs = load_main_inputs(spark, root, scope=("folder",))
    return RUN.reconcile_folders(inputs, _files(spark, root), run_date or _today(),
                                 report_root or work_dir(spark, "folders"))


def revise_folder_reports(spark: SparkSession, root: str, report_root: str | None = None,
                          run_date: dt.date | None = None) -> DataFrame:
    """Write every folder's gap reports, then take out the gaps that other deliveries close."""
    return revisions.revise_folder_reports(load_main_inputs(spark, root), run_date or _today(),
                                           report_root or work_dir(spark, "revised"))


def report_write_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the four delivered reports twice for one date and read them back as text."""
    return RUN.write_round_trip(load_main_inputs(spark, root), _today(), work_dir(spark, "reports"), "parquet")


def summary_display(spark: SparkSession, root: str) -> DataFrame:
    """The run summary in its delivered 24-line layout for the current run time."""
    return D.summary_display(R.summary_counts(load_main_inputs(spark, root)), dt.datetime.now())


# Ingestion ---------------------------------------------------------------------

def ingest_clinical_export(spark: SparkSession, root: str) -> DataFrame:
    """Canonical typed clinical table of files passing the header check, written and read back."""
    canonical = I.canonical_clinical(load_main_inputs(spark, root))
    return I.ingest(canonical, _files(spark, root), _tables(spark, root, ("clinical_export",)), work_dir(spark, "clinical"))


def ingest_admin_stays(spark: SparkSession, root: str) -> DataFrame:
    """Canonical admin stay table of files passing the header check, written and read back."""
    canonical = I.canonical_admin_stays(load_main_inputs(spark, root))
    return I.ingest(canonical, _files(spark, root), _tables(spark, root, ("admin_stays",)), work_dir(spark, "admin-stays"))


def ingest_admin_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Canonical admin session table of files passing the header check, written and read back."""
    canonical = I.canonical_admin_sessions(load_main_inputs(spark, root))
    return I.ingest(canonical, _files(spark, root), _tables(spark, root, ("admin_sessions",)), work_dir(spark, "admin-sessions"))


def ingest_three_way(spark: SparkSession, root: str) -> DataFrame:
    """Canonical three-way presence table with padded keys and reference times, written and read back."""
    canonical = I.canonical_three_way(_files(spark, root), _tables(spark, root))
    return I.ingest(canonical, _files(spark, root), _tables(spark, root), work_dir(spark, "three-way"))


def quarantined_files(spark: SparkSession, root: str) -> DataFrame:
    """Files failing the header check with the rows they held and the missing columns."""
    return I.quarantined_files(_files(spark, root), _tables(spark, root))


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of files set aside by the header check, written as a table and returned as written."""
    return I.write_table(I.quarantined_rows(_files(spark, root), _tables(spark, root)), work_dir(spark, "quarantine"))


# Manifest -------------------------------------------------------------------------

def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """Input files of each export folder by family, selected by keywords in their names."""
    return MF.discover_files(_files(spark, root))


def audit_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per folder and family: file counts and whether the set of files is usable."""
    return MF.audit_manifest(_files(spark, root))


def header_check(spark: SparkSession, root: str) -> DataFrame:
    """Required columns missing from each discovered file's header."""
    return MF.header_check(_files(spark, root))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, unique column names for every header cell of every file."""
    return MF.normalize_headers(_files(spark, root))


def reader_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """The reader each listed file needs, from its extension."""
    return MF.reader_dispatch(_files(spark, root))


# Cleaning functions over the distinct raw values -----------------------------

def trim_keys(spark: SparkSession, root: str) -> DataFrame:
    """Clean key of each distinct raw stay number of the clinical and session exports."""
    t = _tables(spark, root, ("clinical_export", "admin_sessions"))
    raw = (t["clinical_export"].select(F.col("stay_id").alias("raw"))
           .unionByName(t["admin_sessions"].select(F.col("stay_id").alias("raw"))))
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", trim_key("raw").alias("key"))


def strip_key_prefix_values(spark: SparkSession, root: str) -> DataFrame:
    """Clean key of each distinct raw admin stay number, family prefix removed."""
    raw = read_table(spark, root, "admin_stays").select(F.col("stay_id").alias("raw"))
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", strip_key_prefix("raw").alias("key"))


def pad_keys(spark: SparkSession, root: str) -> DataFrame:
    """Zero-padded key of each distinct raw patient or stay number of the three-way exports."""
    t = _tables(spark, root, ("admin_visits", "clinical_documents", "procedure_acts"))
    parts = [df.select(F.col(c).alias("raw")) for df in t.values() for c in ("patient_id", "stay_id")]
    raw = parts[0]
    for part in parts[1:]:
        raw = raw.unionByName(part)
    return raw.where(F.col("raw").isNotNull()).distinct().select("raw", pad_key("raw").alias("key"))


def split_names(spark: SparkSession, root: str) -> DataFrame:
    """Last and first names of each distinct admin LAST/FIRST name field."""
    t = _tables(spark, root, ("admin_stays", "admin_sessions"))
    raw = t["admin_stays"].select("full_name").unionByName(t["admin_sessions"].select("full_name"))
    last, first = split_name("full_name")
    return (raw.where(F.col("full_name").isNotNull()).distinct()
            .select("full_name", last.alias("last_name"), first.alias("first_name")))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar day of each distinct raw date text of the main exports."""
    return M.normalize_dates(_tables(spark, root, MAIN_ROW_TABLES))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Timestamp of each distinct raw reference date of the three-way exports."""
    t = _tables(spark, root, ("admin_visits", "clinical_documents", "procedure_acts"))
    raw = (t["admin_visits"].select(F.col("admit_date").alias("raw"))
           .unionByName(t["clinical_documents"].select(F.col("doc_date").alias("raw")))
           .unionByName(t["procedure_acts"].select(F.col("performed_at").alias("raw"))))
    return with_timestamps(raw.where(F.col("raw").isNotNull()).distinct(), {"ts": "raw"})


# Line-level operators ----------------------------------------------------------

def exclude_units_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clinical lines kept by the unit exclusion."""
    return exclude_units(read_table(spark, root, "clinical_export")).select("source_path", "source_row", "unit")


def route_by_unit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Kept clinical lines with their route: session or stay."""
    kept = exclude_units(read_table(spark, root, "clinical_export"))
    return route_by_unit(kept).select("source_path", "source_row", "unit", "route")


def clinical_first_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first clinical line of every inpatient stay, raw dates kept."""
    routed = route_by_unit(exclude_units(read_table(spark, root, "clinical_export")))
    stays = routed.where(F.col("route") == "stay").withColumn("stay_id", trim_key("stay_id"))
    return first_row_per_key(stays, ["stay_id"]).select(
        "stay_id", "source_path", "source_row", "admit_date", "discharge_date")


def movement_visit_day(spark: SparkSession, root: str) -> DataFrame:
    """Visit day of every clinical line, with the per-file movement-column fallback."""
    files = _files(spark, root).where(F.col("header").isNotNull()).select(
        F.col("path").alias("_file"), MF.movement_fallback(F.col("header")).alias("_fb"))
    rows = read_table(spark, root, "clinical_export")
    # One row per file of the manifest, joined by path.
    joined = rows.join(files, rows["source_path"] == F.col("_file"), "left")
    fallback = F.coalesce(F.col("_fb"), F.lit(False))
    source = joined.select("source_path", "source_row", fallback.alias("fallback"),
                           F.when(fallback, F.col("admit_date")).otherwise(F.col("visit_date")).alias("_raw"))
    return with_days(source, {"visit_day": "_raw"}).drop("_raw")


# Metrics ---------------------------------------------------------------------------

def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Readable values against rows present for each reconciliation date column."""
    return M.date_coverage(load_main_inputs(spark, root))


def sample_dates(spark: SparkSession, root: str) -> DataFrame:
    """The first three readable values of each reconciliation date column in file order."""
    return M.sample_dates(load_main_inputs(spark, root))


def date_form_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per written date form for each raw date column of the main exports."""
    return M.date_form_profile(_tables(spark, root, MAIN_ROW_TABLES))


def input_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered per file for every row table."""
    return M.input_volumes(_tables(spark, root))


def anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of each anomaly report in total and per class, empty classes included."""
    inputs = load_main_inputs(spark, root).materialized()
    stays = R.stay_gap_rows(inputs)
    sessions = R.session_gap_rows(inputs)
    discharge = R.missing_discharge_rows(inputs)
    status = R.three_way_status_rows(load_three_way_rows(spark, root))
    gap_labels = (C.MISSING_IN_ADMIN, C.MISSING_IN_CLINICAL)
    parts = [
        M.label_counts(stays, "stay_gaps", "gap_origin", gap_labels),
        M.label_counts(sessions, "session_gaps", "gap_origin", gap_labels),
        M.label_counts(discharge, "missing_discharge", "found_elsewhere", (C.FOUND_YES, C.FOUND_NO)),
        M.label_counts(discharge, "missing_discharge_source", "date_source", (C.CLINICAL_NAME, C.NO_SOURCE),
                       other_labels=True),
        M.label_counts(status, "three_way_status", "status",
                       (C.STATUS_GHOST, C.STATUS_NO_CLINICAL, C.STATUS_PARTIAL, C.STATUS_OK)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _display_layouts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    inputs = load_main_inputs(spark, root).materialized()
    stays, sessions, discharge = R.stay_gap_rows(inputs), R.session_gap_rows(inputs), R.missing_discharge_rows(inputs)
    counts = R.summary_counts(inputs)
    return {  # widths don't depend on the order of rows
        "report_display": D.render(stays, C.STAY_GAPS_DISPLAY),
        "session_gaps_display": D.render(sessions, C.SESSION_GAPS_DISPLAY),
        "missing_discharge_display": D.render(discharge, C.MISSING_DISCHARGE_DISPLAY),
        "summary_display": D.summary_display(counts, dt.datetime.now()).drop("row"),
    }


def column_widths(spark: SparkSession, root: str) -> DataFrame:
    """Display width per column of each delivered report."""
    return M.column_widths(_display_layouts(spark, root)).drop("_i")


def gaps_by_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Stay and session gaps per delivering file."""
    inputs = load_main_inputs(spark, root).materialized()
    return M.gaps_by_source_file(R.stay_gap_rows(inputs), R.session_gap_rows(inputs))


def gap_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Stay and session gaps per month and side missing the record."""
    inputs = load_main_inputs(spark, root).materialized()
    return M.gap_counts_by_month(R.stay_gap_rows(inputs), R.session_gap_rows(inputs))


def unit_activity(spark: SparkSession, root: str) -> DataFrame:
    """Clinical lines per trimmed unit with its exclusion, route and distinct stays."""
    return M.unit_activity(read_table(spark, root, "clinical_export"))


def repeated_admin_stays(spark: SparkSession, root: str) -> DataFrame:
    """Admin stay numbers listed on two or more lines, with the files holding them."""
    return M.repeated_admin_stays(load_main_inputs(spark, root).admin_stays)


# Delivery-format round trips ----------------------------------------------------

def workbook_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the main exports as workbooks and read them back in parallel."""
    from concord.plans.roundtrip import workbook_round_trip as run
    return run(spark, _files(spark, root), _tables(spark, root, MAIN_ROW_TABLES), work_dir(spark, "workbooks"))


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the three-way exports as CSV files and read them back as text."""
    from concord.plans.roundtrip import csv_round_trip as run
    return run(spark, _tables(spark, root, ("admin_visits", "clinical_documents", "procedure_acts")),
               work_dir(spark, "csv"))


# Identity, profiles and the gap register ----------------------------------------

def patient_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of patient numbers linked through shared stays."""
    from concord.operators.components import component_summary, connected_components
    t = _tables(spark, root, ("admin_visits", "clinical_documents", "procedure_acts"))
    edges = None
    for df in t.values():
        part = df.select(pad_key("patient_id").alias("patient_id"), pad_key("stay_id").alias("stay_id"))
        edges = part if edges is None else edges.unionByName(part)
    edges = edges.where(F.col("patient_id").isNotNull() & F.col("stay_id").isNotNull())
    return component_summary(edges, connected_components(edges, "patient_id", "stay_id"), "patient_id", "stay_id")


def approx_distinct_stays(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct stay keys per table and folder."""
    from concord.plans.profiles import approx_distinct_stays as run
    return run(_tables(spark, root))


def approx_heavy_units(spark: SparkSession, root: str) -> DataFrame:
    """Units carrying at least 2% of clinical lines, with counts and shares."""
    from concord.plans.profiles import heavy_units
    return heavy_units(read_table(spark, root, "clinical_export"))


def gap_register_merge(spark: SparkSession, root: str) -> DataFrame:
    """The persistent gap register after merging every delivery date in order."""
    from concord.plans.register import maintain_register
    t = _tables(spark, root, MAIN_ROW_TABLES)
    return maintain_register(spark, _files(spark, root), t["clinical_export"], t["admin_stays"],
                             t["admin_sessions"], work_dir(spark, "register"))


def probable_matches_for_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of clinical-only and admin-only stay gaps likely to be one stay."""
    from concord.plans.matching import probable_matches
    return probable_matches(load_main_inputs(spark, root))


# Delivered layouts ----------------------------------------------------------------

def stay_gaps_display(spark: SparkSession, root: str) -> DataFrame:
    """Stay gaps with the delivered headers and dd/MM/yyyy dates, in report order."""
    return D.ordered(D.render(R.stay_gaps(load_main_inputs(spark, root)), C.STAY_GAPS_DISPLAY))


def session_gaps_display(spark: SparkSession, root: str) -> DataFrame:
    """Session gaps with the delivered headers and dd/MM/yyyy dates, in report order."""
    return D.ordered(D.render(R.session_gaps(load_main_inputs(spark, root)), C.SESSION_GAPS_DISPLAY))


def missing_discharge_display(spark: SparkSession, root: str) -> DataFrame:
    """Missing discharge dates with the delivered headers and dd/MM/yyyy dates, in report order."""
    return D.ordered(D.render(R.missing_discharge(load_main_inputs(spark, root)), C.MISSING_DISCHARGE_DISPLAY))
