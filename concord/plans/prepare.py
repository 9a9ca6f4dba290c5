"""Preparing raw export rows for reconciliation.

Raw row tables hold every cell as exported text.  Preparation keeps rows of
files whose header passes the family check, tags each row with its folder
and file name, cleans keys, names and dates, and routes clinical lines
into sessions and stays.  Every report reads the same prepared inputs, so a
run prepares them once.

File-level facts (header check, movement-column fallback) come from the
manifest, which has one row per file.  They are broadcast to the row tables:
Spark takes them for far larger than they are, as they come from a join, and
would send the row tables round instead, or gather each file's rows in a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.config import ADMIN_SYSTEM, CLINICAL_SYSTEM, PROCEDURE_SYSTEM
from concord.functions.dates import with_days, with_timestamps
from concord.functions.keys import pad_key, strip_key_prefix, trim_key
from concord.functions.names import split_name
from concord.functions.paths import file_name_of, folder_of
from concord.operators.dedup import first_row_per_key
from concord.operators.units import UnitRules, exclude_units, is_session_unit
from concord.sources.manifest import header_check, movement_fallback, require_columns
from concord.session import ensure_checkpoint_dir
from concord.sources.tables import MANIFEST_TABLE, read_table


@dataclass(frozen=True)
class FileFacts:
    """Per-file facts from the manifest, ready to join to row tables by path."""

    checks: DataFrame  # family, path, passes
    fallbacks: DataFrame  # path, fallback

    @staticmethod
    def from_manifest(files: DataFrame) -> "FileFacts":
        return FileFacts(header_check(files).select("family", "path", "passes"),
                         files.where(F.col("header").isNotNull()).select(
                             F.col("path").alias("_file"), movement_fallback(F.col("header")).alias("fallback")))

    def passing(self, rows: DataFrame, family: str, with_fallback: bool = False) -> DataFrame:
        """Rows of ``family`` files whose header passes the check, with the ``folder`` and ``source_file`` of each."""
        ok = self.checks.where((F.col("family") == family) & F.col("passes")).select(
            F.col("path").alias("_file"), folder_of("path").alias("folder"), file_name_of("path").alias("source_file"))
        if with_fallback:
            ok = ok.join(self.fallbacks, "_file")
        return rows.join(F.broadcast(ok.distinct()), rows["source_path"] == F.col("_file"), "inner").drop("_file")


PROVENANCE = ("folder", "source_path", "source_row", "source_file")


def clinical_lines(raw: DataFrame, facts: FileFacts) -> DataFrame:
    """Typed clinical lines of passing files; no line is filtered for its content."""
    rows = facts.passing(raw, "clinical", with_fallback=True)
    fallback = F.coalesce(F.col("fallback"), F.lit(False))
    rows = rows.withColumn("fallback", fallback).withColumn(
        "visit_date_raw", F.when(F.col("fallback"), F.col("admit_date")).otherwise(F.col("visit_date")))
    rows = with_days(rows, {"_admit": "admit_date", "_discharge": "discharge_date", "_visit": "visit_date_raw"})
    return rows.select(
        *PROVENANCE,
        trim_key("stay_id").alias("stay_id"),
        F.col("_admit").alias("admit_date"), F.col("_discharge").alias("discharge_date"),
        F.col("_visit").alias("visit_date"),
        "last_name", "first_name", "birth_date", "unit", "ghs_value", "excluded", "coding_comment", "review_comment",
        F.col("admit_date").alias("admit_date_raw"), F.col("discharge_date").alias("discharge_date_raw"),
        "visit_date_raw", "fallback",
    )


def admin_stay_rows(raw: DataFrame, facts: FileFacts) -> DataFrame:
    """Typed admin stay rows of passing files, repeats kept."""
    rows = with_days(facts.passing(raw, "admin_stays"), {"_admit": "admit_date", "_discharge": "discharge_date"})
    last, first = split_name("full_name")
    return rows.select(
        *PROVENANCE,
        strip_key_prefix("stay_id").alias("stay_id"),
        last.alias("last_name"), first.alias("first_name"), "birth_date",
        F.col("_admit").alias("admit_date"), F.col("_discharge").alias("discharge_date"),
        F.col("admit_date").alias("admit_date_raw"), F.col("discharge_date").alias("discharge_date_raw"),
    )


def admin_session_rows(raw: DataFrame, facts: FileFacts) -> DataFrame:
    """Typed admin session rows of passing files, repeats kept."""
    rows = with_days(facts.passing(raw, "admin_sessions"), {"_visit": "visit_date"})
    last, first = split_name("full_name")
    return rows.select(
        *PROVENANCE,
        trim_key("stay_id").alias("stay_id"),
        last.alias("last_name"), first.alias("first_name"), "birth_date",
        F.col("_visit").alias("visit_date"), F.col("visit_date").alias("visit_date_raw"),
    )


@dataclass(frozen=True)
class MainInputs:
    """Prepared inputs of the clinical-versus-admin reconciliation.

    ``scope`` names the columns inside which records are matched: empty for
    one reconciliation over everything, ``("folder",)`` to reconcile every
    export folder on its own in the same job.  An admin family set to
    ``None`` was skipped.
    """

    clinical_lines: DataFrame
    admin_stays: DataFrame | None
    admin_sessions: DataFrame | None
    scope_values: DataFrame  # distinct scope values, e.g. the main folders of the manifest
    scope: tuple[str, ...] = ()
    require_admin: bool = True
    stays: DataFrame | None = None  # first lines per stay, when already computed
    units: UnitRules = UnitRules()

    @property
    def clinical_kept(self) -> DataFrame:
        return exclude_units(self.clinical_lines, code=self.units.excluded)

    @property
    def clinical_sessions(self) -> DataFrame:
        return self.clinical_kept.where(is_session_unit(F.col("unit"), self.units.sessions))

    @property
    def clinical_stay_lines(self) -> DataFrame:
        return self.clinical_kept.where(~is_session_unit(F.col("unit"), self.units.sessions))

    @property
    def clinical_stays(self) -> DataFrame:
        """First line per stay key in file order; null keys form one group."""
        if self.stays is not None:
            return self.stays
        return first_row_per_key(self.clinical_stay_lines, [*self.scope, "stay_id"])

    def scoped(self, scope: Sequence[str]) -> "MainInputs":
        return replace(self, scope=tuple(scope), stays=None)

    def under(self, units: UnitRules) -> "MainInputs":
        """The same lines excluded and routed by other unit rules."""
        return replace(self, units=units, stays=None)

    def materialized(self) -> "MainInputs":
        """The same inputs prepared once and stored in the shared checkpoint folder.

        Jobs that derive several reports read the cleaned lines and the first
        line per stay from storage instead of cleaning the raw exports again
        for every report.
        """
        ensure_checkpoint_dir(self.clinical_lines.sparkSession)
        lines = self.clinical_lines.checkpoint(eager=True)
        base = replace(self, clinical_lines=lines, stays=None,
                       admin_stays=None if self.admin_stays is None else self.admin_stays.checkpoint(eager=True),
                       admin_sessions=None if self.admin_sessions is None else self.admin_sessions.checkpoint(eager=True))
        return replace(base, stays=base.clinical_stays.checkpoint(eager=True))

    def in_folders(self, folders: DataFrame) -> "MainInputs":
        """The inputs of some export folders, given as a table of ``folder``."""
        names = ("clinical_lines", "admin_stays", "admin_sessions", "scope_values", "stays")
        held = {name: getattr(self, name) for name in names if getattr(self, name) is not None}
        return replace(self, **{name: df.join(F.broadcast(folders), "folder", "left_semi") for name, df in held.items()})


def load_main_inputs(spark: SparkSession, root: str, scope: Sequence[str] = (),
                     skip: Sequence[str] = ()) -> MainInputs:
    """Prepare the main reconciliation inputs from an export root."""
    files = read_table(spark, root, MANIFEST_TABLE)
    return prepare_main_inputs(
        files, read_table(spark, root, "clinical_export"),
        None if "admin_stays" in skip else read_table(spark, root, "admin_stays"),
        None if "admin_sessions" in skip else read_table(spark, root, "admin_sessions"),
        scope)


def prepare_main_inputs(files: DataFrame, clinical: DataFrame, admin_stays: DataFrame | None,
                        admin_sessions: DataFrame | None, scope: Sequence[str] = ()) -> MainInputs:
    facts = FileFacts.from_manifest(files)
    folders = (files.where(F.array_contains(F.split("folder", "/"), "main"))
               .select("folder").distinct())
    return MainInputs(
        clinical_lines=clinical_lines(clinical, facts),
        admin_stays=None if admin_stays is None else admin_stay_rows(admin_stays, facts),
        admin_sessions=None if admin_sessions is None else admin_session_rows(admin_sessions, facts),
        scope_values=folders,
        scope=tuple(scope),
    )


# Three-way check: for each system, its family, row table and reference date column.
THREE_WAY_SOURCES: tuple[tuple[str, str, str, str], ...] = (
    (ADMIN_SYSTEM, "tw_admin", "admin_visits", "admit_date"),
    (CLINICAL_SYSTEM, "tw_clinical", "clinical_documents", "doc_date"),
    (PROCEDURE_SYSTEM, "tw_procedures", "procedure_acts", "performed_at"),
)


def three_way_rows(files: DataFrame | None, tables: dict[str, DataFrame]) -> DataFrame:
    """One canonical presence row per input row of the three systems, repeats kept.

    Keys are zero-padded; the reference date keeps its time of day.  With
    ``files``, the manifest, rows of files that it doesn't list or whose header
    lacks the system's columns are left out; without it every row counts.
    """
    facts = None if files is None else FileFacts.from_manifest(files)
    parts = []
    for system, family, table, date_col in THREE_WAY_SOURCES:
        source = require_columns(tables[table], ("patient_id", "stay_id", date_col, "source_path", "source_row"),
                                 table)
        rows = with_timestamps(source if facts is None else facts.passing(source, family), {"_ts": date_col})
        parts.append(rows.select(
            F.lit(system).alias("system"),
            pad_key("patient_id").alias("patient_id"),
            pad_key("stay_id").alias("stay_id"),
            F.col("_ts").alias("ref_ts"),
            file_name_of("source_path").alias("source_file"),
            "source_row", "source_path", folder_of("source_path").alias("folder"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_three_way_rows(spark: SparkSession, root: str, listed_only: bool = False) -> DataFrame:
    """All presence rows of an export root, or those of listed files that pass the header check."""
    files = read_table(spark, root, MANIFEST_TABLE) if listed_only else None
    tables = {t: read_table(spark, root, t) for _, _, t, _ in THREE_WAY_SOURCES}
    return three_way_rows(files, tables)
