"""The reconciliation reports.

Stay gaps, session gaps and missing discharge dates compare the prepared
clinical and admin inputs; the three-way status compares three systems'
presence rows.  Every report is computed inside ``inputs.scope``: with an
empty scope it is one reconciliation, with ``("folder",)`` each export
folder is reconciled on its own within the same job, because the folder
simply joins the match keys.

An admin family that was skipped or has no rows in a scope yields empty
reports for that scope instead of flagging every clinical record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord import config as C
from concord.operators.ordering import with_position
from concord.operators.presence import unmatched
from concord.operators.units import is_session_unit, kept_by_unit
from concord.plans.prepare import MainInputs

NOTE_COLUMNS = ("excluded", "coding_comment", "review_comment")
STAY_GAP_COLUMNS = ("stay_id", "last_name", "first_name", "birth_date", "admit_date", "discharge_date",
                    "gap_origin", *NOTE_COLUMNS)
SESSION_GAP_COLUMNS = ("stay_id", "last_name", "first_name", "birth_date", "visit_date", "gap_origin",
                       *NOTE_COLUMNS)
MISSING_DISCHARGE_COLUMNS = ("stay_id", "last_name", "first_name", "birth_date", "admit_date",
                             "discharge_date", "found_elsewhere", "date_source", *NOTE_COLUMNS)


def _null_notes() -> list[Column]:
    return [F.lit(None).cast("string").alias(c) for c in NOTE_COLUMNS]


def _empty_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def in_scopes_with_rows(df: DataFrame, other: DataFrame | None, scope: Sequence[str],
                        required: bool = True) -> DataFrame:
    """Rows of ``df`` whose scope also has at least one row of ``other``.

    With no scope this is one scalar test evaluated once per query.  Per
    folder, it is a semi join to the distinct folders of ``other``, which are
    bounded by the manifest and broadcast, so that no task gathers a folder.
    """
    if other is None:
        return _empty_like(df)
    if not required:
        return df
    if not scope:
        return df.where(other.select(F.count(F.lit(1))).scalar() > 0)
    present = other.select(*scope).distinct()
    return df.join(F.broadcast(present), list(scope), "left_semi")


# ---------------------------------------------------------------- stay gaps

def stays_without_admin(inputs: MainInputs) -> DataFrame:
    """First clinical lines of the stays that the admin system lacks, with all their columns."""
    if inputs.admin_stays is None:
        return _empty_like(inputs.clinical_stays)
    scope = list(inputs.scope)
    return in_scopes_with_rows(unmatched(inputs.clinical_stays, inputs.admin_stays, [*scope, "stay_id"]),
                               inputs.admin_stays, scope, inputs.require_admin)


def sessions_without_admin(inputs: MainInputs) -> DataFrame:
    """Clinical session lines that the admin system lacks, repeats kept, with all their columns."""
    if inputs.admin_sessions is None:
        return _empty_like(inputs.clinical_sessions)
    scope = list(inputs.scope)
    return in_scopes_with_rows(
        unmatched(inputs.clinical_sessions, inputs.admin_sessions, [*scope, "stay_id"], ["visit_date"]),
        inputs.admin_sessions, scope, inputs.require_admin)


def stay_gap_rows(inputs: MainInputs) -> DataFrame:
    """Stays held by one side only, with the provenance of the row they come from.

    Clinical stays (first line per key) with no admin row of the same key
    are missing from admin; admin rows, repeats kept, with no clinical stay
    are missing from clinical.  Null keys never match.
    """
    scope = list(inputs.scope)
    keys = [*scope, "stay_id"]
    admin = inputs.admin_stays
    if admin is None:
        admin_like = inputs.clinical_lines.select(*scope, "stay_id", "last_name", "first_name", "birth_date",
                                                  "admit_date", "discharge_date", "source_path", "source_row")
        admin = _empty_like(admin_like)
    left = stays_without_admin(inputs).select(
        *scope, "stay_id", "last_name", "first_name", "birth_date", "admit_date", "discharge_date",
        F.lit(C.MISSING_IN_ADMIN).alias("gap_origin"), *NOTE_COLUMNS, "source_path", "source_row")
    # The keys of the first lines per stay are the keys of all stay lines, so the admin side needs no
    # first-line window unless the stays are already at hand.
    stay_keys = inputs.stays if inputs.stays is not None else inputs.clinical_stay_lines
    right = unmatched(admin, stay_keys, keys).select(
        *scope, "stay_id", "last_name", "first_name", "birth_date", "admit_date", "discharge_date",
        F.lit(C.MISSING_IN_CLINICAL).alias("gap_origin"), *_null_notes(), "source_path", "source_row")
    return left.unionByName(right)


def stay_gaps(inputs: MainInputs) -> DataFrame:
    """Stay gap report ordered newest admission first, with a 1-based position."""
    rows = stay_gap_rows(inputs)
    order = [F.col("admit_date").desc_nulls_last(), F.col("stay_id").asc_nulls_last(),
             F.col("source_path").asc_nulls_last(), F.col("source_row").asc_nulls_last()]
    ranked = with_position(rows, order, within=inputs.scope)
    return ranked.select(*inputs.scope, *STAY_GAP_COLUMNS, "position")


# ------------------------------------------------------------- session gaps

def session_gap_rows(inputs: MainInputs) -> DataFrame:
    """Session lines of one side with no partner on the other.

    Partners share a non-null stay key and the same visit day, two null
    days matching each other.  Every unmatched line is kept, repeats included.
    """
    scope = list(inputs.scope)
    keys = [*scope, "stay_id"]
    sessions = inputs.clinical_sessions
    admin = inputs.admin_sessions
    if admin is None:
        admin = _empty_like(inputs.clinical_lines.select(
            *scope, "stay_id", "last_name", "first_name", "birth_date", "visit_date", "source_path", "source_row"))
    left = sessions_without_admin(inputs).select(
        *scope, "stay_id", "last_name", "first_name", "birth_date", "visit_date",
        F.lit(C.MISSING_IN_ADMIN).alias("gap_origin"), *NOTE_COLUMNS, "source_path", "source_row")
    right = unmatched(admin, sessions, keys, ["visit_date"]).select(
        *scope, "stay_id", "last_name", "first_name", "birth_date", "visit_date",
        F.lit(C.MISSING_IN_CLINICAL).alias("gap_origin"), *_null_notes(), "source_path", "source_row")
    return left.unionByName(right)


def session_gaps(inputs: MainInputs) -> DataFrame:
    """Session gap report ordered newest visit first, with a 1-based position."""
    rows = session_gap_rows(inputs)
    order = [F.col("visit_date").desc_nulls_last(), F.col("stay_id").asc_nulls_last(),
             F.col("source_path").asc_nulls_last(), F.col("source_row").asc_nulls_last()]
    ranked = with_position(rows, order, within=inputs.scope)
    return ranked.select(*inputs.scope, *SESSION_GAP_COLUMNS, "position")


# ------------------------------------------------------- matched stays

def matched_pairs(inputs: MainInputs) -> DataFrame:
    """Every (clinical stay, admin row) pair with equal non-null keys.

    Clinical stays are unique per key, so the output has at most one row per
    admin row; admin rows stream through the join and a repeated key never
    builds a large buffered side.
    """
    scope = list(inputs.scope)
    if inputs.admin_stays is None:
        admin = _empty_like(inputs.clinical_lines.select(
            *scope, "stay_id", "discharge_date", "source_path", "source_row", "source_file"))
    else:
        admin = inputs.admin_stays
    admin = admin.where(F.col("stay_id").isNotNull()).select(
        *scope, "stay_id", F.col("discharge_date").alias("admin_discharge"),
        F.col("source_path").alias("admin_path"), F.col("source_row").alias("admin_row"),
        F.col("source_file").alias("admin_file"))
    stays = inputs.clinical_stays.where(F.col("stay_id").isNotNull()).select(
        *scope, "stay_id", "last_name", "first_name", "birth_date", "admit_date",
        F.col("discharge_date").alias("clinical_discharge"), *NOTE_COLUMNS,
        F.col("source_path").alias("clinical_path"), F.col("source_row").alias("clinical_row"))
    return admin.join(stays, [*scope, "stay_id"], "inner")


def matched_stays(inputs: MainInputs) -> DataFrame:
    """Stays known to both systems with both discharge dates side by side."""
    return matched_pairs(inputs).select(
        *inputs.scope, "stay_id", "clinical_discharge", "admin_discharge", "admin_file", "admin_row")


def missing_discharge_rows(inputs: MainInputs) -> DataFrame:
    pairs = matched_pairs(inputs).where(
        F.col("clinical_discharge").isNull() | F.col("admin_discharge").isNull())
    clinical_has = F.col("clinical_discharge").isNotNull()
    admin_has = F.col("admin_discharge").isNotNull()
    found = (F.when(clinical_has != admin_has, F.lit(C.FOUND_YES))
             .when(~clinical_has & ~admin_has, F.lit(C.FOUND_NO))
             .otherwise(F.lit("Inconnu")))
    source = (F.when(~clinical_has & admin_has, F.col("admin_file"))
              .when(clinical_has & ~admin_has, F.lit(C.CLINICAL_NAME))
              .when(~clinical_has & ~admin_has, F.lit(C.NO_SOURCE))
              .otherwise(F.lit("Inconnu")))
    return pairs.select(
        *inputs.scope, "stay_id", "last_name", "first_name", "birth_date", "admit_date",
        F.coalesce("clinical_discharge", "admin_discharge").alias("discharge_date"),
        found.alias("found_elsewhere"), source.alias("date_source"), *NOTE_COLUMNS,
        "admin_path", "admin_row")


def missing_discharge(inputs: MainInputs) -> DataFrame:
    """Matched stays lacking a discharge date on either side, with the recovered date and its source."""
    rows = missing_discharge_rows(inputs)
    order = [F.col("admit_date").desc_nulls_last(), F.col("stay_id").asc_nulls_last(),
             F.col("admin_path").asc_nulls_last(), F.col("admin_row").asc_nulls_last()]
    ranked = with_position(rows, order, within=inputs.scope)
    return ranked.select(*inputs.scope, *MISSING_DISCHARGE_COLUMNS, "position")


# ------------------------------------------------------------ presence

def stay_presence(inputs: MainInputs) -> DataFrame:
    """Every matched pair as ``both`` and every stay gap as ``left_only`` or ``right_only``."""
    scope = list(inputs.scope)
    both = matched_pairs(inputs).select(
        *scope, "stay_id", F.lit("both").alias("presence"), "clinical_path", "clinical_row",
        "admin_path", "admin_row")
    gaps = stay_gap_rows(inputs)
    is_left = F.col("gap_origin") == C.MISSING_IN_ADMIN
    lone = gaps.select(
        *scope, "stay_id",
        F.when(is_left, F.lit("left_only")).otherwise(F.lit("right_only")).alias("presence"),
        F.when(is_left, F.col("source_path")).alias("clinical_path"),
        F.when(is_left, F.col("source_row")).alias("clinical_row"),
        F.when(~is_left, F.col("source_path")).alias("admin_path"),
        F.when(~is_left, F.col("source_row")).alias("admin_row"))
    return both.unionByName(lone)


def session_presence(inputs: MainInputs) -> DataFrame:
    """Session pairs (equal key, equal or both-null day) as ``both``, lone lines as gaps."""
    scope = list(inputs.scope)
    clinical = inputs.clinical_sessions.where(F.col("stay_id").isNotNull()).select(
        *scope, "stay_id", F.col("visit_date").alias("visit_day"),
        F.col("source_path").alias("clinical_path"), F.col("source_row").alias("clinical_row"))
    parts = []
    if inputs.admin_sessions is not None:
        admin = inputs.admin_sessions.where(F.col("stay_id").isNotNull()).select(
            *[F.col(c).alias(f"_a_{c}") for c in scope], F.col("stay_id").alias("_a_stay_id"),
            F.col("visit_date").alias("_a_day"),
            F.col("source_path").alias("admin_path"), F.col("source_row").alias("admin_row"))
        cond = F.col("stay_id") == F.col("_a_stay_id")
        for c in scope:
            cond = cond & (F.col(c) == F.col(f"_a_{c}"))
        cond = cond & F.col("visit_day").eqNullSafe(F.col("_a_day"))
        parts.append(clinical.join(admin, cond, "inner").select(
            *scope, "stay_id", "visit_day", F.lit("both").alias("presence"), "clinical_path", "clinical_row",
            "admin_path", "admin_row"))
    gaps = session_gap_rows(inputs)
    is_left = F.col("gap_origin") == C.MISSING_IN_ADMIN
    parts.append(gaps.select(
        *scope, "stay_id", F.col("visit_date").alias("visit_day"),
        F.when(is_left, F.lit("left_only")).otherwise(F.lit("right_only")).alias("presence"),
        F.when(is_left, F.col("source_path")).alias("clinical_path"),
        F.when(is_left, F.col("source_row")).alias("clinical_row"),
        F.when(~is_left, F.col("source_path")).alias("admin_path"),
        F.when(~is_left, F.col("source_row")).alias("admin_row")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------------------------- summary

def _records_by_key(inputs: MainInputs) -> DataFrame:
    """Per stay, and per day of a session stay: the lines of each side, counted in one shuffle.

    ``kind`` is ``stay``, ``session`` or ``excluded``; all excluded lines are
    one group.  ``first`` is the first clinical line of a stay, with whether
    it lacks a discharge date; ``open`` counts the admin lines that lack one.
    """
    scope = list(inputs.scope)
    unit = F.col("unit")
    kind = F.when(~kept_by_unit(unit, inputs.units.excluded), "excluded") \
        .when(is_session_unit(unit, inputs.units.sessions), "session").otherwise("stay")
    first = F.struct("source_path", "source_row", F.col("discharge_date").isNull().alias("open"))
    lines = inputs.clinical_lines.select(*scope, kind.alias("kind"), "stay_id", "visit_date", first.alias("first")).select(
        *scope, "kind", F.when(F.col("kind") != "excluded", F.col("stay_id")).alias("stay_id"),
        F.when(F.col("kind") == "session", F.col("visit_date")).alias("day"), F.lit(True).alias("clinical"),
        F.when(F.col("kind") == "stay", F.col("first")).alias("first"), F.lit(False).alias("open"))
    if inputs.admin_stays is not None:
        lines = lines.unionByName(inputs.admin_stays.select(
            *scope, F.lit("stay").alias("kind"), "stay_id", F.lit(None).cast("date").alias("day"),
            F.lit(False).alias("clinical"), F.lit(None).alias("first"), F.col("discharge_date").isNull().alias("open")))
    if inputs.admin_sessions is not None:
        lines = lines.unionByName(inputs.admin_sessions.select(
            *scope, F.lit("session").alias("kind"), "stay_id", F.col("visit_date").alias("day"),
            F.lit(False).alias("clinical"), F.lit(None).alias("first"), F.lit(False).alias("open")))
    return lines.groupBy(*scope, "kind", "stay_id", "day").agg(
        F.count_if("clinical").alias("clinical"), F.count_if(~F.col("clinical")).alias("admin"),
        F.min("first").alias("first"), F.count_if("open").alias("open"))


def summary_counts(inputs: MainInputs) -> DataFrame:
    """The fifteen counters as (scope..., position, value), zeros included.

    They follow from the number of lines that each side holds per key, so no
    report is computed for them.
    """
    scope = list(inputs.scope)
    clinical, admin, open_lines = F.col("clinical"), F.col("admin"), F.col("open")
    stay, session = F.col("kind") == "stay", F.col("kind") == "session"
    matched = F.col("stay_id").isNotNull() & (clinical > 0) & (admin > 0)

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0))

    first_open = F.col("first.open")
    sums = {
        1: total(clinical, F.lit(True)), 2: total(clinical, stay | session), 3: F.count_if(stay & (clinical > 0)),
        4: total(clinical, session), 5: total(admin, stay), 6: total(admin, session),
        8: F.count_if(stay & (clinical > 0) & ~matched), 9: total(admin, stay & ~matched),
        11: total(clinical, session & ~matched), 12: total(admin, session & ~matched),
        14: total(F.when(first_open, admin - open_lines).otherwise(open_lines), stay & matched),
        15: total(open_lines, stay & matched & first_open),
    }
    counted = _records_by_key(inputs).groupBy(*scope).agg(*[value.alias(f"c{position}") for position, value in sums.items()])
    # Without any admin line, no clinical record is reported as missing there.
    for family, held, missing in ((inputs.admin_stays, "c5", "c8"), (inputs.admin_sessions, "c6", "c11")):
        if family is None or inputs.require_admin:
            counted = counted.withColumn(missing, F.when(F.col(held) > 0, F.col(missing)).otherwise(0))
    counted = counted.withColumns({"c7": F.col("c8") + F.col("c9"), "c10": F.col("c11") + F.col("c12"),
                                   "c13": F.col("c14") + F.col("c15")})
    pairs = ", ".join(f"{position}, c{position}" for position, _, _ in C.SUMMARY_COUNTERS)
    counts = counted.selectExpr(*[f"`{c}`" for c in scope],
                                f"stack({len(C.SUMMARY_COUNTERS)}, {pairs}) as (position, value)")

    positions = F.sequence(F.lit(1), F.lit(len(C.SUMMARY_COUNTERS)))
    if scope:
        grid = inputs.scope_values.select(*scope, F.explode(positions).alias("position"))
    else:
        grid = inputs.clinical_lines.sparkSession.range(1).select(F.explode(positions).alias("position"))
    return (grid.join(counts, [*scope, "position"], "left")
            .select(*scope, F.col("position").cast("int").alias("position"),
                    F.coalesce(F.col("value"), F.lit(0)).cast("long").alias("value")))


def label_counters(counts: DataFrame) -> DataFrame:
    """Attach section and indicator labels to (position, value) rows."""
    sections = F.create_map(*[x for pos, sec, _ in C.SUMMARY_COUNTERS for x in (F.lit(pos), F.lit(sec))])
    indicators = F.create_map(*[x for pos, _, ind in C.SUMMARY_COUNTERS for x in (F.lit(pos), F.lit(ind))])
    scope = [c for c in counts.columns if c not in ("position", "value")]
    return counts.select(*scope, "position", sections[F.col("position")].alias("section"),
                         indicators[F.col("position")].alias("indicator"), "value")


def reconciliation_summary(inputs: MainInputs) -> DataFrame:
    """Fifteen run counters: input volumes per preparation stage and report sizes per class."""
    return label_counters(summary_counts(inputs))


# ---------------------------------------------------------- three-way

SYSTEM_FLAGS = (("in_admin", "admin_ts", C.ADMIN_SYSTEM), ("in_clinical", "clinical_ts", C.CLINICAL_SYSTEM),
                ("in_procedures", "procedures_ts", C.PROCEDURE_SYSTEM))


def multiway_presence(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per (patient, stay) key: whether each system holds it and its earliest time there.

    One aggregation over the tagged union of the three sources; partial
    aggregation collapses repeated keys before the shuffle.  Null key parts
    group together.
    """
    aggs = []
    for flag, ts, system in SYSTEM_FLAGS:
        aggs.append(F.coalesce(F.bool_or(F.col("system") == system), F.lit(False)).alias(flag))
    for flag, ts, system in SYSTEM_FLAGS:
        aggs.append(F.min(F.when(F.col("system") == system, F.col("ref_ts"))).alias(ts))
    return rows.groupBy(*scope, "patient_id", "stay_id").agg(*aggs)


def status_of(in_admin: Column, in_clinical: Column, in_procedures: Column) -> Column:
    others = in_clinical.cast("int") + in_procedures.cast("int")
    return (F.when(~in_admin & (others >= 1), F.lit(C.STATUS_GHOST))
            .when(in_admin & (others == 0), F.lit(C.STATUS_NO_CLINICAL))
            .when(in_admin & (others == 1), F.lit(C.STATUS_PARTIAL))
            .when(in_admin & (others == 2), F.lit(C.STATUS_OK))
            .otherwise(F.lit(C.STATUS_UNKNOWN)))


def found_in(in_admin: Column, in_clinical: Column, in_procedures: Column) -> Column:
    return F.concat_ws(" ", F.when(in_admin, F.lit(C.ADMIN_SYSTEM)), F.when(in_clinical, F.lit(C.CLINICAL_SYSTEM)),
                       F.when(in_procedures, F.lit(C.PROCEDURE_SYSTEM)))


THREE_WAY_COLUMNS = ("status", "patient_id", "stay_id", "found_in", "admin_ts", "clinical_ts", "procedures_ts")


def three_way_status_rows(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    flags = multiway_presence(rows, scope)
    a, c, p = F.col("in_admin"), F.col("in_clinical"), F.col("in_procedures")
    return flags.select(*scope, status_of(a, c, p).alias("status"), "patient_id", "stay_id",
                        found_in(a, c, p).alias("found_in"), "admin_ts", "clinical_ts", "procedures_ts")


def three_way_status(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Presence status per (patient, stay) with alerts first, OK rows included."""
    out = three_way_status_rows(rows, scope)
    order = [F.col("status").asc_nulls_last(), F.col("stay_id").asc_nulls_last(),
             F.col("patient_id").asc_nulls_last()]
    return with_position(out, order, within=scope).select(*scope, *THREE_WAY_COLUMNS, "position")


def earliest_per_key(rows: DataFrame) -> DataFrame:
    """Per system and (patient, stay) key: the earliest readable time and the row count."""
    return rows.groupBy("system", "patient_id", "stay_id").agg(
        F.min("ref_ts").alias("ref_ts"), F.count(F.lit(1)).alias("row_count"))
