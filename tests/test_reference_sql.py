"""Jobs against their reference SQL in DuckDB, on the small sample."""

import pytest

from concord import jobs
from concord.plans import reports_sql as Q
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "stay_gaps_by_folder": (jobs.stay_gaps_by_folder, Q.STAY_GAPS_BY_FOLDER_SQL),
    "session_gaps_by_folder": (jobs.session_gaps_by_folder, Q.SESSION_GAPS_BY_FOLDER_SQL),
    "missing_discharge_by_folder": (jobs.missing_discharge_by_folder, Q.MISSING_DISCHARGE_BY_FOLDER_SQL),
    "summary_by_folder": (jobs.summary_by_folder, Q.SUMMARY_BY_FOLDER_SQL),
    "three_way_status_by_folder": (jobs.three_way_status_by_folder, Q.THREE_WAY_STATUS_BY_FOLDER_SQL),
    "multiway_presence": (jobs.multiway_presence, Q.MULTIWAY_PRESENCE_SQL),
    "earliest_per_key": (jobs.earliest_per_key, Q.EARLIEST_PER_KEY_SQL),
    "discover_files": (jobs.discover_files, Q.DISCOVER_FILES_SQL),
    "header_check": (jobs.header_check, Q.HEADER_CHECK_SQL),
    "trim_keys": (jobs.trim_keys, Q.TRIM_KEYS_SQL),
    "strip_key_prefix": (jobs.strip_key_prefix_values, Q.STRIP_KEY_PREFIX_SQL),
    "pad_keys": (jobs.pad_keys, Q.PAD_KEYS_SQL),
    "split_names": (jobs.split_names, Q.SPLIT_NAMES_SQL),
    "normalize_dates": (jobs.normalize_dates, Q.NORMALIZE_DATES_SQL),
    "parse_timestamps": (jobs.parse_timestamps, Q.PARSE_TIMESTAMPS_SQL),
    "exclude_units": (jobs.exclude_units_rows, Q.EXCLUDE_UNITS_SQL),
    "route_by_unit": (jobs.route_by_unit_rows, Q.ROUTE_BY_UNIT_SQL),
    "input_volumes": (jobs.input_volumes, Q.INPUT_VOLUMES_SQL),
    "matched_stays": (jobs.matched_stays, Q.MATCHED_STAYS_SQL),
    "repeated_admin_stays": (jobs.repeated_admin_stays, Q.REPEATED_ADMIN_STAYS_SQL),
    "gap_counts_by_month": (jobs.gap_counts_by_month, Q.GAP_COUNTS_BY_MONTH_SQL),
    "gaps_by_source_file": (jobs.gaps_by_source_file, Q.GAPS_BY_SOURCE_FILE_SQL),
    "date_coverage": (jobs.date_coverage, Q.DATE_COVERAGE_SQL),
    "unit_activity": (jobs.unit_activity, Q.UNIT_ACTIVITY_SQL),
    "clinical_first_rows": (jobs.clinical_first_rows, Q.CLINICAL_FIRST_ROWS_SQL),
    "movement_visit_day": (jobs.movement_visit_day, Q.MOVEMENT_VISIT_DAY_SQL),
    "reader_dispatch": (jobs.reader_dispatch, Q.READER_DISPATCH_SQL),
    "quarantined_files": (jobs.quarantined_files, Q.QUARANTINED_FILES_SQL),
    "ingest_admin_sessions": (jobs.ingest_admin_sessions, Q.INGEST_ADMIN_SESSIONS_SQL),
    "ingest_admin_stays": (jobs.ingest_admin_stays, Q.INGEST_ADMIN_STAYS_SQL),
    "ingest_clinical_export": (jobs.ingest_clinical_export, Q.INGEST_CLINICAL_EXPORT_SQL),
    "ingest_three_way": (jobs.ingest_three_way, Q.INGEST_THREE_WAY_SQL),
    "stay_presence": (jobs.stay_presence, Q.STAY_PRESENCE_SQL),
    "audit_manifest": (jobs.audit_manifest, Q.AUDIT_MANIFEST_SQL),
    "normalize_headers": (jobs.normalize_headers, Q.NORMALIZE_HEADERS_SQL),
    "session_presence": (jobs.session_presence, Q.SESSION_PRESENCE_SQL),
    "three_way_display": (jobs.three_way_display, Q.THREE_WAY_DISPLAY_SQL),
    "approx_heavy_units": (jobs.approx_heavy_units, Q.APPROX_HEAVY_UNITS_SQL),
    "anomaly_counts": (jobs.anomaly_counts, Q.ANOMALY_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name):
    job, sql = CASES[name]
    root = data_root("sf0.001")
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("name", ["stay_gaps_by_folder", "summary_by_folder", "normalize_dates", "pad_keys"])
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    job, sql = CASES[name]
    root = data_root("odd")
    assert_same(job(spark, root), root, sql)
