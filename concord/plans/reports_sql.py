"""Reference SQL (DuckDB dialect) for the reconciliation reports.

Each constant states, in plain SQL over the raw export tables registered as
views under their table names, what one report returns.  The tests run these
statements in DuckDB and compare them with the Spark jobs.  Dates are read
here with regular expressions and ``make_date`` rather than format parsers,
so the two implementations share no reading logic.
"""

from __future__ import annotations

from concord.config import (
    EXCLUDED_UNIT, FOLDER_KINDS, MOVEMENT_HEADER, REQUIRED_COLUMNS, SESSION_UNITS, SUMMARY_COUNTERS,
)
from concord.functions.keys import WHITESPACE

_WS = "'" + WHITESPACE + "'"
_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITESPACE) + "]"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def trim_sql(x: str) -> str:
    return f"trim({x}, {_WS})"


def prefix_sql(x: str) -> str:
    return trim_sql(f"regexp_replace({x}, '^[A-Z]{_WS_CLASS}', '')")


def pad_sql(x: str, width: int = 10) -> str:
    t = trim_sql(x)
    return (f"(CASE WHEN length({t}) >= {width} THEN {t} "
            f"WHEN left({t}, 1) IN ('+', '-') THEN left({t}, 1) || lpad(substr({t}, 2), {width - 1}, '0') "
            f"ELSE lpad({t}, {width}, '0') END)")


def _clean(x: str) -> str:
    t = trim_sql(x)
    return f"(CASE WHEN {t} IN ('', 'nan', 'NaN', 'NaT', 'None') THEN NULL ELSE {t} END)"


def day_sql(x: str) -> str:
    """Calendar day of a mixed-format date cell."""
    t = _clean(x)
    n = f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END)"
    serial = f"(CASE WHEN {n} > 1 AND {n} < 110000 THEN DATE '1899-12-30' + CAST(floor({n}) AS INTEGER) END)"
    p = (f"translate(regexp_extract({t}, '^([0-9./-]+)([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?$', 1), "
         f"'.-', '//')")

    def reading(pattern: str, y: str, m: int, d: int) -> str:
        def g(i: int) -> str:
            return f"CAST(regexp_extract({p}, '{pattern}', {i}) AS INTEGER)"
        year = g(int(y)) if y.isdigit() else f"2000 + {g(int(y[1:]))}"
        return f"(CASE WHEN regexp_full_match({p}, '{pattern}') THEN try(make_date({year}, {g(m)}, {g(d)})) END)"

    readings = [
        reading("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "3", 2, 1),
        reading("([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", "1", 2, 3),
        reading("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "3", 1, 2),
        reading("([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", "+3", 2, 1),
        reading("([0-9]{4})([0-9]{2})([0-9]{2})", "1", 2, 3),
    ]
    return f"coalesce({serial}, {', '.join(readings)})"


def ts_sql(x: str) -> str:
    """Timestamp (no zone) of a date-time cell: year-first, else day-first, else month-first."""
    t = _clean(x)
    clock = "([ T]([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\\.[0-9]+)?)?)?"
    yf = "([0-9]{4})[./-]([0-9]{1,2})[./-]([0-9]{1,2})" + clock
    df = "([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4})" + clock

    def g(pat: str, i: int) -> str:
        return f"regexp_extract({t}, '^{pat}$', {i})"

    def num(pat: str, i: int) -> str:
        return f"coalesce(TRY_CAST(nullif({g(pat, i)}, '') AS INTEGER), 0)"

    def sec(pat: str) -> str:
        return (f"CAST(coalesce(nullif({g(pat, 8)}, ''), '0') || left({g(pat, 9)}, 7) AS DECIMAL(16,6))")

    def mk(pat: str, y: str, m: str, d: str) -> str:
        return (f"(CASE WHEN coalesce(TRY_CAST(nullif({g(pat, 8)}, '') AS INTEGER), 0) < 60 THEN "
                f"try(make_timestamp({y}, {m}, {d}, {num(pat, 5)}, {num(pat, 6)}, {sec(pat)})) END)")

    y1, m1, d1 = (f"CAST({g(yf, i)} AS BIGINT)" for i in (1, 2, 3))
    a, b, y2 = (f"CAST({g(df, i)} AS BIGINT)" for i in (1, 2, 3))
    valid = f"try(make_date({y2}, {b}, {a})) IS NOT NULL"
    year_first = f"(CASE WHEN regexp_full_match({t}, '{yf}') THEN {mk(yf, y1, m1, d1)} END)"
    day_first = (f"(CASE WHEN regexp_full_match({t}, '{df}') THEN "
                 f"(CASE WHEN {valid} THEN {mk(df, y2, b, a)} ELSE {mk(df, y2, a, b)} END) END)")
    return f"CAST(coalesce({year_first}, {day_first}) AS TIMESTAMP)"


def _families_values() -> str:
    rows = []
    for kind, families in FOLDER_KINDS.items():
        for family, keywords in families.items():
            for kw in keywords:
                rows.append(f"({_q(family)}, {_q(kind)}, {_q(kw)})")
    return "(VALUES " + ", ".join(rows) + ") AS fam(family, kind, keyword)"


def _required_values() -> str:
    rows = [f"({_q(f)}, [{', '.join(_q(c) for c in cols)}])" for f, cols in REQUIRED_COLUMNS.items()]
    return "(VALUES " + ", ".join(rows) + ") AS req(family, cols)"


# Manifest CTEs: discovered families, header checks, passing files and the
# movement-column fallback per file.
MANIFEST_CTES = f"""
discovered AS (
  SELECT DISTINCT f.folder, fam.family, f.path, f.file_name
  FROM export_files f, {_families_values()}
  WHERE NOT starts_with(f.file_name, '~')
    AND list_contains(string_split(f.folder, '/'), fam.kind)
    AND contains(lower(f.file_name), fam.keyword)
),
headers AS (
  SELECT path, [{trim_sql('h')} FOR h IN header] AS found FROM export_files WHERE header IS NOT NULL
),
checks AS (
  SELECT d.family, d.path, list_filter(req.cols, lambda c: NOT list_contains(h.found, c)) AS missing, h.found
  FROM discovered d JOIN headers h USING (path) JOIN {_required_values()} USING (family)
),
passing AS (SELECT family, path FROM checks WHERE len(missing) = 0),
fallback AS (
  SELECT path, len(list_filter(found, lambda x: x = {_q(MOVEMENT_HEADER)})) = 1 AS fb FROM headers
)"""

_SESSION_LIST = ", ".join(_q(u) for u in SESSION_UNITS)
_FOLDER = "regexp_extract({}, '^(.*)/[^/]*$', 1)"


def _main_ctes(by_folder: bool, excluded: str | None = EXCLUDED_UNIT, sessions: tuple[str, ...] = SESSION_UNITS) -> str:
    """Prepared main inputs: clinical lines, stays (first line per key), sessions, admin rows.

    With ``by_folder`` every row carries its folder and stays are first lines
    per (folder, key).
    """
    fc = f"{_FOLDER.format('c.source_path')} AS folder, " if by_folder else ""
    fa = f"{_FOLDER.format('a.source_path')} AS folder, " if by_folder else ""
    part = "folder, " if by_folder else ""
    kept = "true" if excluded is None else f"unit IS NULL OR NOT contains(unit, {_q(excluded)})"
    is_session = f"coalesce({trim_sql('unit')} IN ({', '.join(map(_q, sessions))}), false)"
    return MANIFEST_CTES + f""",
cl_lines AS (
  SELECT {fc}c.source_path, c.source_row, {trim_sql('c.stay_id')} AS stay_id,
         {day_sql('c.admit_date')} AS admit_date, {day_sql('c.discharge_date')} AS discharge_date,
         CASE WHEN coalesce(fb.fb, false) THEN {day_sql('c.admit_date')} ELSE {day_sql('c.visit_date')} END AS visit_date,
         c.last_name, c.first_name, c.birth_date, c.unit, c.excluded, c.coding_comment, c.review_comment
  FROM clinical_export c
  JOIN (SELECT DISTINCT path FROM passing WHERE family = 'clinical') p ON p.path = c.source_path
  LEFT JOIN fallback fb ON fb.path = c.source_path
),
cl_kept AS (SELECT * FROM cl_lines WHERE {kept}),
cl_sessions AS (SELECT * FROM cl_kept WHERE {is_session}),
cl_stays AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {part}stay_id ORDER BY source_path, source_row) AS rn
    FROM cl_kept WHERE NOT {is_session}
  ) WHERE rn = 1
),
ad_stays AS (
  SELECT {fa}a.source_path, a.source_row, regexp_extract(a.source_path, '[^/]*$') AS source_file,
         {prefix_sql('a.stay_id')} AS stay_id,
         split_part(a.full_name, '/', 1) AS last_name,
         CASE WHEN contains(a.full_name, '/') THEN substr(a.full_name, strpos(a.full_name, '/') + 1) END AS first_name,
         a.birth_date, {day_sql('a.admit_date')} AS admit_date, {day_sql('a.discharge_date')} AS discharge_date
  FROM admin_stays a JOIN (SELECT DISTINCT path FROM passing WHERE family = 'admin_stays') p ON p.path = a.source_path
),
ad_sessions AS (
  SELECT {fa}a.source_path, a.source_row, {trim_sql('a.stay_id')} AS stay_id,
         split_part(a.full_name, '/', 1) AS last_name,
         CASE WHEN contains(a.full_name, '/') THEN substr(a.full_name, strpos(a.full_name, '/') + 1) END AS first_name,
         a.birth_date, {day_sql('a.visit_date')} AS visit_date
  FROM admin_sessions a JOIN (SELECT DISTINCT path FROM passing WHERE family = 'admin_sessions') p ON p.path = a.source_path
)"""


def _same(alias_a: str, alias_b: str, by_folder: bool) -> str:
    return f" AND {alias_a}.folder = {alias_b}.folder" if by_folder else ""


def _stay_gap_rows_cte(by_folder: bool) -> str:
    f = "folder, " if by_folder else ""
    scope = "WHERE a2.folder = c.folder" if by_folder else ""
    return f""",
stay_gap_rows AS (
  SELECT {f}stay_id, last_name, first_name, birth_date, admit_date, discharge_date,
         'Manquant dans Hexagone' AS gap_origin, excluded, coding_comment, review_comment, source_path, source_row
  FROM cl_stays c
  WHERE NOT EXISTS (SELECT 1 FROM ad_stays a WHERE a.stay_id = c.stay_id{_same('a', 'c', by_folder)})
    AND EXISTS (SELECT 1 FROM ad_stays a2 {scope})
  UNION ALL
  SELECT {f}stay_id, last_name, first_name, birth_date, admit_date, discharge_date,
         'Manquant dans Orbis', NULL, NULL, NULL, source_path, source_row
  FROM ad_stays a
  WHERE NOT EXISTS (SELECT 1 FROM cl_stays c WHERE c.stay_id = a.stay_id{_same('c', 'a', by_folder)})
)"""


def _session_gap_rows_cte(by_folder: bool) -> str:
    f = "folder, " if by_folder else ""
    scope = "WHERE a2.folder = c.folder" if by_folder else ""
    return f""",
session_gap_rows AS (
  SELECT {f}stay_id, last_name, first_name, birth_date, visit_date,
         'Manquant dans Hexagone' AS gap_origin, excluded, coding_comment, review_comment, source_path, source_row
  FROM cl_sessions c
  WHERE NOT EXISTS (SELECT 1 FROM ad_sessions a
                    WHERE a.stay_id = c.stay_id AND a.visit_date IS NOT DISTINCT FROM c.visit_date
                    {_same('a', 'c', by_folder)})
    AND EXISTS (SELECT 1 FROM ad_sessions a2 {scope})
  UNION ALL
  SELECT {f}stay_id, last_name, first_name, birth_date, visit_date,
         'Manquant dans Orbis', NULL, NULL, NULL, source_path, source_row
  FROM ad_sessions a
  WHERE NOT EXISTS (SELECT 1 FROM cl_sessions c
                    WHERE c.stay_id = a.stay_id AND c.visit_date IS NOT DISTINCT FROM a.visit_date
                    {_same('c', 'a', by_folder)})
)"""


def _missing_rows_cte(by_folder: bool) -> str:
    f = "c.folder, " if by_folder else ""
    return f""",
missing_rows AS (
  SELECT {f}c.stay_id, c.last_name, c.first_name, c.birth_date, c.admit_date,
         coalesce(c.discharge_date, a.discharge_date) AS discharge_date,
         CASE WHEN (c.discharge_date IS NULL) <> (a.discharge_date IS NULL) THEN 'Oui' ELSE 'Non' END AS found_elsewhere,
         CASE WHEN c.discharge_date IS NULL AND a.discharge_date IS NOT NULL THEN a.source_file
              WHEN c.discharge_date IS NOT NULL AND a.discharge_date IS NULL THEN 'Orbis'
              ELSE 'Aucun' END AS date_source,
         c.excluded, c.coding_comment, c.review_comment, a.source_path AS admin_path, a.source_row AS admin_row
  FROM cl_stays c JOIN ad_stays a ON a.stay_id = c.stay_id{_same('a', 'c', by_folder)}
  WHERE c.discharge_date IS NULL OR a.discharge_date IS NULL
)"""


def _position(order: str, by_folder: bool) -> str:
    return f"row_number() OVER ({'PARTITION BY folder ' if by_folder else ''}ORDER BY {order}) AS position"


def stay_gaps_sql(by_folder: bool = False) -> str:
    f = "folder, " if by_folder else ""
    return "WITH " + _main_ctes(by_folder) + _stay_gap_rows_cte(by_folder) + f"""
SELECT {f}stay_id, last_name, first_name, birth_date, admit_date, discharge_date, gap_origin,
       excluded, coding_comment, review_comment,
       {_position('admit_date DESC NULLS LAST, stay_id ASC NULLS LAST, source_path, source_row', by_folder)}
FROM stay_gap_rows"""


def session_gaps_sql(by_folder: bool = False) -> str:
    f = "folder, " if by_folder else ""
    return "WITH " + _main_ctes(by_folder) + _session_gap_rows_cte(by_folder) + f"""
SELECT {f}stay_id, last_name, first_name, birth_date, visit_date, gap_origin,
       excluded, coding_comment, review_comment,
       {_position('visit_date DESC NULLS LAST, stay_id ASC NULLS LAST, source_path, source_row', by_folder)}
FROM session_gap_rows"""


def missing_discharge_sql(by_folder: bool = False) -> str:
    f = "folder, " if by_folder else ""
    return "WITH " + _main_ctes(by_folder) + _missing_rows_cte(by_folder) + f"""
SELECT {f}stay_id, last_name, first_name, birth_date, admit_date, discharge_date, found_elsewhere, date_source,
       excluded, coding_comment, review_comment,
       {_position('admit_date DESC NULLS LAST, stay_id ASC NULLS LAST, admin_path, admin_row', by_folder)}
FROM missing_rows"""


_LABELS = "(VALUES " + ", ".join(f"({p}, {_q(s)}, {_q(i)})" for p, s, i in SUMMARY_COUNTERS) + \
    ") AS labels(position, section, indicator)"


def summary_sql(by_folder: bool = False) -> str:
    """The fifteen counters, overall or per main folder (zeros included)."""
    g = "folder, " if by_folder else ""
    grp = "GROUP BY folder" if by_folder else ""

    def count(pos: int, table: str, where: str = "TRUE") -> str:
        return f"SELECT {g}{pos} AS position, count(*) AS value FROM {table} WHERE {where} {grp}"

    counters = " UNION ALL ".join([
        count(1, "cl_lines"), count(2, "cl_kept"), count(3, "cl_stays"), count(4, "cl_sessions"),
        count(5, "ad_stays"), count(6, "ad_sessions"),
        count(7, "stay_gap_rows"), count(8, "stay_gap_rows", "gap_origin = 'Manquant dans Hexagone'"),
        count(9, "stay_gap_rows", "gap_origin = 'Manquant dans Orbis'"),
        count(10, "session_gap_rows"), count(11, "session_gap_rows", "gap_origin = 'Manquant dans Hexagone'"),
        count(12, "session_gap_rows", "gap_origin = 'Manquant dans Orbis'"),
        count(13, "missing_rows"), count(14, "missing_rows", "found_elsewhere = 'Oui'"),
        count(15, "missing_rows", "found_elsewhere = 'Non'"),
    ])
    if by_folder:
        grid = ("(SELECT folders.folder, labels.position, labels.section, labels.indicator FROM "
                "(SELECT DISTINCT folder FROM export_files WHERE list_contains(string_split(folder, '/'), 'main')) "
                "AS folders CROSS JOIN " + _LABELS + ") AS grid")
        join = "LEFT JOIN counters USING (folder, position)"
    else:
        grid = _LABELS
        join = "LEFT JOIN counters USING (position)"
    return ("WITH " + _main_ctes(by_folder) + _stay_gap_rows_cte(by_folder) + _session_gap_rows_cte(by_folder)
            + _missing_rows_cte(by_folder) + f""",
counters AS (SELECT {g}position, sum(value) AS value FROM ({counters}) GROUP BY {g}position)
SELECT {g}CAST(position AS INTEGER) AS position, section, indicator, CAST(coalesce(value, 0) AS BIGINT) AS value
FROM {grid} {join}""")


# Inpatient stays held by one system only, newest admission first.
STAY_GAPS_SQL = stay_gaps_sql()
# Session lines held by one system only, newest visit first.
SESSION_GAPS_SQL = session_gaps_sql()
# Matched stays lacking a discharge date on either side.
MISSING_DISCHARGE_SQL = missing_discharge_sql()
# The fifteen run counters.
RECONCILIATION_SUMMARY_SQL = summary_sql()
# The same reports with every main folder reconciled on its own.
STAY_GAPS_BY_FOLDER_SQL = stay_gaps_sql(by_folder=True)
SESSION_GAPS_BY_FOLDER_SQL = session_gaps_sql(by_folder=True)
MISSING_DISCHARGE_BY_FOLDER_SQL = missing_discharge_sql(by_folder=True)
SUMMARY_BY_FOLDER_SQL = summary_sql(by_folder=True)


def _three_way_ctes(by_folder: bool, listed_only: bool = False) -> str:
    def listed(family: str) -> str:
        return f"WHERE source_path IN (SELECT path FROM passing WHERE family = '{family}')" if listed_only else ""

    f = f"{_FOLDER.format('source_path')} AS folder, " if by_folder else ""
    g = "folder, " if by_folder else ""
    return MANIFEST_CTES + f""",
tw_rows AS (
  SELECT {f}'Hexagone' AS system, {pad_sql('patient_id')} AS patient_id, {pad_sql('stay_id')} AS stay_id,
         {ts_sql('admit_date')} AS ref_ts, source_path, source_row
  FROM admin_visits {listed('tw_admin')}
  UNION ALL
  SELECT {f}'Orbis', {pad_sql('patient_id')}, {pad_sql('stay_id')}, {ts_sql('doc_date')}, source_path, source_row
  FROM clinical_documents {listed('tw_clinical')}
  UNION ALL
  SELECT {f}'DxCare', {pad_sql('patient_id')}, {pad_sql('stay_id')}, {ts_sql('performed_at')}, source_path, source_row
  FROM procedure_acts {listed('tw_procedures')}
),
flags AS (
  SELECT {g}patient_id, stay_id,
         bool_or(system = 'Hexagone') AS a, bool_or(system = 'Orbis') AS c, bool_or(system = 'DxCare') AS p,
         min(ref_ts) FILTER (WHERE system = 'Hexagone') AS admin_ts,
         min(ref_ts) FILTER (WHERE system = 'Orbis') AS clinical_ts,
         min(ref_ts) FILTER (WHERE system = 'DxCare') AS procedures_ts
  FROM tw_rows GROUP BY {g}patient_id, stay_id
)"""


def three_way_status_sql(by_folder: bool = False) -> str:
    g = "folder, " if by_folder else ""
    return "WITH " + _three_way_ctes(by_folder) + f""",
status AS (
  SELECT {g}CASE WHEN NOT a THEN 'Alerte : Dossier fantôme GAM'
              WHEN NOT c AND NOT p THEN 'Alerte : Aucune trace clinique'
              WHEN c AND p THEN 'OK'
              ELSE 'Info : Manque dans un logiciel' END AS status,
         patient_id, stay_id,
         concat_ws(' ', CASE WHEN a THEN 'Hexagone' END, CASE WHEN c THEN 'Orbis' END,
                   CASE WHEN p THEN 'DxCare' END) AS found_in,
         admin_ts, clinical_ts, procedures_ts
  FROM flags
)
SELECT *, {_position('status ASC NULLS LAST, stay_id ASC NULLS LAST, patient_id ASC NULLS LAST', by_folder)}
FROM status"""


# Presence status of each (patient, stay) across the three systems.
THREE_WAY_STATUS_SQL = three_way_status_sql()
THREE_WAY_STATUS_BY_FOLDER_SQL = three_way_status_sql(by_folder=True)

# Presence flags and earliest times per (patient, stay) key.
MULTIWAY_PRESENCE_SQL = "WITH " + _three_way_ctes(False) + """
SELECT patient_id, stay_id, a AS in_admin, c AS in_clinical, p AS in_procedures,
       admin_ts, clinical_ts, procedures_ts
FROM flags"""

# Earliest readable time and row count per system and key.
EARLIEST_PER_KEY_SQL = "WITH " + _three_way_ctes(False) + """
SELECT system, patient_id, stay_id, min(ref_ts) AS ref_ts, count(*) AS row_count
FROM tw_rows GROUP BY system, patient_id, stay_id"""

# Family of each discovered file.
DISCOVER_FILES_SQL = "WITH " + MANIFEST_CTES + """
SELECT folder, family, path, file_name FROM discovered"""

# Required columns missing from each discovered file's header.
HEADER_CHECK_SQL = "WITH " + MANIFEST_CTES + """
SELECT family, path, len(missing) = 0 AS passes, missing, found FROM checks"""

# Clean key of each distinct raw stay number of the clinical and session exports.
TRIM_KEYS_SQL = f"""
SELECT raw, {trim_sql('raw')} AS key FROM (
  SELECT stay_id AS raw FROM clinical_export UNION SELECT stay_id FROM admin_sessions
) WHERE raw IS NOT NULL"""

# Admin stay numbers without their family prefix.
STRIP_KEY_PREFIX_SQL = f"""
SELECT DISTINCT stay_id AS raw, {prefix_sql('stay_id')} AS key FROM admin_stays WHERE stay_id IS NOT NULL"""

# Zero-padded patient and stay numbers of the three-way exports.
PAD_KEYS_SQL = f"""
SELECT raw, {pad_sql('raw')} AS key FROM (
  SELECT patient_id AS raw FROM admin_visits UNION SELECT stay_id FROM admin_visits
  UNION SELECT patient_id FROM clinical_documents UNION SELECT stay_id FROM clinical_documents
  UNION SELECT patient_id FROM procedure_acts UNION SELECT stay_id FROM procedure_acts
) WHERE raw IS NOT NULL"""

# Last and first names split on the first slash.
SPLIT_NAMES_SQL = """
SELECT full_name, split_part(full_name, '/', 1) AS last_name,
       CASE WHEN contains(full_name, '/') THEN substr(full_name, strpos(full_name, '/') + 1) END AS first_name
FROM (SELECT full_name FROM admin_stays UNION SELECT full_name FROM admin_sessions)
WHERE full_name IS NOT NULL"""

# Calendar day of every distinct raw date text of the main exports.
NORMALIZE_DATES_SQL = f"""
SELECT raw, {day_sql('raw')} AS day FROM (
  SELECT admit_date AS raw FROM clinical_export UNION SELECT discharge_date FROM clinical_export
  UNION SELECT visit_date FROM clinical_export UNION SELECT visit_end FROM clinical_export
  UNION SELECT admit_date FROM admin_stays UNION SELECT discharge_date FROM admin_stays
  UNION SELECT visit_date FROM admin_sessions
) WHERE raw IS NOT NULL"""

# Timestamp of every distinct raw reference date of the three-way exports.
PARSE_TIMESTAMPS_SQL = f"""
SELECT raw, {ts_sql('raw')} AS ts FROM (
  SELECT admit_date AS raw FROM admin_visits UNION SELECT doc_date FROM clinical_documents
  UNION SELECT performed_at FROM procedure_acts
) WHERE raw IS NOT NULL"""

# Clinical lines kept by the unit exclusion, and their route.
EXCLUDE_UNITS_SQL = f"""
SELECT source_path, source_row, unit FROM clinical_export
WHERE unit IS NULL OR NOT contains(unit, {_q(EXCLUDED_UNIT)})"""
ROUTE_BY_UNIT_SQL = f"""
SELECT source_path, source_row, unit,
       CASE WHEN coalesce({trim_sql('unit')} IN ({_SESSION_LIST}), false) THEN 'session' ELSE 'stay' END AS route
FROM clinical_export WHERE unit IS NULL OR NOT contains(unit, {_q(EXCLUDED_UNIT)})"""

# Rows delivered per file of every row table.
INPUT_VOLUMES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, source_path AS path, regexp_extract(source_path, '[^/]*$') AS file_name, "
    f"count(*) AS row_count FROM {t} GROUP BY source_path"
    for t in ("clinical_export", "admin_stays", "admin_sessions", "admin_visits", "clinical_documents",
              "procedure_acts"))

# Matched stays with both discharge dates.
MATCHED_STAYS_SQL = "WITH " + _main_ctes(False) + """
SELECT c.stay_id, c.discharge_date AS clinical_discharge, a.discharge_date AS admin_discharge,
       a.source_file AS admin_file, a.source_row AS admin_row
FROM cl_stays c JOIN ad_stays a ON a.stay_id = c.stay_id"""

# Admin stay numbers on two or more lines, with the files holding them.
REPEATED_ADMIN_STAYS_SQL = "WITH " + _main_ctes(False) + """
SELECT stay_id, count(*) AS lines, list_sort(list_distinct(list(source_file))) AS files
FROM ad_stays WHERE stay_id IS NOT NULL GROUP BY stay_id HAVING count(*) >= 2"""

# Gaps per month of admission or visit.
GAP_COUNTS_BY_MONTH_SQL = "WITH " + _main_ctes(False) + _stay_gap_rows_cte(False) + \
    _session_gap_rows_cte(False) + """
SELECT report, month, gap_origin, count(*) AS gaps FROM (
  SELECT 'stay_gaps' AS report, CAST(date_trunc('month', admit_date) AS DATE) AS month, gap_origin FROM stay_gap_rows
  UNION ALL
  SELECT 'session_gaps', CAST(date_trunc('month', visit_date) AS DATE), gap_origin FROM session_gap_rows
) GROUP BY report, month, gap_origin"""

# Gaps per delivering file.
GAPS_BY_SOURCE_FILE_SQL = "WITH " + _main_ctes(False) + _stay_gap_rows_cte(False) + \
    _session_gap_rows_cte(False) + """
SELECT report, gap_origin, path, regexp_extract(path, '[^/]*$') AS file_name, count(*) AS gaps FROM (
  SELECT 'stay_gaps' AS report, gap_origin, source_path AS path FROM stay_gap_rows
  UNION ALL
  SELECT 'session_gaps', gap_origin, source_path FROM session_gap_rows
) GROUP BY report, gap_origin, path"""

# Readable values against rows present for the six reconciliation date columns.
DATE_COVERAGE_SQL = "WITH " + _main_ctes(False) + """
SELECT 'clinical' AS source, 'admit_date' AS column_name, count(admit_date) AS parsed, count(*) AS total FROM cl_kept
UNION ALL SELECT 'clinical', 'visit_day', count(visit_date), count(*) FROM cl_kept
UNION ALL SELECT 'clinical', 'discharge_date', count(discharge_date), count(*) FROM cl_kept
UNION ALL SELECT 'admin_stays', 'admit_date', count(admit_date), count(*) FROM ad_stays
UNION ALL SELECT 'admin_stays', 'discharge_date', count(discharge_date), count(*) FROM ad_stays
UNION ALL SELECT 'admin_sessions', 'visit_date', count(visit_date), count(*) FROM ad_sessions"""

# Clinical lines per trimmed unit, with exclusion, route and distinct stays.
UNIT_ACTIVITY_SQL = f"""
SELECT u AS unit, coalesce(bool_or(x), false) AS excluded, max(r) AS route, count(*) AS lines,
       count(DISTINCT k) AS stays
FROM (
  SELECT {trim_sql('unit')} AS u, coalesce(contains(unit, {_q(EXCLUDED_UNIT)}), false) AS x,
         CASE WHEN coalesce(contains(unit, {_q(EXCLUDED_UNIT)}), false) THEN NULL
              WHEN coalesce({trim_sql('unit')} IN ({_SESSION_LIST}), false) THEN 'session' ELSE 'stay' END AS r,
         {trim_sql('stay_id')} AS k
  FROM clinical_export
) GROUP BY u"""

# First clinical line per inpatient stay, raw dates kept.
CLINICAL_FIRST_ROWS_SQL = f"""
SELECT stay_id, source_path, source_row, admit_date, discharge_date FROM (
  SELECT {trim_sql('stay_id')} AS stay_id, source_path, source_row, admit_date, discharge_date,
         row_number() OVER (PARTITION BY {trim_sql('stay_id')} ORDER BY source_path, source_row) AS rn
  FROM clinical_export
  WHERE (unit IS NULL OR NOT contains(unit, {_q(EXCLUDED_UNIT)}))
    AND NOT coalesce({trim_sql('unit')} IN ({_SESSION_LIST}), false)
) WHERE rn = 1"""

# Visit day of every clinical line, with the per-file movement fallback.
MOVEMENT_VISIT_DAY_SQL = "WITH " + MANIFEST_CTES + f"""
SELECT c.source_path, c.source_row, coalesce(fb.fb, false) AS fallback,
       CASE WHEN coalesce(fb.fb, false) THEN {day_sql('c.admit_date')} ELSE {day_sql('c.visit_date')} END AS visit_day
FROM clinical_export c LEFT JOIN fallback fb ON fb.path = c.source_path"""

# Choice of reader per listed file.
READER_DISPATCH_SQL = """
SELECT path, CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '[^.]*$')) ELSE '' END AS extension,
       CASE lower(CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '[^.]*$') ELSE '' END)
            WHEN 'xlsx' THEN 'workbook' WHEN 'xls' THEN 'workbook' WHEN 'csv' THEN 'csv'
            WHEN 'parquet' THEN 'parquet' ELSE 'rejected' END AS reader
FROM export_files WHERE NOT starts_with(file_name, '~')"""

# Failing files with the rows they held and the missing columns.
QUARANTINED_FILES_SQL = "WITH " + MANIFEST_CTES + """,
row_counts AS (
  SELECT 'clinical' AS family, source_path AS path, count(*) AS n FROM clinical_export GROUP BY source_path
  UNION ALL SELECT 'admin_stays', source_path, count(*) FROM admin_stays GROUP BY source_path
  UNION ALL SELECT 'admin_sessions', source_path, count(*) FROM admin_sessions GROUP BY source_path
  UNION ALL SELECT 'tw_admin', source_path, count(*) FROM admin_visits GROUP BY source_path
  UNION ALL SELECT 'tw_clinical', source_path, count(*) FROM clinical_documents GROUP BY source_path
  UNION ALL SELECT 'tw_procedures', source_path, count(*) FROM procedure_acts GROUP BY source_path
)
SELECT c.family, c.path, CAST(coalesce(r.n, 0) AS BIGINT) AS row_count, c.missing
FROM checks c LEFT JOIN row_counts r ON r.family = c.family AND r.path = c.path
WHERE len(c.missing) > 0"""

# Canonical admin session rows of passing files.
INGEST_ADMIN_SESSIONS_SQL = "WITH " + _main_ctes(False) + """
SELECT regexp_extract(source_path, '[^/]*$') AS source_file, source_row, stay_id, last_name, first_name,
       birth_date, visit_date
FROM ad_sessions"""

# Canonical admin stay rows of passing files.
INGEST_ADMIN_STAYS_SQL = "WITH " + _main_ctes(False) + """
SELECT source_file, source_row, stay_id, last_name, first_name, birth_date, admit_date, discharge_date
FROM ad_stays"""

# Canonical clinical lines of passing files.
INGEST_CLINICAL_EXPORT_SQL = "WITH " + _main_ctes(False) + """
SELECT regexp_extract(source_path, '[^/]*$') AS source_file, source_row, stay_id, admit_date, discharge_date,
       visit_date, last_name, first_name, birth_date, unit, excluded, coding_comment, review_comment
FROM cl_lines"""

# Canonical presence rows of the three-way exports.
INGEST_THREE_WAY_SQL = "WITH " + _three_way_ctes(False, listed_only=True) + """
SELECT system, patient_id, stay_id, ref_ts, regexp_extract(source_path, '[^/]*$') AS source_file, source_row
FROM tw_rows"""

# Every stay pair as both, every stay gap as a lone row.
STAY_PRESENCE_SQL = "WITH " + _main_ctes(False) + _stay_gap_rows_cte(False) + """
SELECT c.stay_id, 'both' AS presence, c.source_path AS clinical_path, c.source_row AS clinical_row,
       a.source_path AS admin_path, a.source_row AS admin_row
FROM cl_stays c JOIN ad_stays a ON a.stay_id = c.stay_id
UNION ALL
SELECT stay_id, CASE WHEN gap_origin = 'Manquant dans Hexagone' THEN 'left_only' ELSE 'right_only' END,
       CASE WHEN gap_origin = 'Manquant dans Hexagone' THEN source_path END,
       CASE WHEN gap_origin = 'Manquant dans Hexagone' THEN source_row END,
       CASE WHEN gap_origin = 'Manquant dans Orbis' THEN source_path END,
       CASE WHEN gap_origin = 'Manquant dans Orbis' THEN source_row END
FROM stay_gap_rows"""

_KIND_FAMILIES = "(VALUES " + ", ".join(
    f"({_q(kind)}, {_q(family)})" for kind, families in FOLDER_KINDS.items() for family in families
) + ") AS kf(kind, family)"

# Files per folder and family with the readiness status.
AUDIT_MANIFEST_SQL = "WITH " + MANIFEST_CTES + f""",
folders AS (
  SELECT DISTINCT folder,
         CASE WHEN list_contains(string_split(folder, '/'), 'main') THEN 'main'
              WHEN list_contains(string_split(folder, '/'), 'triple') THEN 'triple' END AS kind
  FROM export_files
),
counts AS (SELECT folder, family, count(*) AS files, count(DISTINCT path) AS distinct_paths
           FROM discovered JOIN export_files USING (folder, path, file_name) GROUP BY folder, family),
grid AS (
  SELECT f.folder, kf.family, coalesce(c.files, 0) AS files, coalesce(c.distinct_paths, 0) AS distinct_paths
  FROM folders f JOIN {_KIND_FAMILIES} ON kf.kind = f.kind
  LEFT JOIN counts c ON c.folder = f.folder AND c.family = kf.family
),
admin AS (SELECT folder, sum(files) FILTER (WHERE family IN ('admin_stays', 'admin_sessions')) AS n
          FROM grid GROUP BY folder)
SELECT g.folder, g.family, CAST(g.files AS BIGINT) AS files, CAST(g.distinct_paths AS BIGINT) AS distinct_paths,
       CASE WHEN g.distinct_paths < g.files THEN 'duplicate path'
            WHEN g.family IN ('admin_stays', 'admin_sessions') AND coalesce(a.n, 0) = 0 THEN 'missing'
            WHEN g.family IN ('admin_stays', 'admin_sessions') AND g.files IN (0, 3) THEN 'ok'
            WHEN g.family IN ('admin_stays', 'admin_sessions') THEN 'partial'
            WHEN g.files = 0 THEN 'missing'
            WHEN g.files > 1 THEN 'ambiguous'
            ELSE 'ok' END AS status
FROM grid g JOIN admin a USING (folder)"""

# Clean, unique column names of every header cell.
NORMALIZE_HEADERS_SQL = f"""
SELECT path, position, raw,
       CASE WHEN row_number() OVER (PARTITION BY path, {trim_sql('raw')} ORDER BY position) > 1
            THEN {trim_sql('raw')} || '.' || CAST(row_number() OVER (PARTITION BY path, {trim_sql('raw')}
                                                                     ORDER BY position) - 1 AS VARCHAR)
            ELSE {trim_sql('raw')} END AS name
FROM (
  SELECT path, CAST(generate_subscripts(header, 1) AS INTEGER) AS position, unnest(header) AS raw
  FROM export_files WHERE header IS NOT NULL
)"""

# Session pairs and lone session lines.
SESSION_PRESENCE_SQL = "WITH " + _main_ctes(False) + _session_gap_rows_cte(False) + """
SELECT c.stay_id, c.visit_date AS visit_day, 'both' AS presence, c.source_path AS clinical_path,
       c.source_row AS clinical_row, a.source_path AS admin_path, a.source_row AS admin_row
FROM cl_sessions c JOIN ad_sessions a ON a.stay_id = c.stay_id AND a.visit_date IS NOT DISTINCT FROM c.visit_date
UNION ALL
SELECT stay_id, visit_date, CASE WHEN gap_origin = 'Manquant dans Hexagone' THEN 'left_only' ELSE 'right_only' END,
       CASE WHEN gap_origin = 'Manquant dans Hexagone' THEN source_path END,
       CASE WHEN gap_origin = 'Manquant dans Hexagone' THEN source_row END,
       CASE WHEN gap_origin = 'Manquant dans Orbis' THEN source_path END,
       CASE WHEN gap_origin = 'Manquant dans Orbis' THEN source_row END
FROM session_gap_rows"""

# The three-way status in its delivered layout.
THREE_WAY_DISPLAY_SQL = """
SELECT status AS "Statut", patient_id AS "IPP", stay_id AS "IEP", found_in AS "Logiciels_trouves",
       admin_ts AS "Date_Ref_GAM", clinical_ts AS "Date_Ref_Orbis", procedures_ts AS "Date_Ref_DxCare"
FROM (""" + THREE_WAY_STATUS_SQL + ")"

# Units holding at least 2% of clinical lines.
APPROX_HEAVY_UNITS_SQL = f"""
SELECT u AS unit, CAST(n AS DOUBLE) AS est_lines, n / (SELECT count(*) FROM clinical_export) AS share
FROM (SELECT {trim_sql('unit')} AS u, count(*) AS n FROM clinical_export GROUP BY 1)
WHERE n >= 0.02 * (SELECT count(*) FROM clinical_export)"""

# Size of each anomaly report in total and per class.
ANOMALY_COUNTS_SQL = "WITH " + _main_ctes(False) + _stay_gap_rows_cte(False) + _session_gap_rows_cte(False) + \
    _missing_rows_cte(False) + """,
tw AS (""" + THREE_WAY_STATUS_SQL + """),
labels(report, label) AS (VALUES
  ('stay_gaps', 'Manquant dans Hexagone'), ('stay_gaps', 'Manquant dans Orbis'),
  ('session_gaps', 'Manquant dans Hexagone'), ('session_gaps', 'Manquant dans Orbis'),
  ('missing_discharge', 'Oui'), ('missing_discharge', 'Non'),
  ('missing_discharge_source', 'Orbis'), ('missing_discharge_source', 'Aucun'),
  ('three_way_status', 'Alerte : Dossier fantôme GAM'), ('three_way_status', 'Alerte : Aucune trace clinique'),
  ('three_way_status', 'Info : Manque dans un logiciel'), ('three_way_status', 'OK')),
tagged AS (
  SELECT 'stay_gaps' AS report, gap_origin AS label FROM stay_gap_rows
  UNION ALL SELECT 'session_gaps', gap_origin FROM session_gap_rows
  UNION ALL SELECT 'missing_discharge', found_elsewhere FROM missing_rows
  UNION ALL SELECT 'missing_discharge_source', date_source FROM missing_rows
  UNION ALL SELECT 'three_way_status', status FROM tw
),
all_labels AS (SELECT report, label FROM labels UNION SELECT report, label FROM tagged
               WHERE report = 'missing_discharge_source')
SELECT l.report, l.label, CAST(count(t.label) AS BIGINT) AS row_count
FROM all_labels l LEFT JOIN tagged t ON t.report = l.report AND t.label = l.label
GROUP BY l.report, l.label
UNION ALL
SELECT r.report, 'total', CAST(count(t.report) AS BIGINT)
FROM (VALUES ('stay_gaps'), ('session_gaps'), ('missing_discharge'), ('missing_discharge_source'),
             ('three_way_status')) AS r(report)
LEFT JOIN tagged t ON t.report = r.report GROUP BY r.report"""

# Session gaps by day; a gap day is taken by the day before if that is free and from the other system.
SHIFTED_SESSIONS_SQL = "WITH RECURSIVE " + _main_ctes(False) + _session_gap_rows_cte(False) + """,
gap_days AS (
  SELECT stay_id, visit_date, gap_origin, count(*) AS lines,
         row_number() OVER (PARTITION BY stay_id ORDER BY visit_date) AS n
  FROM session_gap_rows GROUP BY stay_id, visit_date, gap_origin
),
pairable AS (SELECT * FROM gap_days WHERE stay_id <> '' AND visit_date IS NOT NULL),
walk AS (
  SELECT stay_id, visit_date, gap_origin, lines, n, false AS taken FROM pairable WHERE n = 1
  UNION ALL
  SELECT d.stay_id, d.visit_date, d.gap_origin, d.lines, d.n,
         NOT w.taken AND d.visit_date = w.visit_date + 1 AND d.gap_origin <> w.gap_origin
  FROM walk w JOIN pairable d ON d.stay_id = w.stay_id AND d.n = w.n + 1
),
found AS (
  SELECT a.stay_id, a.visit_date, b.visit_date AS other_date, a.gap_origin, a.lines + coalesce(b.lines, 0) AS lines
  FROM walk a LEFT JOIN walk b ON b.stay_id = a.stay_id AND b.n = a.n + 1 AND b.taken
  WHERE NOT a.taken
  UNION ALL
  SELECT stay_id, visit_date, NULL, gap_origin, lines FROM gap_days
  WHERE NOT coalesce(stay_id <> '' AND visit_date IS NOT NULL, false)
)
SELECT stay_id, CASE WHEN gap_origin = 'Manquant dans Hexagone' THEN visit_date ELSE other_date END AS clinical_day,
       CASE WHEN gap_origin = 'Manquant dans Hexagone' THEN other_date ELSE visit_date END AS admin_day,
       CASE WHEN other_date IS NULL THEN gap_origin ELSE 'Décalée' END AS finding, CAST(lines AS BIGINT) AS lines
FROM found"""


def _conflict(field: str, clinical: str, admin: str, name: bool = False) -> str:
    a, b = (f"nullif({trim_sql(x)}, '')" if name else x for x in (clinical, admin))
    differ = f"lower({a}) <> lower({b})" if name else f"{a} <> {b}"
    return (f"SELECT c.stay_id, {_q(field)} AS field, CAST({a} AS VARCHAR) AS clinical_value, "
            f"CAST({b} AS VARCHAR) AS admin_value, a.source_path AS admin_path, a.source_row AS admin_row "
            f"FROM cl_stays c JOIN ad_stays a ON a.stay_id = c.stay_id WHERE {differ}")


# Fields on which a stay's two records disagree.
CONFLICTING_STAY_DETAILS_SQL = "WITH " + _main_ctes(False) + " " + " UNION ALL ".join([
    _conflict("last_name", "c.last_name", "a.last_name", name=True),
    _conflict("first_name", "c.first_name", "a.first_name", name=True),
    _conflict("birth_date", day_sql("c.birth_date"), day_sql("a.birth_date")),
    _conflict("admit_date", "c.admit_date", "a.admit_date"),
    _conflict("discharge_date", "c.discharge_date", "a.discharge_date"),
])

# Value of what the admin system lacks, per report and unit; each stay and each session day counts once.
UNBILLED_VALUE_SQL = "WITH " + _main_ctes(False) + _stay_gap_rows_cte(False) + _session_gap_rows_cte(False) + f""",
lone AS (
  SELECT DISTINCT 'stay_gaps' AS report, source_path, source_row FROM stay_gap_rows WHERE gap_origin = 'Manquant dans Hexagone'
  UNION ALL
  SELECT report, source_path, source_row FROM (
    SELECT DISTINCT ON (CASE WHEN stay_id <> '' AND visit_date IS NOT NULL THEN stay_id || '@' || visit_date
                             ELSE source_row || '#' || source_path END)
           'session_gaps' AS report, source_path, source_row
    FROM session_gap_rows WHERE gap_origin = 'Manquant dans Hexagone'
    ORDER BY source_path, source_row)
),
amounts AS (
  SELECT DISTINCT source_path, source_row, {trim_sql('unit')} AS unit,
         regexp_replace(ghs_value, '{_WS_CLASS}', '', 'g') AS amount
  FROM clinical_export
)
SELECT report, unit, count(*) AS gaps, count(*) FILTER (regexp_full_match(amount, '[0-9]{{1,16}}([.,][0-9]{{1,2}})?')) AS valued,
       CAST(coalesce(sum(TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)))
                     FILTER (regexp_full_match(amount, '[0-9]{{1,16}}([.,][0-9]{{1,2}})?')), 0) AS DECIMAL(38,2)) AS value
FROM lone JOIN amounts USING (source_path, source_row) GROUP BY report, unit"""


def _first_of(field: str) -> str:
    return f"arg_min({field}, (is_admin, source_path, source_row)) FILTER ({field} IS NOT NULL) AS {field}"


def _stay_line(columns: str, table: str) -> str:
    return (f"SELECT stay_id, source_path, source_row, {columns}, nullif({trim_sql('last_name')}, '') AS last_name, "
            f"nullif({trim_sql('first_name')}, '') AS first_name, {day_sql('birth_date')} AS birth_date, admit_date, "
            f"discharge_date FROM {table}")


_CONSOLIDATED_CTES = _main_ctes(False) + f""",
stay_lines AS (
  {_stay_line("false AS is_admin", "cl_kept")} WHERE NOT coalesce({trim_sql('unit')} IN ({_SESSION_LIST}), false)
  UNION ALL {_stay_line("true AS is_admin", "ad_stays")}
),
consolidated AS (
  SELECT stay_id, {", ".join(map(_first_of, ("last_name", "first_name", "birth_date", "admit_date", "discharge_date")))},
         coalesce(arg_min(CASE WHEN is_admin THEN regexp_extract(source_path, '[^/]*$') ELSE 'Orbis' END,
                          (is_admin, source_path, source_row)) FILTER (discharge_date IS NOT NULL), 'Aucun') AS discharge_source,
         bool_or(NOT is_admin) AS in_clinical, bool_or(is_admin) AS in_admin
  FROM stay_lines WHERE stay_id <> '' GROUP BY stay_id
)"""

# One record per stay number, each field from the first line that holds it.
CONSOLIDATED_STAYS_SQL = "WITH " + _CONSOLIDATED_CTES + " SELECT * FROM consolidated"

# Pairs of stays of one patient that share a night or have the same dates.
OVERLAPPING_STAYS_SQL = "WITH " + _CONSOLIDATED_CTES + """
SELECT a.stay_id, b.stay_id AS other_stay_id, a.last_name, a.first_name, a.birth_date,
       CAST(least(a.discharge_date, b.discharge_date) - greatest(a.admit_date, b.admit_date) AS INTEGER) AS nights,
       a.in_admin AND b.in_admin AS both_in_admin
FROM consolidated a JOIN consolidated b
  ON a.stay_id < b.stay_id AND a.birth_date = b.birth_date AND lower(a.last_name) = lower(b.last_name)
 AND lower(a.first_name) = lower(b.first_name)
WHERE a.discharge_date >= a.admit_date AND b.discharge_date >= b.admit_date
  AND (least(a.discharge_date, b.discharge_date) > greatest(a.admit_date, b.admit_date)
       OR (a.admit_date = b.admit_date AND a.discharge_date = b.discharge_date))"""

# Intervals of at least twice the median one between the session days of a stay.
SESSIONS_MISSING_EVERYWHERE_SQL = "WITH " + _main_ctes(False) + """,
series AS (
  SELECT stay_id, visit_date FROM cl_sessions WHERE stay_id <> '' AND visit_date IS NOT NULL
  UNION SELECT stay_id, visit_date FROM ad_sessions WHERE stay_id <> '' AND visit_date IS NOT NULL
),
steps AS (
  SELECT a.stay_id, a.visit_date AS last_day, min(b.visit_date) AS next_day, min(b.visit_date) - a.visit_date AS days
  FROM series a JOIN series b ON b.stay_id = a.stay_id AND b.visit_date > a.visit_date GROUP BY a.stay_id, a.visit_date
)
SELECT stay_id, last_day, next_day, CAST(usual AS DOUBLE) AS usual, CAST(floor(days / usual) AS BIGINT) - 1 AS missing
FROM steps JOIN (SELECT stay_id, median(days) AS usual FROM steps GROUP BY stay_id) USING (stay_id) WHERE days >= 2 * usual"""


def _reports_under(excluded: str | None, sessions: tuple[str, ...]) -> str:
    """The rows of the three gap reports under one set of unit rules."""
    person = "stay_id, last_name, first_name, birth_date"
    notes = "excluded, coding_comment, review_comment"
    return ("WITH " + _main_ctes(False, excluded, sessions) + _stay_gap_rows_cte(False) + _session_gap_rows_cte(False)
            + _missing_rows_cte(False) + f"""
SELECT 'stay_gaps' AS report, {person}, admit_date AS day, discharge_date, gap_origin AS finding, NULL AS date_source, {notes}
FROM stay_gap_rows
UNION ALL SELECT 'session_gaps', {person}, visit_date, NULL, gap_origin, NULL, {notes} FROM session_gap_rows
UNION ALL SELECT 'missing_discharge', {person}, admit_date, discharge_date, found_elsewhere, date_source, {notes}
FROM missing_rows""")


# Gap report rows that today's and the planned unit rules give a different number of times.
RULE_CHANGE_IMPACT_SQL = f"""
SELECT * EXCLUDE (in_new), count(*) FILTER (NOT in_new) AS old_rows, count(*) FILTER (in_new) AS new_rows
FROM (SELECT *, false AS in_new FROM ({_reports_under(EXCLUDED_UNIT, SESSION_UNITS)})
      UNION ALL SELECT *, true FROM ({_reports_under(None, ("1400", "1401"))}))
GROUP BY ALL HAVING old_rows <> new_rows"""


def _settled(report: str, day: str, holder: str, origin: str, same_day: str) -> str:
    return f"""
SELECT g.folder, '{report}' AS report, g.stay_id, g.{day} AS day, g.gap_origin,
       (SELECT arg_min(h.folder, (regexp_extract(h.folder, '[^/]*$'), h.folder)) FROM {holder} h
        WHERE h.stay_id = g.stay_id{same_day}) AS settled_by
FROM {report[:-1]}_rows g WHERE g.gap_origin = '{origin}'"""


_SAME_DAY = " AND h.visit_date IS NOT DISTINCT FROM g.visit_date"

# Each folder's gaps with the folder, first by delivery date, that holds the missing line.
REVISE_FOLDER_REPORTS_SQL = "WITH " + _main_ctes(True) + _stay_gap_rows_cte(True) + _session_gap_rows_cte(True) + " UNION ALL ".join([
    _settled("stay_gaps", "admit_date", "ad_stays", "Manquant dans Hexagone", ""),
    _settled("stay_gaps", "admit_date", "cl_stays", "Manquant dans Orbis", ""),
    _settled("session_gaps", "visit_date", "ad_sessions", "Manquant dans Hexagone", _SAME_DAY),
    _settled("session_gaps", "visit_date", "cl_sessions", "Manquant dans Orbis", _SAME_DAY),
])
