"""File discovery, header checks and folder audits on the export manifest."""

from pyspark.sql import functions as F

from concord.sources import manifest as MF
from concord.sources.tables import read_table


def _files(spark, root):
    return read_table(spark, root, "export_files")


def test_discovery_skips_lock_files_and_keeps_each_path_once(spark, small_root):
    found = MF.discover_files(_files(spark, small_root))
    assert found.where(F.col("file_name").startswith("~")).count() == 0
    assert found.count() == found.select("family", "path").distinct().count()
    families = {r.family for r in found.select("family").distinct().collect()}
    assert families == {"clinical", "admin_stays", "admin_sessions", "tw_admin", "tw_clinical", "tw_procedures"}


def test_discovery_matches_keywords_case_insensitively(spark):
    files = spark.createDataFrame(
        [("/x/main/d", "Extract_ORBIS.xlsx", "/x/main/d/Extract_ORBIS.xlsx"),
         ("/x/main/d", "hexa_NouveauNe.xlsx", "/x/main/d/hexa_NouveauNe.xlsx"),
         ("/x/main/d", "~$orbis.xlsx", "/x/main/d/~$orbis.xlsx"),
         ("/x/triple/d", "orbis_docs.csv", "/x/triple/d/orbis_docs.csv")],
        "folder string, file_name string, path string")
    got = {(r.family, r.file_name) for r in MF.discover_files(files).collect()}
    assert got == {("clinical", "Extract_ORBIS.xlsx"), ("admin_stays", "hexa_NouveauNe.xlsx"),
                   ("tw_clinical", "orbis_docs.csv")}


def test_header_check_names_missing_columns_in_order(spark, small_root):
    checks = MF.header_check(_files(spark, small_root))
    failing = checks.where(~F.col("passes")).collect()
    assert failing, "the sample holds a session file with a misspelled header"
    for row in failing:
        assert row.missing and all(m not in row.found for m in row.missing)
    passing = checks.where("passes").collect()
    assert all(r.missing == [] for r in passing)


def test_header_check_trims_cells_and_reports_every_failure(spark):
    files = spark.createDataFrame(
        [("/x/main/d", "hexa_hospit.xlsx", "/x/main/d/hexa_hospit.xlsx",
          ["Date ", "Nom/Prénom", "Date de naissance", "Dossier", "Date entrée"]),
         ("/x/main/d", "hexa_chimio.xlsx", "/x/main/d/hexa_chimio.xlsx", ["Nom/Prénom", "N° dossier", "Date"]),
         ("/x/main/d", "hexa_dialyse.xlsx", "/x/main/d/hexa_dialyse.xlsx", ["Date"])],
        "folder string, file_name string, path string, header array<string>")
    got = {r.file_name.split("/")[-1]: (r.passes, r.missing)
           for r in MF.header_check(files).withColumn("file_name", F.col("path")).collect()}
    assert got["hexa_hospit.xlsx"] == (True, [])
    assert got["hexa_chimio.xlsx"] == (False, ["Date de naissance", "N° Dossier"])
    assert got["hexa_dialyse.xlsx"] == (False, ["Nom/Prénom", "Date de naissance", "N° Dossier"])


def test_normalize_headers_numbers_repeats(spark):
    files = spark.createDataFrame([("p", ["Date ", "UF", "UF", " UF", "Entrée le", "Entrée le"])],
                                  "path string, header array<string>")
    got = [r.name for r in MF.normalize_headers(files).orderBy("position").collect()]
    assert got == ["Date", "UF", "UF.1", "UF.2", "Entrée le", "Entrée le.1"]


def test_audit_flags_ambiguous_and_partial_families(spark):
    rows = [("/s/main/a", f, f"/s/main/a/{f}") for f in
            ("orbis_1.xlsx", "orbis_2.xlsx", "hexa_hospit.xlsx", "hexa_nouveaune.xlsx", "hexa_ortho.xlsx",
             "hexa_chimio.xlsx", "hexa_dialyse.xlsx")]
    rows += [("/s/main/b", f, f"/s/main/b/{f}") for f in ("orbis.xlsx", "hexa_hospit.xlsx")]
    files = spark.createDataFrame(rows, "folder string, file_name string, path string")
    got = {(r.folder, r.family): (r.files, r.status) for r in MF.audit_manifest(files).collect()}
    assert got[("/s/main/a", "clinical")] == (2, "ambiguous")
    assert got[("/s/main/a", "admin_stays")] == (3, "ok")
    assert got[("/s/main/a", "admin_sessions")] == (2, "partial")
    assert got[("/s/main/b", "clinical")] == (1, "ok")
    assert got[("/s/main/b", "admin_stays")] == (1, "partial")
    assert got[("/s/main/b", "admin_sessions")] == (0, "ok")


def test_reader_dispatch_by_extension(spark):
    files = spark.createDataFrame([("a.XLSX", "/a.XLSX"), ("b.csv", "/b.csv"), ("c.parquet", "/c.parquet"),
                                   ("d.txt", "/d.txt"), ("e", "/e"), ("~$f.xlsx", "/~$f.xlsx")],
                                  "file_name string, path string")
    got = {r.path: (r.extension, r.reader) for r in MF.reader_dispatch(files).collect()}
    assert got == {"/a.XLSX": ("xlsx", "workbook"), "/b.csv": ("csv", "csv"), "/c.parquet": ("parquet", "parquet"),
                   "/d.txt": ("txt", "rejected"), "/e": ("", "rejected")}


def test_required_columns_name_what_is_missing(spark):
    import pytest
    df = spark.createDataFrame([("1", "2")], "IPP string, NDA string")
    with pytest.raises(ValueError, match="DATE_ADM"):
        MF.require_columns(df, ("IPP", "NDA", "DATE_ADM"), "admissions")
    assert MF.require_columns(df, ("IPP",), "admissions") is df


def test_map_columns_renames_vendor_columns(spark):
    import pytest
    df = spark.createDataFrame([("1", "2", "01/05/2024")], "IPP string, NDA string, DATE_ADM string")
    mapped = MF.map_columns(df, {"IPP": "patient_id", "NDA": "stay_id", "DATE_ADM": "ref_text"}, "admissions")
    assert mapped.columns == ["patient_id", "stay_id", "ref_text"]
    with pytest.raises(ValueError, match="IEP"):
        MF.map_columns(df, {"IEP": "stay_id"}, "admissions")


def test_presence_join_pairs_and_lone_rows(spark):
    from concord.operators.presence import presence_join
    left = spark.createDataFrame([("1", None, "a"), ("1", None, "b"), ("2", "d", "c"), (None, None, "n")],
                                 "k string, d string, v string")
    right = spark.createDataFrame([("1", None, "x"), ("3", "d", "y"), (None, None, "z")],
                                  "k string, d string, w string")
    from collections import Counter
    got = Counter((r.k, r.d, r.presence, r.lv, r.rw) for r in presence_join(
        left, right, ["k"], ["d"], ["v"], ["w"], ["lv"], ["rw"]).collect())
    assert got == Counter([("1", None, "both", "a", "x"), ("1", None, "both", "b", "x"),
                           ("2", "d", "left_only", "c", None), (None, None, "left_only", "n", None),
                           ("3", "d", "right_only", None, "y"), (None, None, "right_only", None, "z")])


def test_a_path_listed_twice_is_reported(spark):
    from concord.sources.manifest import audit_manifest, discover_files
    # Made-up manifest rows.
    files = spark.createDataFrame([("/main/a", f"/main/a/{name}", name) for name in ("orbis.xlsx", "orbis.xlsx", "hospit.xlsx")],
                                  "folder string, path string, file_name string")
    found = {r.family: (r.files, r.distinct_paths, r.status) for r in audit_manifest(files).collect()}
    assert found == {"clinical": (2, 1, "duplicate path"), "admin_stays": (1, 1, "partial"), "admin_sessions": (0, 0, "ok")}
    assert discover_files(files).count() == 2
