"""Runs over delivered files and reports by folder: refusals, reruns and restarts, on made-up files."""

import datetime as dt

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from concord.config import COLUMN_HEADERS
from concord.sources.report_store import ReportStore

DAY = dt.date(2025, 3, 4)
ADMIN, CLINICAL, PROCEDURES = ["IPP", "NDA", "DATE_ADM"], ["DATE_DOCUMENT", "IPP_PATIENT", "NUM_SEJOUR"], ["ID_PAT", "NUM_VENUE", "DATE_REALISATION"]


def sound_folder(name: str, patient: str) -> dict:
    return {f"/triple/{name}/HEXA.CSV": [ADMIN, [patient, "1", "01/02/2024"]],
            f"/triple/{name}/orbis.xlsx": [CLINICAL, ["2024-02-01 10:00:00", patient, "1"]],
            f"/triple/{name}/dxcare.csv": [PROCEDURES]}


def statuses(df) -> set:
    return {(r.folder[-1], r.patient_id, r.status, tuple(r.refused_for) if r.refused_for else None) for r in df.collect()}


def clinical_file(*stays) -> list:
    header = list(COLUMN_HEADERS["clinical"].values())
    header = [name.removesuffix(".1") for name in header]
    return [header, *[[stay, "01/01/2024", None, None, None, "NOM", "Prénom", "01/01/1950", *[None] * 8, "3110", *[None] * 3]
                      for stay in stays]]


def stay_file(*stays) -> list:
    return [["Séjours"], [], ["Dossier", "Date ", "Nom/Prénom", "Date de naissance", "Date entrée"],
            *[[f"H {stay}", "02/01/2024", "NOM/Prénom", "01/01/1950", "01/01/2024"] for stay in stays]]


def test_readers_see_the_last_complete_version_of_each_folder(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path), DAY)
    schema = StructType([StructField("x", StringType()), StructField("folder", StringType())])

    def folders(*names):
        return spark.createDataFrame([(n,) for n in names], "folder string")

    def rows(*pairs):
        return {"gaps": spark.createDataFrame(list(pairs), schema)}

    def seen():
        return sorted(map(tuple, store.read("gaps", schema).collect()))

    assert seen() == []
    run = store.begin()
    store.publish(run, folders("/0012", "/b"), rows(("1", "/0012"), ("2", "/b")))
    assert store.begin() == run and {r.folder for r in store.done(run).collect()} == {"/0012", "/b"}
    store.end(run)
    assert seen() == [("1", "/0012"), ("2", "/b")]
    later = store.begin()
    assert later > run and store.done(later).count() == 0
    # A write that was never committed, as a stopped run leaves it.
    rows(("9", "/b"))["gaps"].write.partitionBy("folder").parquet(f"{tmp_path}/gaps_20250304/version=v99999999999999999999")
    store.publish(later, folders("/b"), rows())
    assert seen() == [("1", "/0012")]
