"""Streaming jobs runnable by name: consume every available row, then return the final result.

Each call keeps its stream state and checkpoint in a fresh folder under the
session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from concord.session import work_dir
from concord.streaming import aggregates as A
from concord.streaming.folders import reconcile_new_folders_stream as _folders_stream
from concord.streaming.reconcile import start_reconcile_stream


def stay_gaps_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stay gaps kept current while export lines arrive; the final report once every row is in."""
    return start_reconcile_stream(spark, root, work_dir(spark, "stream")).stay_gaps()


def session_gaps_stream(spark: SparkSession, root: str) -> DataFrame:
    """Session gaps kept current while export lines arrive; the final report once every row is in."""
    return start_reconcile_stream(spark, root, work_dir(spark, "stream")).session_gaps()


def summary_stream(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen counters kept current while export lines arrive; their final values."""
    return start_reconcile_stream(spark, root, work_dir(spark, "stream")).summary()


def three_way_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Three-way status per key kept current as rows arrive; the final status report."""
    return A.three_way_status_stream(spark, root, work_dir(spark, "stream"))


def input_volumes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running line counts per file as lines land; the final counts."""
    return A.input_volumes_stream(spark, root, work_dir(spark, "stream"))


def manifest_watch(spark: SparkSession, root: str) -> DataFrame:
    """Each newly listed file handled once: family assigned and header checked."""
    return A.manifest_watch(spark, root, work_dir(spark, "stream"))


def reconcile_new_folders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Export folders re-audited and re-reconciled as their files and rows land; what was written."""
    return _folders_stream(spark, root, work_dir(spark, "stream"), dt.date.today())
