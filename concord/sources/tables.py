"""Loading the export tables.

An export root holds one Parquet dataset per table: the file manifest
(``export_files``) and one row table per file family, each row carrying the
path of the file it came from (``source_path``) and its 1-based data line
(``source_row``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MANIFEST_TABLE = "export_files"
MAIN_ROW_TABLES = ("clinical_export", "admin_stays", "admin_sessions")
TRIPLE_ROW_TABLES = ("admin_visits", "clinical_documents", "procedure_acts")
ROW_TABLES = MAIN_ROW_TABLES + TRIPLE_ROW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One export table as a DataFrame; every data column is text."""
    return spark.read.parquet(table_path(root, name))

