"""The export file manifest: family discovery, header checks and folder audits.

The manifest (one row per file of an export folder, with its raw header
cells) is small next to the row tables, so these operators work on it
before any data row is read.  Families are assigned by projection rather
than by joining to a keyword table, so discovery needs no shuffle beyond
removing repeated paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.config import FOLDER_KINDS, MOVEMENT_HEADER, REQUIRED_COLUMNS
from concord.functions.keys import trim_key
from concord.functions.paths import extension_of

# Reader chosen for each file extension.
READERS: dict[str, str] = {"xlsx": "workbook", "xls": "workbook", "csv": "csv", "parquet": "parquet"}


def folder_kind(folder: Column) -> Column:
    """``main`` or ``triple`` from the folder path's segments, else null."""
    segments = F.split(folder, "/")
    kind = F.lit(None).cast("string")
    for name in reversed(list(FOLDER_KINDS)):
        kind = F.when(F.array_contains(segments, name), F.lit(name)).otherwise(kind)
    return kind


def discover_files(files: DataFrame, kinds: dict[str, dict[str, tuple[str, ...]]] = FOLDER_KINDS) -> DataFrame:
    """One row per (family, file) whose name holds one of the family's keywords.

    Lock files (names starting with ``~``) are skipped; keywords compare
    lower-cased as substrings; a file matching several keywords of a family
    appears once for it, and may belong to several families.
    """
    return listed_by_family(files, kinds).dropDuplicates(["family", "path"])


def listed_by_family(files: DataFrame, kinds: dict[str, dict[str, tuple[str, ...]]] = FOLDER_KINDS) -> DataFrame:
    """As ``discover_files``, but a path that the manifest lists several times is there as often."""
    kind = folder_kind(F.col("folder"))
    name = F.lower(F.col("file_name"))
    matches = []
    for kind_name, families in kinds.items():
        for family, keywords in families.items():
            hit = F.lit(False)
            for keyword in keywords:
                hit = hit | name.contains(keyword.lower())
            matches.append(F.when((kind == kind_name) & hit, F.lit(family)))
    return (
        files.where(~F.col("file_name").startswith("~"))
        .select("folder", "path", "file_name", F.explode(F.array(*matches)).alias("family"))
        .where(F.col("family").isNotNull())
        .select("folder", "family", "path", "file_name")
    )


def trimmed_header(header: Column) -> Column:
    return F.transform(header, lambda cell: trim_key(cell))


def required_columns(family: Column, required: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> Column:
    expr = F.array().cast("array<string>")
    for name, columns in required.items():
        expr = F.when(family == name, F.array(*[F.lit(c) for c in columns])).otherwise(expr)
    return expr


def header_check(files: DataFrame, required: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> DataFrame:
    """Required columns missing from each discovered file's trimmed header.

    Every failing file is reported, not only the first; extra columns are
    allowed and names compare exactly.
    """
    headers = files.where(F.col("header").isNotNull()).select("path", trimmed_header(F.col("header")).alias("found"))
    discovered = discover_files(files).select("family", "path")
    return (
        discovered.join(headers, "path")
        .withColumn("missing", F.array_except(required_columns(F.col("family"), required), F.col("found")))
        .select("family", "path", (F.size("missing") == 0).alias("passes"), "missing", "found")
    )


def column_names(header: Column) -> Column:
    """A header's trimmed cells, repeats numbered ``.1``, ``.2``..."""
    trimmed = trimmed_header(header)
    # Occurrences up to and including position i, minus the cell itself.
    return F.transform(trimmed, lambda name, i: _numbered(trimmed, name, i))


def normalize_headers(files: DataFrame) -> DataFrame:
    """Unique column names per file: trimmed text, repeats numbered ``.1``, ``.2``...

    Computed with array functions inside each manifest row, so no shuffle.
    """
    return (
        files.where(F.col("header").isNotNull())
        .select("path", F.arrays_zip(F.col("header").alias("raw"), column_names(F.col("header")).alias("name"))
                .alias("cells"))
        .select("path", F.posexplode("cells").alias("pos", "cell"))
        .select("path", (F.col("pos") + 1).cast("int").alias("position"),
                F.col("cell.raw").alias("raw"), F.col("cell.name").alias("name"))
    )


def _numbered(trimmed: Column, name: Column, i: Column) -> Column:
    earlier = F.size(F.filter(F.slice(trimmed, 1, i + 1), lambda other: other == name)) - 1
    return F.when(earlier > 0, F.concat(name, F.lit("."), earlier.cast("string"))).otherwise(name)


def movement_fallback(header: Column, movement: str = MOVEMENT_HEADER) -> Column:
    """True when the trimmed header holds the movement column name only once."""
    return F.size(F.filter(trimmed_header(header), lambda cell: cell == movement)) == 1


def audit_manifest(files: DataFrame) -> DataFrame:
    """Per folder and family of its kind: file counts and a readiness status.

    ``duplicate path`` when a path repeats; single-file families are
    ``missing`` or ``ambiguous`` unless they hold exactly one file; admin
    families need 0 or exactly 3 files and are ``missing`` only when both
    are empty.
    """
    discovered = listed_by_family(files)
    counts = discovered.groupBy("folder", "family").agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct("path").alias("distinct_paths"))
    kind = folder_kind(F.col("folder"))
    family_lists = F.lit(None).cast("array<string>")
    for kind_name, families in FOLDER_KINDS.items():
        family_lists = F.when(kind == kind_name, F.array(*[F.lit(f) for f in families])).otherwise(family_lists)
    grid = (files.select("folder").distinct()
            .select("folder", F.explode(family_lists).alias("family")))
    joined = (grid.join(counts, ["folder", "family"], "left")
              .fillna(0, subset=["files", "distinct_paths"]))
    admin_total = F.sum(F.when(F.col("family").isin("admin_stays", "admin_sessions"), F.col("files"))
                        ).over(_by_folder())
    files_col, family = F.col("files"), F.col("family")
    status = (
        F.when(F.col("distinct_paths") < files_col, F.lit("duplicate path"))
        .when(family.isin("admin_stays", "admin_sessions") & (admin_total == 0), F.lit("missing"))
        .when(family.isin("admin_stays", "admin_sessions") & ((files_col == 0) | (files_col == 3)), F.lit("ok"))
        .when(family.isin("admin_stays", "admin_sessions"), F.lit("partial"))
        .when(files_col == 0, F.lit("missing"))
        .when(files_col > 1, F.lit("ambiguous"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("folder", "family", files_col.cast("long").alias("files"),
                         F.col("distinct_paths").cast("long").alias("distinct_paths"), status.alias("status"))


def _by_folder():
    from pyspark.sql import Window
    return Window.partitionBy("folder")


def reader_dispatch(files: DataFrame) -> DataFrame:
    """Reader for each listed file from its lower-cased extension; others are rejected."""
    ext = extension_of(F.col("file_name"))
    reader = F.lit("rejected")
    for extension, name in READERS.items():
        reader = F.when(ext == extension, F.lit(name)).otherwise(reader)
    return (files.where(~F.col("file_name").startswith("~"))
            .select("path", ext.alias("extension"), reader.alias("reader")))


def require_columns(df: DataFrame, required, source: str) -> DataFrame:
    """Return ``df`` unchanged, or fail naming the required columns it lacks and those it has."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks required columns {missing}; found {df.columns}")
    return df


def map_columns(df: DataFrame, mapping: dict[str, str], source: str) -> DataFrame:
    """Check that the vendor columns exist, then rename them to the shared names."""
    return require_columns(df, list(mapping), source).withColumnsRenamed(mapping)
