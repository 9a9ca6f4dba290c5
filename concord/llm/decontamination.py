"""Finding benchmark passages in documents.

Document windows as long as a benchmark item are laid where the two share a
shingle, and compared with the item exactly: shingles weigh as often as they
occur, and the similarity is the shared weight over the joint one.
Everything runs in built-in functions.

Windows are not laid at every word.  An item and a window that reach the
similarity share most of the item's shingles, so at least one of the item's
few shingles with the smallest hashes.  Only those are looked up in the
documents, and an item is compared with every window that holds one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import row_key, unused_name
from concord.session import work_dir

SHINGLE = 5


def words_of(text_col: str) -> Column:
    """Small-letter words: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def placed_shingles(words: Column) -> Column:
    """Hash and place of every run of five words; none for shorter texts."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.size(words) - SHINGLE)) \
        .otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(
        F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))).alias("hash"), i.alias("at")))


def shingles_of(words: Column) -> Column:
    return placed_shingles(words).getField("hash")


def numbered(shingles: Column) -> Column:
    """A set with one element for every occurrence, so that set sizes are weights."""
    ordered = F.sort_array(shingles)
    return F.transform(ordered, lambda h, i: F.xxhash64(h, i - F.array_position(ordered, h)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", least: float = 0.8) -> DataFrame:
    """Documents holding a passage that resembles a benchmark item.

    Returns one row for each document and item found: ``id_col``,
    ``row_key``, ``item_col``, ``start`` (the passage's first word, from 0)
    and ``similarity``, ``least`` or more.  Case and punctuation don't count.
    Null texts, and items under five words, match nothing.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "decontamination")
    items = benchmark.select(F.col(item_col).alias("item"), words_of(item_text_col).alias("words")) \
        .where(F.size("words") >= SHINGLE) \
        .select("item", F.size("words").alias("size"), placed_shingles(F.col("words")).alias("placed"))
    # A window that reaches the similarity holds this part of the item's shingles at least.
    shared = F.ceil(F.size("placed") * least - 1e-9)
    items.select("item", "size", F.col("placed.hash").alias("shingles"), F.slice(
        F.sort_array("placed"), F.lit(1), (F.size("placed") - shared + 1).cast("int")).alias("lookups")) \
        .write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    items.select("size", F.explode("lookups").alias("lookup")) \
        .select("size", "lookup.hash", F.col("lookup.at").alias("offset")).distinct().write.parquet(f"{path}/lookups")
    lookups = spark.read.parquet(f"{path}/lookups")
    largest = lookups.agg(F.max("hash")).first()[0]  # what the documents need not be searched beyond

    keyed = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                        F.col(text_col).alias("text"))
    placed = keyed.select("row_key", words_of("text").alias("words")) \
        .select("row_key", F.size("words").alias("length"), F.inline(F.filter(
            placed_shingles(F.col("words")), lambda s: s.hash <= F.lit(largest).cast("long")))) \
        .join(lookups, "hash")
    start = F.greatest(F.least(F.col("at") - F.col("offset"), F.col("length") - F.col("size")), F.lit(0))
    placed.select(F.col("row_key").alias("found_key"), "size", start.alias("start")).distinct() \
        .write.parquet(f"{path}/windows")

    windows = keyed.join(spark.read.parquet(f"{path}/windows"), F.col("row_key") == F.col("found_key")) \
        .select("id", "row_key", "size", "start", words_of("text").alias("words")) \
        .select("id", "row_key", "size", "start", F.slice("words", F.col("start") + 1, F.col("size")).alias("window")) \
        .select("id", "row_key", "size", "start", shingles_of(F.col("window")).alias("found"))
    windows.write.parquet(f"{path}/marked")
    windows = spark.read.parquet(f"{path}/marked")
    index = items.select("item", F.col("size").alias("item_size"), "shingles", F.col("lookups.hash").alias("marks")) \
        .withColumn("mark", F.explode(F.array_distinct("marks")))
    # A window and an item may share several marks; the least of them joins the two.
    least_mark = F.array_min(F.array_intersect("found", "marks"))
    pairs = windows.withColumn("shingle", F.explode(F.array_distinct(
        F.filter("found", lambda h: h <= F.lit(largest).cast("long"))))) \
        .join(index, (F.col("shingle") == F.col("mark")) & (F.col("size") == F.col("item_size"))
              & (F.col("mark") == least_mark))
    compared = pairs.select("id", "row_key", "item", "start", numbered(F.col("found")).alias("a"),
                            numbered(F.col("shingles")).alias("b"))
    similarity = F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))
    return compared.withColumn("similarity", similarity).where(F.col("similarity") >= least) \
        .groupBy("id", "row_key", "item") \
        .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best")) \
        .select(F.col("id").alias(id_col), "row_key", F.col("item").alias(item_col),
                (-F.col("best.col2")).alias("start"), "best.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", least: float = 0.8) -> DataFrame:
    """The documents without benchmark passages, with all their columns."""
    found = benchmark_matches(docs, benchmark, id_col, text_col, item_col, item_text_col, least)
    key = unused_name(docs, "found_key")
    found = found.select(F.col("row_key").alias(key)).distinct()
    return docs.join(found, row_key(id_col, text_col) == F.col(key), "left_anti")
