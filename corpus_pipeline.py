"""From raw documents to token ids: the stages that turn a crawl into training data.

Each stage takes (spark, docs, root): the session, the documents that the
stage before it kept, and the folder of the corpus tables.  ``run`` writes
every stage's result as Parquet before the next one reads it, so a stage
never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality_classifier
from concord.llm.jobs import tokenizer_file
from concord.llm.texts import read_corpus_table, read_documents
from concord.session import work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that their words and their source show to be junk."""
    return quality_classifier.drop_rejected(docs, read_corpus_table(spark, root, "labels"), "source", "lang")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that an earlier document holds; documents of which nothing is left go."""
    cut = line_dedup.drop_repeated_lines(docs)
    left = cut.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.when(F.col("lines_dropped") == 0, F.col("n_chars"))
                           .otherwise(F.char_length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies keep the document with the least id."""
    return near_duplicates.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_corpus_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document that is left, with the text that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.select("doc_id", "ids", F.decode("data", "UTF-8").alias("text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a corpus folder; returns the encoded documents."""
    path = work_dir(spark, "corpus-pipeline")
    docs = read_documents(spark, root)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
