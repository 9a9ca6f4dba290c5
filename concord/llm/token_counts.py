"""Token totals kept up to date by signed changes.

The totals by source, language and tokenizer version are additive, so a
batch only needs the documents it adds and removes: a revised document is
removed with its old count and added with its new one.  Each batch is
summed before it is written, and counts once however often it is sent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.byte_bpe import coder, read_ranks
from concord.llm.texts import in_parts

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, ranks_path: str, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Source, language, tokenizer version and number of tokens of every document; null texts have none."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coder(ranks.value).pieces.encode
        for batch in in_parts(batches):
            counts = [len(encode(text or "")) // 4 for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, type=pa.int64())],
                                             names=["source", "lang", "n_tokens"])

    return docs.select("source", "lang", F.col(text_col).alias("text")) \
        .mapInArrow(run, "source string, lang string, n_tokens long").withColumn("tokenizer", F.lit(tokenizer))


def commit_batch(path: str, batch: str, added: DataFrame | None = None, removed: DataFrame | None = None) -> None:
    """Add one batch of changes to the totals kept in the folder ``path``.

    ``added`` and ``removed`` have ``source``, ``lang``, ``tokenizer`` and
    ``n_tokens``.  The summed changes are written first and a one-row entry
    in the log then makes them count, so a batch that broke off halfway can
    be sent again.  A batch that the log already names changes nothing.
    """
    signed = [rows.select(*KEYS, F.lit(sign).alias("documents"), (F.col("n_tokens") * sign).alias("tokens"))
              for rows, sign in ((added, 1), (removed, -1)) if rows is not None]
    if not signed:
        raise ValueError("a batch adds or removes documents")
    spark = signed[0].sparkSession
    log = _read(spark, f"{path}/log")
    if log is not None and log.where(F.col("batch") == batch).limit(1).count():
        return
    changes = signed[0] if len(signed) == 1 else signed[0].union(signed[1])
    entry = uuid.uuid4().hex
    changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")) \
        .write.parquet(f"{path}/changes/entry={entry}")
    spark.range(1).select(F.lit(batch).alias("batch"), F.lit(entry).alias("entry")) \
        .write.mode("append").parquet(f"{path}/log")


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, over all committed batches.

    Null sources and languages form their own rows.  Keys whose documents
    have all been removed are left out.
    """
    log = spark.read.parquet(f"{path}/log").groupBy("batch").agg(F.min("entry").alias("entry"))
    changes = spark.read.option("basePath", f"{path}/changes").parquet(f"{path}/changes")
    return changes.join(log, "entry", "left_semi").groupBy(*KEYS) \
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """A table, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
