"""The text operators applied to a folder of corpus tables.

Every function takes the session and the folder that holds ``documents``
(and ``labels`` and ``benchmark``) and returns a DataFrame.  Tokenizer files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm import (byte_bpe, decontamination, exact_copies, fill_in_middle, line_dedup, near_duplicates,
                         periodic_runs, personal_data, quality_classifier, quality_rules, token_counts, token_store,
                         toxicity)
from concord.llm.texts import read_corpus_table, read_documents
from concord.session import work_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as wavelet-matrix shards and read every document back.

    Per document: ``start`` (tokens before it), ``n_tokens`` with the end id
    and ``ids_crc32`` of the ids as little-endian 32-bit integers.
    """
    path = work_dir(spark, "tokens")
    token_store.write_tokens(read_documents(spark, root), path, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of the plain kinds, a digest of their spans, and all spans."""
    spans = personal_data.personal_spans(read_documents(spark, root))
    plain = ("email", "ip", "card", "phone")
    kinds = F.col("spans.kind")

    def written(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in plain]
    return spans.select("doc_id", *counts,
                        F.sha2(written(F.filter("spans", lambda s: s.kind.isin(*plain))), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document by merge ranks and decode the ids: counts and digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(read_documents(spark, root), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("data", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the least document id among its near copies."""
    groups = near_duplicates.group_copies(read_documents(spark, root), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    The corpus is committed as one batch to a new set of totals.
    """
    path = work_dir(spark, "token-totals")
    counted = token_counts.count_tokens(read_documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"),
                                        "byte_bpe_50k")
    token_counts.commit_batch(path, "corpus", added=counted)
    return token_counts.totals(spark, path)


def quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules and the verdict of their weighed votes, per document."""
    judged = quality_rules.judge_quality(read_documents(spark, root))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its words, its source and its language within the source."""
    return quality_classifier.document_quality(
        read_documents(spark, root), read_corpus_table(spark, root, "labels"), "source", "lang").drop("row_key")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark: document, item, place and similarity."""
    return decontamination.benchmark_matches(
        read_documents(spark, root), read_corpus_table(spark, root, "benchmark")).drop("row_key")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines removed that an earlier document holds, and their number."""
    return line_dedup.drop_repeated_lines(read_documents(spark, root)).select("doc_id", "lines_dropped", "text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the third of the labels held out for checking."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_corpus_table(spark, root, "labels").where(~held_out)
    scores = toxicity.score_toxicity(read_documents(spark, root), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document: their number, the longest one, and digests of all runs and the text left.

    Of runs of one length the first counts, then the one with the smaller period.
    """
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"),
                                                                 r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"),
        "longest.period", F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one of its exact copies that stays, and the number of copies."""
    return exact_copies.mark_copies(read_documents(spark, root))


def fill_in_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document in its fill-in-the-middle form: where it was cut, and digests of the output and of the way back."""
    made = fill_in_middle.fill_in_middle(read_documents(spark, root))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(back, 256).alias("restored_sha256"))
