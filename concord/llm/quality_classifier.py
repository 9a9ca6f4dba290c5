"""Document quality from the text and from where it was found.

A classifier judges each document by its own words.  Sites differ, though,
and a doubtful page from a clean site is more likely fine than one from a
junk site.  So the classifier's verdicts are summed by site and by path
within the site, each average is shrunk toward the level above it by as much
as the groups are seen to differ (empirical Bayes), and the result is the
prior that the document's own evidence updates.  A document's own verdict is
left out of its site's average.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.text_stats import text_counts
from concord.llm.texts import row_key, unused_name
from concord.session import ensure_checkpoint_dir


#: Feature: (share in SQL, the share that counts as one half); shares are pressed into 0 to 1.
FEATURES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.05),
    "marks": ("n_marks / greatest(n_words, 1)", 0.15),
    "capitals": ("n_capitals / greatest(word_chars, 1)", 0.2),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.3),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.5),
    "same_windows": ("1 - n_distinct_windows / greatest(n_windows, 1)", 0.3),
}


def feature_columns() -> list[Column]:
    return [(F.expr(share) / (F.expr(share) + half)).alias(name) for name, (share, half) in FEATURES.items()]


def fit_evidence(features: DataFrame, labels: DataFrame) -> Column:
    """Log-odds that a document's words add to the prior, learned from labelled documents.

    ``labels`` has ``id`` and ``label`` (0 or 1); nulls are left out.  Without
    labels of both kinds the words add nothing.
    """
    known = labels.where(F.col("label").isNotNull()).groupBy("id").agg(F.max("label").cast("double").alias("label"))
    train = VectorAssembler(inputCols=list(FEATURES), outputCol="vector") \
        .transform(features.join(known, "id").select("label", *FEATURES)).select("label", "vector").checkpoint()
    total, good = train.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not good or good == total:
        return F.lit(0.0)
    model = LogisticRegression(featuresCol="vector", regParam=0.001, standardization=False).fit(train)
    prior = math.log(good / (total - good))
    return reduce(lambda a, b: a + b, (F.col(f) * float(w) for f, w in zip(FEATURES, model.coefficients)),
                  F.lit(float(model.intercept) - prior))


def shrinkage(groups: DataFrame, mean: float) -> float:
    """How many documents the level above weighs as, from the spread of the groups' averages.

    Beta-binomial moments: groups that differ no more than chance allows are
    shrunk nearly all the way.
    """
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2))
    row = groups.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), spread.alias("spread")).first()
    chance = mean * (1 - mean)
    between = (row.spread - (row.groups - 1) * chance) / row.n if row.n else 0
    return min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6


def document_quality(docs: DataFrame, labels: DataFrame, site_col: str, path_col: str, id_col: str = "doc_id",
                     text_col: str = "text", label_col: str = "quality", least: float = 0.5) -> DataFrame:
    """Probability of good quality for every document, and whether it reaches ``least``.

    Returns one row per input row: ``id_col``, ``row_key``, ``text_quality``
    (by its words alone), ``site_quality`` (of its path and site without
    it), ``quality`` and ``kept``.  Documents without a site or path form
    groups of their own; empty texts are judged by their site.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                          F.col(site_col).alias("site"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    features = text_counts(columns) \
        .select("id", "row_key", "site", "path", *feature_columns()).checkpoint()
    evidence = fit_evidence(features, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")))
    base = labels.agg(F.avg(label_col)).first()[0]
    base = min(max(base if base is not None else 0.5, 0.001), 0.999)
    alone = 1 / (1 + F.exp(-(evidence + math.log(base / (1 - base)))))
    judged = features.select("id", "row_key", "site", "path", evidence.alias("evidence"), alone.alias("alone"))

    def summed(*keys: str) -> DataFrame:
        return judged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("alone").alias("good"))

    paths = summed("site", "path").checkpoint()
    sites = paths.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).checkpoint()
    n, good = sites.agg(F.sum("n"), F.sum("good")).first()
    mean = min(max(good / n, 0.001), 0.999) if n else base
    site_weight, path_weight = shrinkage(sites, mean), shrinkage(paths, mean)

    located = paths.join(sites.select(F.col("site").alias("at"), F.col("n").alias("site_n"),
                                      F.col("good").alias("site_good")), F.col("site").eqNullSafe(F.col("at")))
    located = located.select(F.col("at"), F.col("path").alias("below"), "n", "good", "site_n", "site_good")
    both = judged.join(located, F.col("site").eqNullSafe(F.col("at")) & F.col("path").eqNullSafe(F.col("below")))
    of_site = (F.col("site_good") - F.col("alone") + site_weight * mean) / (F.col("site_n") - 1 + site_weight)
    of_path = (F.col("good") - F.col("alone") + path_weight * of_site) / (F.col("n") - 1 + path_weight)
    prior = F.least(F.greatest(of_path, F.lit(0.001)), F.lit(0.999))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + F.log(F.col("site_quality") / (1 - F.col("site_quality"))))))
    return both.withColumn("site_quality", prior).withColumn("quality", quality).select(
        F.col("id").alias(id_col), "row_key", F.col("alone").alias("text_quality"), "site_quality", "quality",
        (F.col("quality") >= least).alias("kept"))


def drop_rejected(docs: DataFrame, labels: DataFrame, site_col: str, path_col: str, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", least: float = 0.5) -> DataFrame:
    """The documents whose quality reaches ``least``, with all their columns."""
    judged = document_quality(docs, labels, site_col, path_col, id_col, text_col, label_col, least)
    key = unused_name(docs, "rejected_key")
    rejected = judged.where(~F.col("kept")).select(F.col("row_key").alias(key)).distinct()
    return docs.join(rejected, row_key(id_col, text_col) == F.col(key), "left_anti")
