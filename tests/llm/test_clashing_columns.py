"""Filters of documents keep every column, whatever its name."""

import pytest

from concord.llm import decontamination, line_dedup, near_duplicates, quality_classifier
from tests.llm.samples import ODD_TEXTS, documents, invented_texts, with_clashing_columns


def labels(docs):
    return docs.sparkSession.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")


def items(docs):
    return docs.sparkSession.createDataFrame([(1, invented_texts(9)[-1])], "item_id long, text string")


@pytest.mark.parametrize("keep", [
    line_dedup.drop_repeated_lines,
    near_duplicates.keep_one_of_each,
    lambda docs: decontamination.drop_contaminated(docs, items(docs)),
    lambda docs: quality_classifier.drop_rejected(docs, labels(docs), "source", "lang"),
], ids=["lines", "copies", "benchmark", "quality"])
def test_columns_named_like_helpers_come_back_unchanged(spark, keep):
    docs = with_clashing_columns(documents(spark, [*ODD_TEXTS, *invented_texts(9)]))
    kept = keep(docs)
    assert [c for c in kept.columns if c != "lines_dropped"] == docs.columns
    rows = kept.collect()
    assert rows and all(row[c] == f"own {c}" for row in rows for c in docs.columns if f"own {c}" == docs.first()[c])
    again = keep(kept)
    assert again.columns == kept.columns and again.count() <= len(rows)
