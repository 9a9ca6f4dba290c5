"""The corpus pipeline on made-up documents with planted junk, copies and benchmark passages."""

import os

import corpus_pipeline
from tests.llm.samples import invented_texts


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    clean = [text + "\n" + more for text, more in zip(invented_texts(40, seed=51), invented_texts(40, seed=52))]
    clean = [text for text in clean if len(text.split()) > 60]
    items = invented_texts(3, seed=53)
    junk = " ".join(word for word in clean[0].split()[:40] for _ in range(9))
    texts = clean + [clean[1], clean[2] + " more", junk, "Before it. " + items[0] + " After it all."]
    rows = [(i, t, f"site{i % 3}", "en", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    labels = [(i, int(i < 30), 0) for i in range(30)] + [(len(clean) + 2, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(len(clean))) <= set(found)
    assert len(clean) not in found and len(clean) + 2 not in found and len(clean) + 3 not in found
    assert all(found[i] == text for i, text in enumerate(clean))
