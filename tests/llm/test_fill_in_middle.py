"""Cut texts against plain regular expressions, and the exact way back."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from concord.llm.fill_in_middle import chunks, cut_places, fill_in_middle, restored, summary, token_starts
from concord.llm.texts import Memo
from tests.llm.samples import ODD_TEXTS, documents, invented_texts

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]")


def test_chunks_of_a_shared_passage_are_shared(monkeypatch):
    monkeypatch.setattr("concord.llm.fill_in_middle.BLOCK", 1000)
    passage = "".join(invented_texts(60)).encode()
    pieces, moved = list(chunks(passage)), list(chunks(b"another beginning " + passage))
    assert b"".join(pieces) == passage and len(pieces) > 20
    assert pieces[1:] == moved[-len(pieces) + 1:]
    assert list(chunks(b"")) == []


def test_cuts_fall_where_plain_counting_puts_them():
    rng = random.Random(5)
    summaries = Memo(summary)
    for text in [*(t or "" for t in ODD_TEXTS), *invented_texts(60), "word" * 4000, "é" * 3000]:
        tokens = [m.end() for m in TOKEN.finditer(text)]
        if text:
            assert len(token_starts(text.encode())) == len(tokens)
        for _ in range(5):
            draws = rng.getrandbits(32), rng.getrandbits(32)
            first, second = sorted(d % (len(tokens) + 1) for d in draws)
            first, second = ([0, *tokens][cut] for cut in (first, second))
            assert cut_places(text.encode(), draws, summaries) == (len(tokens), first, second - first)


def test_outputs_and_the_way_back(spark):
    texts = [*ODD_TEXTS, "a <P> b", "<M>", "x<Y>z", "<<P", *invented_texts(150)]
    docs = documents(spark, texts).withColumn("cut", F.lit(0)).withColumn("output", F.lit("o"))
    result = fill_in_middle(docs)
    assert result.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    expected = []
    for row in docs.collect():
        text, digest = row.text or "", hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        ends = [0, *(m.end() for m in TOKEN.finditer(text))]
        a, b = sorted((ends[h1 % len(ends)], ends[h2 % len(ends)]))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            made = "plain", None, None, text
        elif h4 % 100 < 20:
            made = "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        else:
            made = "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        expected.append((row.doc_id, len(ends) - 1, *made))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    back = result.select("doc_id", restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=str)


def test_empty_table(spark):
    assert fill_in_middle(documents(spark, ["x"]).limit(0)).count() == 0
