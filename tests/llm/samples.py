"""Small made-up documents for the text operators, odd rows included."""

import itertools
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts made up for tests; the personal data in them is invented.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "two words", "a  b   c\t\td ", " x  y\x1c z\x85", "ünï çödé 日本語 ١٢٣",
    "<|endoftext|> and <|endoftext|>", "same text here for all", "same text here for all", "ab" * 4000,
    "don't I'll we've", "mail a.b+c@mail.example.com, or x@y or @z.com a@b.c@d.e", "10.0.0.255 300.1.1.1 1.2.3.4.5.6.7.8 0001.2.3.4",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 or 5 12 3", "+1 (555) 010-9999 +12 +44 20 7946 0958 +1+1 555 0100 9999",
]


def invented_texts(count: int, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ran", "tes", "vo", "üb", "sha", "er", "in", "the", "of"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(800)]
    def line() -> str:
        return " ".join(rng.choices(words, k=rng.randint(6, 30))).capitalize() + "."
    return ["\n".join(line() for _ in range(rng.randint(1, 12))) for _ in range(count)]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """One document per text with repeated and null ids, and columns named like the operators' own."""
    rows = [(None if i == 3 else i - i % 7 // 6, text, f"src{i % 3}" if i % 5 else None, ("en", "fr", None)[i % 3], -1, "x")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, id int, ids string") \
        .repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """The documents with columns named like those that the filters add for themselves."""
    names = ("kept_key", "found_key", "rejected_key", "repeats_key", "gone", "all_lines", "staying", "row_key", "places",
             "line", "group", "fingerprint", "id", "lines_left", "repeated_places")
    return docs.withColumns({name: F.lit(f"own {name}") for name in names})


def least_reachable(nodes: list, linked) -> dict:
    """Node to the least node reachable, by comparing all pairs."""
    least = {n: n for n in nodes}
    pairs = [(a, b) for a, b in itertools.combinations(nodes, 2) if linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least
