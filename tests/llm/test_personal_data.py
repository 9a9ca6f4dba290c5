"""Personal data against plain regular expressions."""

import re

from concord.llm.personal_data import find_spans, passes_luhn, personal_spans
from tests.llm.samples import ODD_TEXTS, documents, invented_texts


def by_expressions(text: str) -> list[tuple[int, int, str]]:
    found = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                          ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
                          ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip" and any(int(part) > 255 for part in match[0].split(".")) \
                    or kind == "card" and not (14 <= len(digits) <= 19 and passes_luhn(digits)) \
                    or kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((match.start(), match.end(), kind))
    return found


def plain(spans):
    return sorted(s for s in spans if s[2] in ("email", "ip", "card", "phone"))


def test_anchored_spans_equal_those_of_the_expressions():
    import random
    rng = random.Random(4)
    texts = [t for t in ODD_TEXTS if t] + ["".join(rng.choices("ab.@+-( )1290%é\n", k=rng.randint(0, 70)))
                                            for _ in range(20000)]
    texts += ["".join(rng.choices("0123456789 -", weights=[5] * 10 + [1, 1], k=60)) for _ in range(3000)]
    for text in texts:
        assert plain(find_spans(text)) == sorted(by_expressions(text)), text


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_schemes_and_cues_are_expanded():
    # The numbers and addresses are made up for this test.
    text = 'See https://example.com/a?b=1, IBAN: DE89 3704 0044 0532 0130 00 now. token = "4bb0c75cc3b0398440b6"; account closed'
    kinds = {text[a:b]: kind for a, b, kind in find_spans(text)}
    assert kinds["https://example.com/a?b=1"] == "url"
    assert kinds["DE89 3704 0044 0532 0130 00"] == "account"
    assert kinds["4bb0c75cc3b0398440b6"] == "account"
    assert sum(kind == "account" for kind in kinds.values()) == 2


def test_every_row_is_answered(spark):
    docs = documents(spark, ODD_TEXTS + invented_texts(10))
    rows = personal_spans(docs).collect()
    assert len(rows) == docs.count() and all(r.spans is not None for r in rows)
    assert personal_spans(docs.limit(0)).count() == 0
