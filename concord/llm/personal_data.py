"""Finding personal data by expanding anchors.

One pass of an Aho-Corasick automaton over a text finds its anchors: at
signs, plus signs, digits, address schemes and cues such as ``IBAN`` or
``token``.  A small parser for each kind then expands the boundaries from
the anchor and validates what it finds.  Text without anchors, nearly all of
it, is never looked at again.
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")

MAILBOX = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_NUMBERS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = re.compile(r"[A-Za-z0-9][^\s<>\"'`|\\^{}]*")
#: After a cue: an optional sign such as ``:`` or ``=``, quotes, and the value.
CUED_VALUE = re.compile(r"[ \t]{0,3}(?:number|no\.?|nr\.?)?[ \t]{0,3}[:=#]?[ \t]{0,3}[\"']?([A-Za-z0-9](?:[ -]?[A-Za-z0-9])*)")

SCHEMES = ("http://", "https://", "ftp://")
#: Words that announce an account, document or access number.
CUES = ("account", "iban", "passport", "password", "secret", "ssn", "token", "api_key", "apikey")


@functools.cache
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, (sign, 1))
    for kind, words in (("scheme", SCHEMES), ("cue", CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of one text in code points, by start and then kind.

    Each kind's spans are leftmost and don't overlap.  A span that fails its
    validation is dropped and the search goes on behind it.
    """
    found: list[tuple[int, int, str]] = []
    behind = dict.fromkeys(KINDS, 0)  # where each kind's search stands

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        behind[kind] = end
        if valid:
            found.append((start, end, kind))

    for last, (anchor, size) in anchors().iter(text):
        at = last + 1 - size
        if anchor == "@":
            start = local_start(text, behind["email"], at)
            if start < at and (domain := DOMAIN.match(text, at)):
                take("email", start, domain.end(), True)
        elif anchor == "+":
            if at >= behind["phone"] and (match := DIALLED.match(text, at)):
                take("phone", at, match.end(), 10 <= sum(map(str.isdecimal, match[0])) <= 15)
        elif anchor == "scheme":
            if at >= behind["url"] and (match := ADDRESS.match(text, at + size)):
                end = at + size + len(match[0].rstrip(".,;:!?)]"))
                take("url", at, end, end > at + size)
        elif anchor == "cue":
            if at >= behind["account"] and (match := CUED_VALUE.match(text, at + size)):
                take("account", *account(match))
        else:  # a digit
            if at >= behind["ip"] and (at == behind["ip"] or not "0" <= text[at - 1] <= "9"):
                if match := FOUR_NUMBERS.match(text, at):
                    parts = (part.lstrip("0") or "0" for part in match[0].split("."))
                    take("ip", at, match.end(), all(len(part) <= 3 and int(part) <= 255 for part in parts))
            if at >= behind["card"] and (match := DIGIT_CHAIN.match(text, at)):
                digits = match[0].replace(" ", "").replace("-", "")
                take("card", at, match.end(), 14 <= len(digits) <= 19 and passes_luhn(digits))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def local_start(text: str, lowest: int, at: int) -> int:
    """Start of the run of mailbox characters that ends before ``at``; another at sign ends it."""
    while at > lowest and text[at - 1] in MAILBOX:
        at -= 1
    return at


def account(match: re.Match) -> tuple[int, int, bool]:
    """Bounds of a cued value: its words up to the last one holding a digit, eight signs and four digits at least."""
    words = re.finditer(r"[A-Za-z0-9]+", match[1])
    end = 0
    for word in words:
        if not any(map(str.isdecimal, word[0])):
            break
        end = word.end()
    value = match[1][:end]
    enough = sum(map(str.isalnum, value)) >= 8 and sum(map(str.isdecimal, value)) >= 4
    return match.start(1), match.start(1) + end, enough


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text.

    Returns ``id_col`` and ``spans``, an array of (start, end, kind) in code
    points with the end exclusive, one row per input row.  Null and empty
    texts have no spans.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"start": a, "end": b, "kind": kind} for a, b, kind in find_spans(text or "")]
                    for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, type=spans)], names=["id", "spans"])

    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return kept.mapInArrow(run, f"id {kept.schema['id'].dataType.simpleString()}, "
                                "spans array<struct<start:long,end:long,kind:string>>").withColumnRenamed("id", id_col)
