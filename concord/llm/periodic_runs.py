"""Periodic runs of words: stretches of a text that say the same phrase over and over.

A stretch that repeats ``q`` words four times or more holds four places,
each a multiple of ``q``, with one and the same word.  Looking at every
multiple of every ``q`` takes n log n steps and leaves few candidates.  How
far each candidate's repetition reaches to either side is answered exactly by
a grammar of the text.

The grammar comes from recompression: equal neighbours become one symbol
with their number, then symbols are dealt to two sides at random and each
left one joins the right one behind it.  Both steps look at neighbours only,
so equal stretches get equal symbols except at their ends.  Two places are
compared by climbing from level to level until their symbols part and
stepping down to the first word that differs: a few steps per level instead
of one per word, and for all candidates at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import lists_of, utf8

WORDS_AT_ONCE = 400_000  # texts are taken together up to this many words; a longer text is taken alone
LEAST_REPEATS = 4  # four places of a run lie on its grid


@dataclass(frozen=True)
class Level:
    """One step of the grammar: symbols, and how the next level groups them."""

    symbols: np.ndarray
    parent: np.ndarray  # place in the next level of each symbol's group
    first: np.ndarray  # place here of each group's first symbol, and the end
    blocks: bool  # groups of equal neighbours, else pairs and single symbols

    def reversed(self) -> "Level":
        return Level(self.symbols[::-1], (len(self.first) - 2 - self.parent)[::-1],
                     (len(self.symbols) - self.first)[::-1], self.blocks)


def _numbered(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Equal pairs get equal numbers from 0, others different ones."""
    return np.unique(a * (int(b.max(initial=0)) + 1) + b, return_inverse=True)[1]


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels of a text's grammar; the last one groups all that is left into one symbol."""
    levels: list[Level] = []
    names = int(symbols.max()) + 1
    rng = np.random.default_rng(0)
    while len(symbols) > 1:
        blocks = len(levels) % 2 == 0
        if blocks:
            starts = np.append(True, symbols[1:] != symbols[:-1])
        else:
            factor, shift = rng.integers(-2**63, 2**63 - 1, 2)
            right = symbols * factor + shift < 0  # a coin for each symbol
            starts = np.append(True, right[:-1] | ~right[1:])
        first = np.append(np.flatnonzero(starts), len(symbols))
        sizes = np.diff(first)
        levels.append(Level(symbols, np.cumsum(starts) - 1, first, blocks))
        grouped = np.flatnonzero(sizes > 1)
        above = symbols[first[:-1]]
        if len(grouped):
            at = first[grouped]
            fresh = _numbered(symbols[at], sizes[grouped] if blocks else symbols[at + 1])
            above[grouped] = names + fresh
            names += int(fresh.max()) + 1
        symbols = above
    return levels


def common_lengths(levels: list[Level], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For places ``left`` and ``right``, never the same, the number of equal symbols from there on.

    The text must end with a symbol that occurs once.
    """
    a, b = left.copy(), right.copy()
    parted = np.zeros(len(a), dtype=np.int64)  # level at which the symbols differ
    live = np.arange(len(a))
    for number, level in enumerate(levels):
        x, y = a[live], b[live]
        up_x, up_y = level.parent[x], level.parent[y]
        inside = (level.first[up_x] != x) | (level.first[up_y] != y)
        equal = level.symbols[x] == level.symbols[y]
        rest_x, rest_y = level.first[up_x + 1] - x, level.first[up_y + 1] - y
        step = np.where(inside & equal, np.minimum(rest_x, rest_y) if level.blocks else 1, 0)
        stays = inside & (~equal | (rest_x != rest_y if level.blocks else False))
        a[live], b[live] = x + step, y + step
        parted[live[stays]] = number
        live = live[~stays]
        a[live], b[live] = level.parent[a[live]], level.parent[b[live]]
        if not len(live):
            break
    for number in range(int(parted.max(initial=0)) - 1, -1, -1):
        level = levels[number]
        live = np.flatnonzero(parted > number)
        up_x, up_y = a[live], b[live]
        x, y = level.first[up_x], level.first[up_y]
        both = np.minimum(level.first[up_x + 1] - x, level.first[up_y + 1] - y) if level.blocks else 1
        step = np.where(level.symbols[x] == level.symbols[y], both, 0)
        a[live], b[live] = x + step, y + step
    return a - left


def grid_candidates(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) where four neighbours on the period's grid are the same word.

    ``words`` holds texts of ``sizes`` words, longest first, each followed by
    a mark of its own; a period is looked for only in texts that can hold it
    four times.
    """
    ends = np.cumsum(sizes + 1)
    places, periods = [], []
    for period in range(1, int(sizes.max(initial=0)) // LEAST_REPEATS + 1):
        texts = np.searchsorted(-sizes, -LEAST_REPEATS * period, side="right")
        grid = words[:ends[texts - 1]:period]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
    if not places:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[list[bytes]], least_words: int) -> list[np.ndarray]:
    """Runs of each text as rows (start, length, period), by start, then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], dtype=np.int64)
    names: dict[bytes, int] = {}
    fresh = count()
    marks = int(sizes.sum())
    parts = []
    for number, i in enumerate(order):
        parts.append(np.fromiter(map(names.setdefault, texts[i], fresh), dtype=np.int64, count=len(texts[i])))
        parts.append(np.array([marks + number]))
    words = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
    places, periods = grid_candidates(words, sizes)
    runs = [np.zeros((0, 3), dtype=np.int64)] * len(texts)
    if not len(places):
        return runs
    # Only texts with a candidate need a grammar.
    starts = np.cumsum(sizes + 1) - sizes - 1
    owner = np.searchsorted(starts, places, side="right") - 1
    used = np.unique(owner)
    lengths = sizes[used] + 1
    moved = np.cumsum(lengths) - lengths + 1  # a mark comes first, too
    some = np.concatenate([[marks + len(texts)], *(words[starts[u]:starts[u] + n] for u, n in zip(used, lengths))])
    at = places - starts[owner] + moved[np.searchsorted(used, owner)]
    # A candidate whose grid leaves its text meets a mark, which equals nothing.
    within = at + periods < len(some)
    at, periods = at[within], periods[within]
    levels = recompress(np.unique(some, return_inverse=True)[1])
    ahead = common_lengths(levels, at, at + periods)
    behind = common_lengths([level.reversed() for level in levels], len(some) - at, len(some) - at - periods)
    begin, end = at - behind, at + periods + ahead
    long = end - begin >= np.maximum(least_words, LEAST_REPEATS * periods)
    begin, end, periods = begin[long], end[long], periods[long]
    # Periods rise, so the first find of a stretch has its smallest period.
    _, kept = np.unique(begin * len(some) + end, return_index=True)
    begin, end, periods = begin[kept], end[kept], periods[kept]
    text = np.searchsorted(moved, begin, side="right") - 1
    rows = np.stack([begin - moved[text], end - begin, periods], axis=1)
    rows = rows[np.lexsort((periods, begin))]
    text = np.sort(text)
    for one in np.unique(text):
        runs[order[used[one]]] = rows[np.searchsorted(text, one):np.searchsorted(text, one, side="right")]
    return runs


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, of each run only the first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6) -> DataFrame:
    """Runs of repeated words in every text, and the text without the repetitions.

    A run is a stretch of words with a smallest period ``q`` that holds the
    period at least four times and ``least_words`` words or more, and that
    neither neighbour continues.  Words are what blanks part; capitals count.
    Returns one row per input row: ``id_col``, ``runs`` (an array of start,
    length and period in words, by start, then period) and ``collapsed``, the
    words joined by one blank with each run cut to its first period.  Null
    and blank texts have no runs and collapse to the empty text.  Rows that
    repeat and null ids are kept; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            start = 0
            while start < len(texts):
                group, total, end = [], 0, start
                while end < len(texts) and total < WORDS_AT_ONCE:
                    group.append(texts[end].as_py().split())
                    total += len(group[-1])
                    end += 1
                runs = find_runs(group, least_words)
                flat = np.concatenate(runs)
                found = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)],
                                                   names=["start", "length", "period"])
                offsets = lists_of(flat[:, 0], map(len, runs), pa.int64()).offsets
                collapsed = [collapse(words, rows) for words, rows in zip(group, runs)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.ListArray.from_arrays(offsets, found),
                     pa.array(collapsed, type=pa.binary())], names=["id", "runs", "collapsed"])
                start = end

    kept = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    kind = kept.schema["id"].dataType.simpleString()
    found = kept.mapInArrow(
        run, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))
