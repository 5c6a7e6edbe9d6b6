"""Stretches of text that repeat the same words over and over, and texts without them.

A run is a stretch of words with a period: words that far apart are the same.
Every run of three periods or more holds two neighbours of the grid 0, q, 2q,
... of its period q, so the grids of all periods name every candidate in
n log n steps. How far the period really reaches to either side is a question
of the longest common extension of two places, which a grammar answers: the
texts are shrunk level by level, first blocks of one repeated symbol, then
pairs of different symbols, until one symbol is left. Equal stretches shrink
alike wherever they lie, so two places are compared by a few symbols per level.

Symbols are 64-bit hashes. Each run is checked word by word in the end, and
should a hash have misled, the texts are read again with other hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, bounded_batches, mix, split_words

_PAIRS_AT_ONCE = 1 << 21


class Level(NamedTuple):
    """One level of the grammar and how it shrinks to the next."""

    symbols: np.ndarray
    parent: np.ndarray  # the symbol of the next level that covers each symbol
    first: np.ndarray  # the first symbol below each symbol of the next level
    blocks: bool  # whether it shrinks by blocks, else by pairs


class Grammar:
    """Longest common extensions to the right, in a sequence whose last symbol occurs once."""

    def __init__(self, codes: np.ndarray, seed: int):
        self.levels: list[Level] = []
        symbols = codes.astype(np.uint64)
        key = np.uint64(seed)
        while len(symbols) > 1:
            if len(self.levels) % 2 == 0:
                begins = np.append(True, symbols[1:] != symbols[:-1])
            else:
                # A pair is a left symbol before a right one; a hash bit says which is which.
                right = (mix(symbols ^ key) & np.uint64(1)).astype(bool)
                begins = ~np.append(False, ~right[:-1] & right[1:])
            first = np.flatnonzero(begins)
            sizes = np.diff(np.append(first, len(symbols)))
            self.levels.append(Level(symbols, np.cumsum(begins) - 1, first, len(self.levels) % 2 == 0))
            last = symbols[first + sizes - 1]
            joined = mix(symbols[first] * np.uint64(0x9E3779B97F4A7C15) + mix(last + sizes.astype(np.uint64) + key))
            symbols = np.where(sizes > 1, joined, symbols[first])
            key = mix(np.array([key + np.uint64(1)]))[0]

    def _block_end(self, level: Level, at: np.ndarray) -> np.ndarray:
        return np.append(level.first, len(level.symbols))[level.parent[at] + 1]

    def _shared(self, level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that surely agree from ``a`` and ``b`` on: those of a common block, or one."""
        same = level.symbols[a] == level.symbols[b]
        if level.blocks:
            return np.where(same, np.minimum(self._block_end(level, a) - a, self._block_end(level, b) - b), 0)
        return same.astype(np.int64)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from places ``a`` and ``b`` on, for each pair of different places."""
        start, a, b = a, a.copy(), b.copy()
        turn = np.full(len(a), -1)  # the level at which each pair was found to differ
        rising = np.arange(len(a))
        for at, level in enumerate(self.levels):
            x, y = a[rising], b[rising]
            starts = lambda p: level.first[level.parent[p]] == p
            apart = ~(starts(x) & starts(y))
            step = np.zeros(len(x), np.int64)
            step[apart] = self._shared(level, x[apart], y[apart])
            x, y = x + step, y + step
            goes_on = ~apart | ((step > 0) & starts(x) & starts(y))
            a[rising], b[rising] = np.where(goes_on, level.parent[x], x), np.where(goes_on, level.parent[y], y)
            turn[rising[~goes_on]] = at
            rising = rising[goes_on]
            if not len(rising):
                break
        turn[rising] = len(self.levels)
        for at in range(len(self.levels) - 1, -1, -1):
            level = self.levels[at]
            sinking = np.flatnonzero(turn > at)
            a[sinking], b[sinking] = level.first[a[sinking]], level.first[b[sinking]]
            here = np.flatnonzero(turn >= at)
            while len(here):
                step = self._shared(level, a[here], b[here])
                a[here] += step
                b[here] += step
                here = here[step > 0]
        return a - start


class Runs(NamedTuple):
    """Periodic stretches, ordered by text, start and period; places count from the text's first word."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def _candidates(words: Words, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of grid neighbours whose next words agree."""
    sizes = np.diff(words.starts)
    most = sizes // times
    places, periods = [], []
    rows = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(rows)) - np.repeat(np.cumsum(most) - most, most) + 1
    grid = (sizes[rows] - 1) // period if len(rows) else rows  # neighbours (k q, (k + 1) q) of a text
    ends = np.cumsum(grid)
    first = 0
    while first < len(rows):
        done = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, done + _PAIRS_AT_ONCE, "right")), first + 1)
        n = grid[first:last]
        q = np.repeat(period[first:last], n)
        k = np.arange(len(q)) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(words.starts[rows[first:last]], n) + k * q
        # The period goes on for more than q words from here, or the run has no three of them.
        for ahead in range(9):
            near = q >= ahead
            other = np.minimum(at + q + ahead, len(words.codes) - 1)
            agree = ~near | (words.codes[np.minimum(at + ahead, len(words.codes) - 1)] == words.codes[other])
            at, q = at[agree], q[agree]
        places.append(at)
        periods.append(q)
        first = last
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: Words, shortest: int = 24, times: int = 3, seed: int = 1) -> Runs:
    """All runs of at least ``shortest`` words and ``times`` periods, with their smallest period."""
    place, period = _candidates(words, times)
    row = np.searchsorted(words.starts, place, "right") - 1
    if not len(place):
        return Runs(place, place, place, place)
    # Only texts with candidates enter the grammar, each followed by a symbol of its own.
    used = np.unique(row)
    sizes = words.starts[used + 1] - words.starts[used]
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    codes = np.empty(begins[-1], np.int64)
    inner = np.ones(len(codes), bool)
    inner[begins[1:] - 1] = False
    codes[inner] = words.codes[np.isin(words.rows(), used)]
    codes[~inner] = len(words.vocabulary) + np.arange(len(used))
    a = place - words.starts[row] + begins[np.searchsorted(used, row)]
    right = Grammar(codes, seed).common(a, a + period)
    # The same to the left, in the reversed texts; the symbol at the front keeps the ends apart.
    back = np.append(codes[-2::-1], len(words.vocabulary) + len(used))
    left = Grammar(back, seed).common(len(codes) - 1 - a, len(codes) - 1 - a - period)
    start, length = a - left, left + right + period
    long = length >= np.maximum(shortest, times * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # Multiples of a period reach as far as the period itself.
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    for s, n, q in zip(start, length, period):
        if not np.array_equal(codes[s : s + n - q], codes[s + q : s + n]):
            return find_runs(words, shortest, times, seed + 1)
    at = np.searchsorted(begins, start, "right") - 1
    order = np.lexsort((period, start))
    return Runs(used[at][order], (start - begins[at])[order], length[order], period[order])


def _collapse(batches: Iterator[pa.RecordBatch], shortest: int, times: int):
    """``id, runs, text`` of each row, the text without its repeated periods."""
    for batch in bounded_batches(batches):
        words = split_words(batch.column("text"))
        runs = find_runs(words, shortest, times)
        # Of each run the first period stays.
        begin = words.starts[runs.rows] + runs.starts
        change = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(change, begin + runs.periods, 1)
        np.add.at(change, begin + runs.lengths, -1)
        kept = np.cumsum(change)[:-1] == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[words.starts]
        left = words.vocabulary.take(pa.array(words.codes[kept]))
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), left), " ")
        cuts = np.searchsorted(runs.rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        fields = [pa.array(x.astype(np.int64)) for x in (runs.starts, runs.lengths, runs.periods)]
        found = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(pa.array(cuts), found), text], names=["id", "runs", "text"]
        )


def collapse_runs(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shortest: int = 24, times: int = 3
) -> DataFrame:
    """``id, runs, text``: the periodic runs of each text, and the text with one period of each.

    A run is a stretch of at least ``shortest`` words and ``times`` periods that
    no neighbouring word extends; ``runs`` has its ``start`` (word number from
    0), ``length`` and smallest ``period``, by start, then period. Of its words,
    those after the first period go, and what is left is joined by single
    spaces. One row per input row: null and blank texts have no runs and an
    empty text, repeated rows are treated alike, and texts are read whole, also
    very long ones. Columns besides ``id`` and ``text`` are not read.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(
        lambda it: _collapse(it, shortest, times),
        f"id {kind}, runs array<struct<start: long, length: long, period: long>>, text string",
    )
    return found.select(F.col("id").alias(id), "runs", "text")
