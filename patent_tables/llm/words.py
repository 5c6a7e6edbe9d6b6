"""Words of many texts at once, as arrays.

A word is a run of characters other than the six ASCII white-space
characters. Splitting a whole Arrow batch and numbering its distinct words
lets the operators work on integers, and do anything that depends on a word
alone once per distinct word instead of once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Row ``i`` has the words ``codes[starts[i]:starts[i + 1]]`` of ``vocabulary``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def row_sums(self, per_word: np.ndarray) -> np.ndarray:
        """Sum over each row of a value that belongs to the distinct words."""
        total = np.concatenate([[0], np.cumsum(per_word[self.codes])])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array) -> Words:
    """Split each text; a null or blank text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    # White space at either end of a text gives an empty piece, which is no word.
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if blank >= 0:
        real = codes != blank
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return Words(starts, codes, coded.dictionary)


def bounded_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Join and cut batches so that each holds about ``max_bytes`` of text, or one longer text.

    After each, Arrow gives back the memory that its work freed. It would keep
    that otherwise, and Spark keeps a Python process for later tasks.
    """
    pool = pa.default_memory_pool()
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = held + np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            stop = max(int(np.searchsorted(ends, max_bytes, "right")), start + (not waiting))
            if stop > start:
                waiting.append(batch.slice(start, stop - start))
            if stop < batch.num_rows:
                yield pa.concat_batches(waiting)
                pool.release_unused()
                waiting, ends = [], ends - (ends[stop - 1] if stop else held)
            start = stop
        held = int(ends[-1]) if batch.num_rows else held
    if waiting:
        yield pa.concat_batches(waiting)
    pool.release_unused()


def word_grams(vocabulary: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts, grams``: the byte n-grams that end at each byte of a word and at its end.

    A word is preceded by ``order - 1`` spaces and followed by one, which no
    word holds, so a word of n bytes has n + 1 grams. A gram is its bytes as a
    number, the last byte lowest; ``order`` is 7 at most.
    """
    data = vocabulary.cast(pa.binary())
    offsets = np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + len(data) + 1].astype(np.int64)
    source = np.frombuffer(data.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    begins = np.concatenate([[0], np.cumsum(sizes + order)])
    padded = np.full(begins[-1], 32, np.int64)
    shift = np.repeat(begins[:-1] + order - 1 - (offsets[:-1] - offsets[0]), sizes)
    padded[shift + np.arange(len(source))] = source
    grams = np.zeros(len(padded), np.int64)
    for back in range(min(order, len(padded))):
        grams[back:] |= padded[: len(padded) - back] << (8 * back)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    ends = np.repeat(begins[:-1] + order - 1 - starts[:-1], sizes + 1) + np.arange(starts[-1])
    return starts, grams[ends]


def window_hashes(word_hashes: np.ndarray, words: int) -> np.ndarray:
    """64-bit hash of every run of ``words`` consecutive entries, in linear time.

    A polynomial over the word hashes modulo 2^64; its odd base has an
    inverse, so that each window is a difference of two running sums.
    """
    n = len(word_hashes) - words + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    base = 0x9E3779B97F4A7C15
    down = np.full(len(word_hashes), pow(base, -1, 1 << 64), np.uint64)
    up = np.full(n, base, np.uint64)
    down[0] = up[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes * np.cumprod(down), dtype=np.uint64)])
    return mix((sums[words:] - sums[:n]) * np.cumprod(up))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """64-bit hash of each distinct word, the same in every task."""
    import xxhash

    return np.array([xxhash.xxh3_64_intdigest(w) for w in vocabulary.cast(pa.binary()).to_pylist()], np.uint64)
