"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by their counts. For each of ``samples``
positions every word gets gamma-distributed random values that depend on the
word and the position alone, and the word with the smallest resulting key is
the sample (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1
Sketching", 2010). Two texts draw the same sample with a probability equal to
their generalised Jaccard similarity, the sum of the smaller counts over the
sum of the larger ones, so the share of equal samples estimates it.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .neighbours import ranges_with_next
from .words import bounded_batches, hash_words, split_words


class Values(NamedTuple):
    """Random values of each position (row) and word (column)."""

    rate: np.ndarray  # gamma-distributed, like key
    shift: np.ndarray  # uniform
    key: np.ndarray
    mark: np.ndarray  # what stands for the word in a fingerprint


class Gammas:
    """Draws the random values of words from their 64-bit hashes, for each of ``samples`` positions."""

    def __init__(self, samples: int, seed: int):
        random = np.random.Generator(np.random.PCG64(seed))
        self.seeds = random.integers(0, 1 << 64, (3, samples, 1), np.uint64)

    def draw(self, hashes: np.ndarray) -> Values:
        first, second, third = (self._halves(hashes, seeds) for seeds in self.seeds)
        # A gamma value of shape 2 is the negative logarithm of two uniform values' product.
        rate, key = (-np.log(self._uniform(x[..., 0]) * self._uniform(x[..., 1])) for x in (first, second))
        return Values(rate, self._uniform(third[..., 0]), key, third[..., 1] & np.uint32(0xFF))

    @staticmethod
    def _halves(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        x = (hashes ^ seeds) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(32)
        return x.view(np.uint32).reshape(*x.shape, 2)

    @staticmethod
    def _uniform(x: np.ndarray) -> np.ndarray:
        return (x.astype(np.float32) + np.float32(0.5)) * np.float32(2**-32)


def draw_gammas(samples: int = 64, seed: int = 1) -> Gammas:
    return Gammas(samples, seed)


def sample(texts: pa.Array, gammas: Gammas, block: int = 2048) -> np.ndarray:
    """A row of samples per text: one byte each that stands for the chosen word and its step.

    Chance makes two different samples equal once in 256 times. A text without
    words has only zeros. Random values are drawn for ``block`` distinct words
    at a time, whatever the length of the texts.
    """
    words = split_words(texts)
    hashes, n_rows = hash_words(words.vocabulary), len(texts)
    # Every word of every text once, ordered by block and then by text.
    pairs = (words.codes // block * n_rows + words.rows()) * block + words.codes % block
    pairs, count = np.unique(pairs, return_counts=True)
    row, word = pairs // block % n_rows, pairs % block
    ends = np.searchsorted(pairs, np.arange(0, len(hashes) + block, block) * n_rows)
    # A key's last byte gives way to the mark, so that the smallest key brings its mark along.
    best = np.full((gammas.seeds.shape[1], n_rows), 0xFFFFFF00, np.uint32)
    for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        if a == b:
            continue
        drawn = gammas.draw(hashes[k * block : (k + 1) * block])
        once = drawn.key * np.exp(drawn.rate * (drawn.shift - 1))
        keys = ((once.view(np.uint32) & np.uint32(0xFFFFFF00)) | drawn.mark)[:, word[a:b]]
        more = np.flatnonzero(count[a:b] > 1)
        for part in np.split(more, range(block, len(more), block)):
            rate, shift, key, mark = (x[:, word[a:b][part]] for x in drawn)
            rate = np.maximum(rate, np.float32(1e-7))
            step = np.floor(np.log(count[a:b][part], dtype=np.float32) / rate + shift)
            key = key * np.exp(rate * (shift - step - 1))
            mark = (mark + (step.astype(np.int64) * 0x9E3779B1 >> 16).astype(np.uint32)) & np.uint32(0xFF)
            keys[:, part] = (key.view(np.uint32) & np.uint32(0xFFFFFF00)) | mark
        first = np.flatnonzero(np.diff(row[a:b], prepend=-1))
        at = row[a:b][first]
        best[:, at] = np.minimum(best[:, at], np.minimum.reduceat(keys, first, axis=1))
    return np.ascontiguousarray(best.T).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of each pair of sample rows, corrected for chance."""
    same = (a == b).mean(axis=-1)
    return np.clip((same - 1 / 256) / (1 - 1 / 256), 0, 1)


def fingerprint(docs: DataFrame, id: str = "doc_id", text: str = "text", samples: int = 64) -> DataFrame:
    """``id, fingerprint``: the samples of each text in hexadecimal, two digits each.

    One row per input row; a null text counts as empty.
    """

    def draw(batches):
        gammas = draw_gammas(samples)
        for batch in bounded_batches(batches):
            found = [row.tobytes().hex() for row in sample(batch.column(1), gammas)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=[id, "fingerprint"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id), F.col(text).alias("text")).mapInArrow(draw, f"`{id}` {kind}, fingerprint string")


def compare_with_edits(docs: DataFrame, id: str = "doc_id", text: str = "text", samples: int = 64) -> DataFrame:
    """How far a fingerprint tells an edited text from an unrelated one.

    Each text is also fingerprinted with its last third replaced by the start
    of the next text in descending id order (the largest id follows the
    smallest). ``near_edited`` and ``near_next`` are the likeness of its
    fingerprint to that of the edited text and of the next one. One row per
    input row; null texts count as empty, and two empty texts are alike.
    """
    rows = docs.select(F.col(id).cast("long").alias(id), F.coalesce(F.col(text), F.lit("")).alias("text"))
    names = [id, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches):
        gammas = draw_gammas(samples)
        held = []  # the last row of a batch waits for the next one
        for batch in bounded_batches(batches):
            batch = pa.concat_batches([*held, batch])
            held = [batch.slice(batch.num_rows - 1)]
            texts = batch.column("text").to_pylist()
            thirds = [len(t) // 3 for t in texts]
            edited = [t[: len(t) - n] + after[:n] for t, n, after in zip(texts, thirds, texts[1:])]
            # Together, as an edited text shares most of its words.
            both = sample(pa.array([*texts, *edited], pa.string()), gammas)
            own, new = both[: len(texts)], both[len(texts) :]
            out = pa.RecordBatch.from_arrays(
                [
                    batch.column(id).slice(0, len(edited)),
                    pa.array([len(t) for t in texts[:-1]], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    pa.array([row.tobytes().hex() for row in own[:-1]], pa.string()),
                    pa.array([row.tobytes().hex() for row in new], pa.string()),
                    pa.array(likeness(own[:-1], new)),
                    pa.array(likeness(own[:-1], own[1:])),
                ],
                names=names,
            )
            yield out.filter(pc.invert(batch.column("_extra").slice(0, len(edited))))

    return ranges_with_next(rows, id, "text").mapInArrow(
        compare,
        f"`{id}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
