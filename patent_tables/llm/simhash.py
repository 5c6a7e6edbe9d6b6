"""Near-duplicate groups by SimHash, found with Golay-code keys.

The binary Golay code puts every 23-bit word within three bits of exactly one
of 4,096 codewords. The codewords nearest to a word and to its one-bit
neighbours, at most a few, are its fuzzy keys: words that differ in two bits
always share one. A 64-bit fingerprint is cut into three segments. If two
fingerprints differ in at most two bits, one of the segments is equal, and the
next one differs in two bits at most; the equal segment with the fuzzy keys of
the next one makes the join keys.

Fingerprints that share a key with no other are done. For the rest, two
fingerprints are linked if they have a common neighbour within one bit, which
is the exact test for two bits. At most 65 fingerprints can meet at one
neighbour, so no group of copies is ever compared pair by pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.analytics import connected_components
from ..session import materialize
from .words import bounded_batches

BITS = 64
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # of the cyclic Golay code of length 23
MAX_DISTANCE = 2


def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and the error that each remainder stands for."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    upper = np.array([remainder(high << 11) for high in range(1 << 12)], np.int64)
    errors = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[remainder(error)] = error
    return upper, errors


REMAINDERS, ERRORS = _golay()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The nearest codeword of each 23-bit word, as its upper 12 bits, which identify it."""
    return (words ^ ERRORS[REMAINDERS[words >> 11] ^ (words & 0x7FF)]) >> 11


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rows, keys``: the join keys of each fingerprint, without repeats."""
    parts = [(fingerprints >> first) & ((1 << width) - 1) for first, width in SEGMENTS]
    rows, keys = [], []
    for i, exact in enumerate(parts):
        j = (i + 1) % len(parts)
        near = parts[j][:, None] ^ np.array([0, *(1 << b for b in range(SEGMENTS[j][1]))])
        index = np.sort(codeword_index(near), axis=1)
        new = np.concatenate([np.ones((len(index), 1), bool), index[:, 1:] != index[:, :-1]], axis=1)
        row, at = np.nonzero(new)
        rows.append(row)
        keys.append((((exact[row] << 12) | index[row, at]) << 2) | i)
    return np.concatenate(rows), np.concatenate(keys)


def simhash(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of one text: a bit is set if more than half the shingle hashes set it."""
    import xxhash

    words = text.lower().split()  # on bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), 1 << 16):
        part = zip(starts[k : k + (1 << 16)], ends[k : k + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in part], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``id, fingerprint`` (a long) of every row; a text without words has fingerprint 0."""

    def hash_texts(batches):
        for batch in bounded_batches(batches):
            found = [simhash(t or b"", shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], names=[id, "fingerprint"]
            )

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id), F.col(text).alias("text")).mapInArrow(hash_texts, f"`{id}` {kind}, fingerprint long")


def links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within two bits of each other."""

    def keys(batches):
        for batch in batches:
            column = batch.column(0)
            rows, found = fuzzy_keys(column.to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(found), column.take(pa.array(rows))], names=["key", "fingerprint"])

    keyed = distinct.select("fingerprint").mapInArrow(keys, "key long, fingerprint long")
    shared = keyed.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    candidates = keyed.join(shared.where("low < high"), "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(BITS)))
    near = candidates.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour")
    )
    met = near.groupBy("neighbour").agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
    return met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a < b").distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``id, fingerprint, component_id`` of every row.

    ``component_id`` is the smallest id that links of at most two differing
    bits lead to, the row's own included. Null and blank texts have
    fingerprint 0 and are linked like all others; rows with a null id are
    grouped, but give no group its id unless it has no other.
    """
    marked = materialize(fingerprints(docs, id, text, shingle), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min(id).alias("first")), "distinct-fingerprints")
    groups = connected_components(links(distinct)).select(F.col("node").alias("fingerprint"), "component")
    placed = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id, "fingerprint", "component_id")
