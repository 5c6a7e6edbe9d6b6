"""Removal of word passages that occur more than once in a collection.

Every window of ``window`` consecutive words is reduced to a 64-bit hash. The
hashes are dealt out by value, so that equal windows of all texts meet in one
task, which answers with one bit per hash: does the window occur elsewhere?
Hashes travel packed, a chunk of texts at a time, and a window that a chunk
holds many times is sent once, so a passage that fills a third of the texts
makes no task larger than the others. The answers go back to their chunk,
which turns them into one bitmap per text; last, the texts meet their bitmaps
and lose all covered words.

Two different windows take each other for equal with a chance of one in 2^64
per pair, which is less than one wrong window in 10^9 words of text even for
10^10 words in all.
"""

from __future__ import annotations

import pickle
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, bounded_batches, hash_words, split_words, window_hashes

_HASHES, _LAYOUT = 0, 1
_COLUMNS = ("place", "chunk", "bucket", "kind", "data")
_SCHEMA = "place int, chunk long, bucket int, kind int, data binary"


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=_COLUMNS)


def _windows(words: Words, window: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, row, hash and bucket of every window, ordered by row, bucket and place."""
    rows = words.rows()
    first = np.arange(max(len(rows) - window + 1, 0))
    first = first[rows[first] == rows[first + window - 1]]
    hashes = window_hashes(hash_words(words.vocabulary)[words.codes], window)[first]
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(rows[first] * buckets + bucket, kind="stable")
    return first[order], rows[first][order], hashes[order], bucket[order]


def _send(batches, window: int, buckets: int):
    """The hashes of each chunk by bucket, and what is needed to read the answers."""
    part = TaskContext.get().partitionId()
    for n, batch in enumerate(bounded_batches(batches, max_bytes=12 << 20)):
        chunk = (part << 32) + n
        _, rows, hashes, bucket = _windows(split_words(batch.column(2)), window, buckets)
        if not len(hashes):
            continue
        _, first, at, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        sent = np.zeros(len(hashes), bool)
        sent[first] = True
        # Windows of a text that go to the same bucket follow each other.
        places, together = np.unique(rows * buckets + bucket, return_counts=True)
        layout = {
            "ids": batch.column(0).to_pylist(),
            "marks": batch.column(1).to_pylist(),
            "sizes": np.bincount(rows, minlength=batch.num_rows),
            "buckets": (places % buckets).astype(np.uint32),
            "together": together.astype(np.uint32),
            "sent": np.packbits(sent),
            "again": np.packbits(times[at] > 1),
        }
        out = [(chunk % buckets, chunk, -1, _LAYOUT, zlib.compress(pickle.dumps(layout), 1))]
        order = np.flatnonzero(sent)
        order = order[np.argsort(bucket[order], kind="stable")]
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in range(buckets):
            if ends[b + 1] > ends[b]:
                out.append((b, chunk, b, _HASHES, hashes[order[ends[b] : ends[b + 1]]].tobytes()))
        yield _rows(out)


def _answer(batches):
    """For each hash of a bucket one bit: do other chunks hold it as well?"""
    held: dict[int, list[tuple[int, bytes]]] = {}
    for batch in batches:
        for place, chunk, bucket, kind, data in zip(*(c.to_pylist() for c in batch.columns)):
            if kind == _LAYOUT:
                yield _rows([(place, chunk, bucket, kind, data)])
            else:
                held.setdefault(bucket, []).append((chunk, data))
    for bucket in list(held):
        parts = held.pop(bucket)
        hashes = np.concatenate([np.frombuffer(data, np.uint64) for _, data in parts])
        _, at, times = np.unique(hashes, return_inverse=True, return_counts=True)
        common = times[at] > 1
        ends = np.cumsum([len(data) // 8 for _, data in parts])[:-1]
        bits = [np.packbits(x).tobytes() for x in np.split(common, ends)]
        yield _rows([(bucket, chunk, bucket, _HASHES, x) for (chunk, _), x in zip(parts, bits)])


def _collect(batches, buckets: int):
    """Bitmaps of the repeated windows of each text that has any."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, group in groupby(rows, key=lambda row: row[1]):
        _, _, _, _, packed = next(group)  # the layout comes first
        layout = pickle.loads(zlib.decompress(packed))
        sizes, n = layout["sizes"], int(layout["sizes"].sum())
        sent = np.unpackbits(layout["sent"], count=n).astype(bool)
        repeated = np.unpackbits(layout["again"], count=n).astype(bool)
        bucket = np.repeat(layout["buckets"], layout["together"])
        order = np.flatnonzero(sent)
        order = order[np.argsort(bucket[order], kind="stable")]
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for _, _, b, _, data in group:
            mine = order[ends[b] : ends[b + 1]]
            repeated[mine] |= np.unpackbits(np.frombuffer(data, np.uint8), count=len(mine)).astype(bool)
        found = []
        for id, mark, bits in zip(layout["ids"], layout["marks"], np.split(repeated, np.cumsum(sizes)[:-1])):
            if bits.any():
                found.append((id, mark, np.packbits(bits).tobytes()))
        if found:
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "mark", "windows"])


def repeated_windows(rows: DataFrame, window: int, buckets: int) -> DataFrame:
    """``id, mark, windows``: a bitmap of windows for each text that shares some."""
    packed = rows.select("id", "mark", "text").mapInArrow(lambda it: _send(it, window, buckets), _SCHEMA)
    answered = packed.repartitionById(buckets, F.col("place")).mapInArrow(_answer, _SCHEMA)
    return (
        answered.repartition(buckets, "chunk")
        .sortWithinPartitions("chunk", F.col("kind").desc())
        .mapInArrow(lambda it: _collect(it, buckets), "id long, mark long, windows binary")
        .groupBy("id", "mark")  # equal rows have equal bitmaps
        .agg(F.first("windows").alias("windows"))
    )


def remove_repeated_passages(
    docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 35
) -> DataFrame:
    """``id, n_words, n_removed, text``: each text without its repeated passages.

    A word goes if it lies in a run of ``window`` words that also starts at
    another place of any text, its own included; no copy stays. The words left
    are joined by single spaces. One row per input row: null texts have no
    words, repeated rows lose everything of ``window`` words or more, and
    columns besides ``id`` and ``text`` are not read.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(id).cast("long").alias("id"), F.xxhash64(text).alias("mark"), F.col(text).alias("text")
    )
    found = repeated_windows(rows, window, buckets).select(
        F.col("id").alias("_id"), F.col("mark").alias("_mark"), "windows"
    )
    joined = rows.join(
        found.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left"
    )

    def cut(batches):
        for batch in bounded_batches(batches):
            words = split_words(batch.column(1))
            first, rows, _, _ = _windows(words, window, buckets)
            sizes = np.bincount(rows, minlength=batch.num_rows)
            repeated = [
                np.unpackbits(np.frombuffer(bits, np.uint8), count=size) if bits else np.zeros(size, np.uint8)
                for bits, size in zip(batch.column(2).to_pylist(), sizes)
            ]
            starts = first[np.concatenate(repeated).astype(bool)]
            change = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
            kept = np.cumsum(change)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[words.starts]
            left = words.vocabulary.take(pa.array(words.codes[kept]))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), left)
            n = np.diff(words.starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(n - np.diff(ends)), pa.compute.binary_join(lists, " ")],
                names=["id", "n_words", "n_removed", "text"],
            )

    out = joined.select("id", "text", "windows").mapInArrow(cut, "id long, n_words long, n_removed long, text string")
    return out.select(F.col("id").alias(id), "n_words", "n_removed", "text")
