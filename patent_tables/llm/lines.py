"""Removal of lines that repeat across documents.

The first document (smallest id) that holds a line keeps it; every other
document loses it. Lines are compared by a 128-bit hash of their stripped,
ASCII-lower-cased text. The hashes are range-partitioned and sorted by hash,
document and position, so one streaming pass per partition sees the first
occurrence of a line before all others. The document is part of the range
key: a line that fills a third of a corpus spreads over many partitions, and
only the hash at each partition's edge needs a look at its neighbours. What
comes back is a compressed bitmap per document, never text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from ..session import materialize
from .columns import unused_prefix

STRIPPED = b" \t\n\r\x0b\x0c"


def _hash_lines(batches, min_chars: int):
    for batch in batches:
        ids, marks, texts = batch.columns
        high, low, rows, lines = [], [], [], []
        for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            for n, line in enumerate((text or b"").split(b"\n")):
                key = line.strip(STRIPPED).lower()  # bytes: only A-Z change
                if len(key) >= min_chars and len(key.decode()) >= min_chars:
                    h = xxhash.xxh3_128_intdigest(key)
                    high.append(h >> 64)
                    low.append(h & 0xFFFFFFFFFFFFFFFF)
                    rows.append(row)
                    lines.append(n)
        take = pa.array(rows, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.array(high, np.uint64).view(np.int64)),
                pa.array(np.array(low, np.uint64).view(np.int64)),
                ids.take(take),
                marks.take(take),
                pa.array(lines, pa.int32()),
            ],
            names=["high", "low", "id", "mark", "line"],
        )


# Kinds of rows that a sweep returns.
_REPEAT, _EDGE, _LAST = 0, 1, 2


def _sweep(batches):
    """Find the repeats of one sorted partition.

    A partition cannot know whether its first hash began in an earlier one,
    so the lines it would keep of that hash go out as edges to settle, and
    each partition names the last hash it saw.
    """
    part = TaskContext.get().partitionId()
    seen = None  # hash and first document of the group that a batch ends in
    head = None
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low = (batch.column(i).to_numpy() for i in (0, 1))
        ids = batch.column(2).fill_null(np.iinfo(np.int64).min).to_numpy()
        new = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        first = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
        at = (high[0], low[0])
        if head is None:
            head = at
        if seen and seen[0] == at:
            first[: len(ids) if new.sum() == 1 else int(np.flatnonzero(new)[1])] = seen[1]
        last = (high[-1], low[-1])
        seen = (last, first[-1])
        kind = np.where(ids != first, _REPEAT, _EDGE)
        out = (kind == _REPEAT) | ((high == head[0]) & (low == head[1]))
        rows = pa.array(np.flatnonzero(out))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(kind[out].astype(np.int32)),
                pa.array(np.full(len(rows), part, np.int32)),
                *(c.take(rows) for c in batch.columns),
            ],
            names=["kind", "part", "high", "low", "id", "mark", "line"],
        )
    if last:
        row = [_LAST, part, *map(int, last), None, None, None]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, types)],
            names=["kind", "part", "high", "low", "id", "mark", "line"],
        )


@F.pandas_udf(BinaryType())
def _keep_bits(dropped):
    """One bit per line, in whole bytes up to the last dropped one: 1 keeps the line."""

    def pack(lines):
        keep = np.ones((int(max(lines)) // 8 + 1) * 8, np.uint8)
        keep[np.asarray(lines)] = 0
        return zlib.compress(np.packbits(keep, bitorder="little").tobytes())

    return dropped.map(pack)


@F.pandas_udf(StringType())
def _kept_text(text, keep_bits):
    def cut(value, bits):
        if bits is None:
            return None
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), bitorder="little")
        lines = value.split("\n")
        return "\n".join(x for i, x in enumerate(lines) if i >= len(keep) or keep[i])

    return text.combine(keep_bits, cut)


def text_mark(text: str = "text") -> Column:
    """Tells apart different texts that share an id."""
    return F.xxhash64(F.col(text))


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: ``id``, ``mark``, ``n_dropped``, ``keep_bits``.

    Lines under ``min_chars`` characters never count. A document that repeats
    its own line keeps all copies if it is the first to hold it. Null and
    empty texts hold one empty line. A null id is a document before all
    others; rows with equal ids count as one document. An empty table gives
    no rows, and columns besides ``id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long").alias("id"), text_mark(text).alias("mark"), F.col(text).alias("text"))
    hashed = rows.mapInArrow(
        lambda it: _hash_lines(it, min_chars), "high long, low long, id long, mark long, line int"
    )
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    swept = materialize(
        hashed.repartitionByRange(n, "high", "low", "id")
        .sortWithinPartitions("high", "low", "id", "mark", "line")
        .mapInArrow(_sweep, "kind int, part int, high long, low long, id long, mark long, line int"),
        "line-sweep",
    )
    # A hash at the start of a partition is a repeat if an earlier one ends with it.
    ends = swept.where(F.col("kind") == _LAST).groupBy("high", "low").agg(F.min("part").alias("began"))
    edges = swept.where(F.col("kind") == _EDGE).join(ends, ["high", "low"]).where("began < part")
    places = ["id", "mark", "line"]
    dropped = swept.where(F.col("kind") == _REPEAT).select(places).union(edges.select(places))
    return (
        dropped.groupBy("id", "mark")
        .agg(F.collect_set("line").alias("lines"))
        .select("id", "mark", F.size("lines").cast("long").alias("n_dropped"), _keep_bits("lines").alias("keep_bits"))
    )


def drop_repeated_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 10, dropped: str = "n_dropped"
) -> DataFrame:
    """``docs`` without its repeated lines, plus the number of lines each row lost.

    All other columns pass through; see ``repeated_lines`` for what repeats.
    A null text stays null; a text that loses every line becomes empty.
    """
    own = unused_prefix(docs)
    doc, mark, lost, keep, text_of = (own + name for name in ("id", "mark", "lost", "keep", "text_mark"))
    bits = repeated_lines(docs, id, text, min_chars).select(
        F.col("id").alias(doc), F.col("mark").alias(mark), F.col("n_dropped").alias(lost), F.col("keep_bits").alias(keep)
    )
    joined = docs.withColumn(text_of, text_mark(text)).join(
        bits.hint("shuffle_hash"),
        F.col(id).cast("long").eqNullSafe(F.col(doc)) & (F.col(text_of) == F.col(mark)),
        "left",
    )
    # Only texts that lose lines travel to Python.
    cut = _kept_text(F.when(F.col(keep).isNotNull(), F.col(text)), F.col(keep))
    out = {text: F.coalesce(cut, F.col(text)), dropped: F.coalesce(F.col(lost), F.lit(0).cast("long"))}
    names = [c for c in docs.columns if c not in out]
    order = [c for c in docs.columns if c != dropped] + [dropped]
    return joined.select(*names, *(v.alias(k) for k, v in out.items())).select(order)
