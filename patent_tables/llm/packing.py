"""Packing of tokenised documents into as few fixed-length sequences as possible.

Best fit in decreasing order: the longest waiting piece takes the smallest gap
that holds it, and only if no gap does, it opens a new sequence. Pieces of one
length are interchangeable, and so are gaps of one size, so a sweep matches
whole size classes: Spark range-sorts the pieces and counts each length (at
most as many counts as a sequence has places, whatever the corpus), the sweep
goes down the lengths, finds each length's successor among the gaps, lets the
pieces take them by rank, and updates the gaps before the next length. The
result says for each stretch of ranks where it goes, and every piece looks up
its own rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.positions import with_position
from ..session import materialize
from .word_bpe import WordEncoder
from .words import bounded_batches, split_words


class Stretch(NamedTuple):
    """Pieces from rank ``rank`` on: ``each`` per sequence from ``sequence`` on, at ``offset``."""

    rank: int
    each: int
    sequence: int
    offset: int


def match_sizes(counts: dict[int, int], capacity: int) -> tuple[list[Stretch], int]:
    """Best-fit decreasing over ``counts`` of pieces by length; also the number of sequences."""
    rooms: list[int] = []  # sizes of the open gaps, sorted
    gaps: dict[int, list[tuple[int, int]]] = {}  # room: runs of sequences (first, how many)
    out: list[Stretch] = []
    rank = opened = 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in gaps:
                insort(rooms, room)
                gaps[room] = []
            gaps[room].append((first, many))

    for length in sorted(counts, reverse=True):
        waiting = counts[length]
        while waiting:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            else:
                room, first = capacity, opened
                many = -(-waiting // (capacity // length))
                opened += many
            each = room // length
            filled = min(many, waiting // each)
            if filled:
                out.append(Stretch(rank, each, first, capacity - room))
                leave(room - each * length, first, filled)
            rank, waiting = rank + filled * each, waiting - filled * each
            first, many = first + filled, many - filled
            if many and waiting:  # fewer pieces are left than the next gap holds
                out.append(Stretch(rank, waiting, first, capacity - room))
                leave(room - waiting * length, first, 1)
                rank, waiting, first, many = rank + waiting, 0, first + 1, many - 1
            leave(room, first, many)
    return out, opened


def token_pieces(
    docs: DataFrame, tokenizer: bytes, capacity: int, id: str = "doc_id", text: str = "text", end_id: int = 1
) -> DataFrame:
    """Each document's ids, ended by ``end_id``, in pieces of at most ``capacity`` ids.

    Returns ``id, piece, start, length, ids``, where ``ids`` holds the piece's
    token ids as little-endian 32-bit numbers. A null or empty text is the end
    id alone; rows with equal ids are separate documents.
    """

    def encode(batches):
        encoder = WordEncoder(tokenizer)
        end = np.array([end_id], np.uint32)
        for batch in bounded_batches(batches, max_bytes=3 << 20):
            starts, ids = encoder.encode_rows(split_words(batch.column(1)))
            rows, begins, sizes, parts = [], [], [], []
            for row in range(batch.num_rows):
                data = np.concatenate([ids[starts[row] : starts[row + 1]], end]).astype("<u4")
                for begin in range(0, len(data), capacity):
                    part = data[begin : begin + capacity]
                    rows.append(row)
                    begins.append(begin)
                    sizes.append(len(part))
                    parts.append(part.tobytes())
            begin = np.array(begins, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int32())),
                    pa.array((begin // capacity).astype(np.int32)),
                    pa.array(begin),
                    pa.array(sizes, pa.int64()),
                    pa.array(parts, pa.binary()),
                ],
                names=[id, "piece", "start", "length", "ids"],
            )

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id), F.col(text).alias("text")).mapInArrow(
        encode, f"`{id}` {kind}, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Give each row a ``sequence_id`` and the ``offset`` of its ``length`` places there.

    ``order`` ranks rows of equal length, which share out their gaps by rank;
    rows that are equal in it too are ranked in any order. Lengths are 1 to
    ``capacity``. An empty table gives no rows.
    """
    ranked = with_position(pieces, [F.col("length").desc(), *order], name="_rank")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    stretches, _ = match_sizes(counts, capacity)
    table = np.array(stretches, np.int64).reshape(-1, 4)
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches):
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            first, each, sequence, offset = table[np.searchsorted(table[:, 0], rank, "right") - 1].T
            nth = rank - first
            places = offset + nth % each * batch.column("length").to_numpy()
            columns = [*batch.columns[:-1], pa.array(sequence + nth // each), pa.array(places)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*pieces.columns, "_rank").mapInArrow(place, f"{ddl}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer: bytes, capacity: int = 4096, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenise and pack whole documents; only those longer than a sequence are cut.

    Returns the pieces of ``token_pieces``, each with its ``sequence_id`` and
    ``offset``. Ranking and placing handle the lengths alone; the token ids
    join their places at the end.
    """
    numbered = token_pieces(docs, tokenizer, capacity, id, text).withColumn("_row", F.monotonically_increasing_id())
    pieces = materialize(numbered, "token-pieces")
    places = pack(pieces.drop("ids"), capacity, [id, "start"]).select("_row", "sequence_id", "offset")
    return pieces.join(places.hint("shuffle_hash"), "_row").drop("_row")
