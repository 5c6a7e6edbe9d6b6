"""Removal of byte strings that occur more than once in a collection, wherever they start.

Sorting all suffixes of all texts brings equal strings together, but moves each
text hundreds of times. Here only anchors are sorted, and every window of
``window`` bytes belongs to one: the place in it whose ``_GRAM`` bytes have the
least hash. Equal windows have their anchors at the same distance from their
start, and anchors lie about 140 bytes apart.

1. Anchors whose bytes occur nowhere else are dropped; so are their windows.
2. Each task sorts the suffixes that start at its anchors and sends the sorted
   run front-coded: of each suffix, only what differs from the one before.
3. Runs are merged by a tree of losers that knows how many bytes each suffix
   shares with the last one given out, so that no known prefix is compared
   again. The merged order gives the bytes that neighbours share to the right
   of the anchor, a sort of the bytes before it those to the left; together
   they tell which windows are equal.

An anchor found very often, as in a line of boilerplate, would gather in one
task with all its different surroundings. Its windows are dealt out by the
bytes that groups of 16 of them share, which spreads the surroundings over all
tasks. Copies within a task are sent once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .words import bounded_batches, mix

_GRAM = 128
_NARROW = 16  # windows dealt out together where an anchor is very frequent
_KEY = 8  # bytes of the hash in front of each suffix
_BASE = 0x9E3779B97F4A7C15


class Suffix(NamedTuple):
    """What is around an anchor: the windows that start ``low`` to ``high`` bytes before it."""

    right: bytes  # hash of the bytes that all its windows share, then the bytes from the anchor on
    left: bytes  # the bytes before the anchor, backwards
    low: int
    high: int
    copies: int  # 2 if found more than once
    text: tuple[int, int]  # key of the text
    place: int  # of the anchor in the text


def window_anchors(data: np.ndarray, window: int, block: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each window of ``data``, in blocks: the place of its anchor and the hash of the bytes there."""
    size = min(block + window, len(data)) + 1
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    grams = window - _GRAM + 1  # in a window
    for begin in range(0, len(data) - window + 1, block):
        part = data[begin : begin + block + window - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(letters[part] * down[: len(part)], out=sums[1:])
        hashes = mix((sums[_GRAM:] - sums[:-_GRAM]) * up[: len(part) - _GRAM + 1])
        # The least hash, then the first place: both in one number.
        least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
        reach = 1
        while 2 * reach <= grams:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        rest = grams - reach
        least = np.minimum(least[: len(least) - rest], least[rest:])
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        yield begin + place, hashes[place]


def _joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def _find_anchors(batches: Iterator[pa.RecordBatch], window: int):
    """``one, two, hash, place, low, high``: the anchors of each text with the windows they stand for."""
    for batch in bounded_batches(batches):
        data, begins = _joined_bytes(batch.column("text"))
        done = 0
        for anchors, hashes in window_anchors(data, window):
            starts = done + np.arange(len(anchors))
            done += len(anchors)
            rows = np.searchsorted(begins, starts, "right") - 1
            whole = starts + window <= begins[rows + 1]
            starts, anchors, hashes, rows = starts[whole], anchors[whole], hashes[whole], rows[whole]
            if not len(starts):
                continue
            first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            last = np.append(first[1:], len(anchors)) - 1
            at, row = anchors[first], rows[first]
            keys = [batch.column(name).take(pa.array(row)) for name in ("one", "two")]
            numbers = [hashes[first].view(np.int64), at - begins[row], at - starts[last], at - starts[first]]
            yield pa.RecordBatch.from_arrays(
                [*keys, *(pa.array(x) for x in numbers)], names=["one", "two", "hash", "place", "low", "high"]
            )


def shared_bytes(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes two strings share from the front, ``known`` of them given."""
    most, step = min(len(a), len(b)), 32
    while known < most:
        if a[known : known + step] == b[known : known + step]:
            known = min(known + step, most)
        elif step == 1:
            break
        else:
            step //= 4 if step > 4 else 2
    return known


def _suffixes(text: bytes, key: tuple[int, int], anchors: list[dict], window: int) -> Iterator[Suffix]:
    import xxhash

    for anchor in anchors:
        place, low, high = anchor["place"], anchor["low"], anchor["high"]
        if anchor["frequent"]:
            groups = range(low // _NARROW, high // _NARROW + 1)
            shared = window - _NARROW + 1
        else:
            groups, shared = (0,), _GRAM
        for group in groups:
            at = place - group * _NARROW
            near, far = low, high
            if anchor["frequent"]:
                near = max(low - group * _NARROW, 0)
                far = min(high - group * _NARROW, _NARROW - 1)
            front = xxhash.xxh3_64_digest(text[at : at + shared], group + 1 if anchor["frequent"] else 0)
            yield Suffix(front + text[at : at + window - near], text[at - far : at][::-1], near, far, 1, key, at)


def pack_run(run: list[Suffix]) -> bytes:
    """A sorted run, front-coded."""
    common = [0] + [shared_bytes(a.right, b.right) for a, b in zip(run, run[1:])]
    rest = [s.right[n:] for s, n in zip(run, common)]
    numbers = [(n, len(r), len(s.left), s.low, s.high, s.copies, *s.text, s.place) for s, n, r in zip(run, common, rest)]
    table = np.array(numbers, np.int64).T
    return zlib.compress(b"".join([np.int64(len(run)).tobytes(), table.tobytes(), *rest, *(s.left for s in run)]), 1)


def unpack_run(data: bytes) -> Iterator[tuple[int, Suffix]]:
    """Each suffix of a run, with the bytes it shares with the one before."""
    data = zlib.decompress(data)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    table = np.frombuffer(data, np.int64, 9 * n, 8).reshape(9, n).T
    at = 8 + 72 * n
    before = at + int(table[:, 1].sum())
    right = b""
    for common, size, left, low, high, copies, one, two, place in table.tolist():
        right = right[:common] + data[at : at + size]
        yield common, Suffix(right, data[before : before + left], low, high, copies, (one, two), place)
        at, before = at + size, before + left


def merge_runs(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """All suffixes in order, each with the bytes it shares with the one before.

    ``common`` holds what the next suffix of each run shares with the last one
    given out. Of two suffixes that share different amounts with it, the one
    that shares more comes first; only for equal amounts are bytes compared,
    from there on.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    following: list[Suffix | None] = [None] * width
    common = [0] * width
    for i, run in enumerate(runs):
        common[i], following[i] = next(run, (0, None))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        x, y = following[a], following[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        n = shared_bytes(x.right, y.right, common[a])
        if x.right[n : n + 1] <= y.right[n : n + 1]:
            common[b] = n
            return a, b
        common[a] = n
        return b, a

    losers = [0] * width
    winners = [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while (suffix := following[best]) is not None:
        yield common[best], suffix
        common[best], following[best] = next(runs[best], (0, None))
        node = (best + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def equal_windows(common: list[int], suffixes: list[Suffix], window: int) -> Iterator[tuple[Suffix, int, int]]:
    """``suffix, start, end``: stretches of a text covered by windows that occur elsewhere.

    Windows that start d bytes before their anchors are equal if the anchors
    share ``window - d`` bytes to the right and d bytes to the left.
    """
    n = len(suffixes)
    right = np.array(common) - _KEY
    low, high, copies = (np.array([getattr(s, name) for s in suffixes]) for name in ("low", "high", "copies"))
    order = sorted(range(n), key=lambda i: suffixes[i].left)
    left = np.array([0] + [shared_bytes(suffixes[i].left, suffixes[j].left) for i, j in zip(order, order[1:])])
    most = np.maximum(right, np.append(right[1:], -1))
    alive = most >= window - high
    if not alive.any():
        return
    first, last = int(low[alive].min()), int(high[alive].max())
    equal = np.zeros((n, last - first + 3), bool)  # a column at either end stays empty
    group = np.empty(n, np.int64)
    for d in range(first, last + 1):
        members = np.flatnonzero(alive & (low <= d) & (d <= high))
        group[order] = np.cumsum(left < d)
        pair = np.cumsum(right < window - d)[members] * (n + 1) + group[members]
        _, at = np.unique(pair, return_inverse=True)
        equal[members, d - first + 1] = np.bincount(at, copies[members])[at] > 1
    change = np.diff(equal.astype(np.int8), axis=1)
    for (i, near), (_, far) in zip(np.argwhere(change > 0), np.argwhere(change < 0)):
        place = suffixes[i].place
        yield suffixes[i], place - first - int(far) + 1, place - first - int(near) + window


_SENT = "bucket int, run binary, one long, two long, start long, end long"


def _sent(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.binary(), *[pa.int64()] * 4)
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=_SENT.split()[::2])


def _covered(text: tuple[int, int], start: int, end: int) -> tuple:
    return (text[1] & 0xFFFF, None, *text, start, end)


def _sort_suffixes(batches: Iterator[pa.RecordBatch], window: int, buckets: int):
    """A sorted run for each bucket; windows found twice in the task are settled at once."""
    for batch in bounded_batches(batches):
        found: dict[tuple, list[Suffix]] = {}
        for one, two, text, anchors in zip(*(c.to_pylist() for c in batch.columns)):
            for s in _suffixes(text, (one, two), anchors, window):
                found.setdefault(s[:4], []).append(s)
        settled = [
            _covered(s.text, s.place - s.high, s.place - s.low + window)
            for same in found.values()
            if len(same) > 1
            for s in same
        ]
        runs: dict[int, list[Suffix]] = {}
        for same in found.values():
            bucket = int.from_bytes(same[0].right[:_KEY], "little") % buckets
            runs.setdefault(bucket, []).append(same[0]._replace(copies=min(len(same), 2)))
        del found
        yield _sent(settled)
        for bucket, run in runs.items():
            yield _sent([(bucket, pack_run(sorted(run)), None, None, None, None)])


def _merge_suffixes(batches: Iterator[pa.RecordBatch], window: int, at_once: int = 20_000):
    """``one, two, start, end`` of all stretches to remove."""
    runs = []

    def settle(common: list[int], suffixes: list[Suffix]):
        spans = [_covered(s.text, start, end) for s, start, end in equal_windows(common, suffixes, window)]
        return _sent(spans).select(["one", "two", "start", "end"])

    for batch in batches:
        runs += [unpack_run(run) for run in batch.column("run").drop_null().to_pylist()]
        yield batch.filter(pa.compute.is_null(batch.column("run"))).select(["one", "two", "start", "end"])
    common: list[int] = []
    suffixes: list[Suffix] = []
    for n, suffix in merge_runs(runs):
        if n < _KEY:  # no window is equal to an earlier one from here on
            if len(suffixes) > 1 and common[-1] < _KEY:  # the last one is alone
                common.pop()
                suffixes.pop()
            if len(suffixes) >= at_once:
                yield settle(common, suffixes)
                common, suffixes = [], []
        common.append(n)
        suffixes.append(suffix)
    if suffixes:
        yield settle(common, suffixes)


def _cut(batches: Iterator[pa.RecordBatch]):
    """Texts without the given stretches."""
    for batch in bounded_batches(batches):
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            kept, done, removed, stretches = [], 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > done or not stretches:
                    kept.append(text[done:start])
                    stretches += 1
                    done = start
                removed += max(end - done, 0)
                done = max(end, done)
            out.append((len(text), removed, stretches, b"".join([*kept, text[done:]])))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeated_bytes(
    docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 400, frequent: int = 10_000
) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept``: each text, as UTF-8 bytes, without its repeated strings.

    A byte goes if it lies in a string of ``window`` bytes (more than 128) that
    also starts at another place of any text, its own included; no copy stays.
    ``n_spans`` counts the stretches removed and ``kept`` is what is left, which
    may begin or end within a character. An anchor found more than ``frequent``
    times is dealt out in narrower groups; that changes no result.

    One row per input row: a null text is empty, repeated rows lose everything
    of ``window`` bytes or more, texts are read whole, also very long ones, and
    columns besides ``id`` and ``text`` are not read.
    """
    if window <= _GRAM:
        raise ValueError(f"windows must be longer than {_GRAM} bytes")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = F.encode(F.coalesce(text, F.lit("")), "UTF-8")
    # Two hashes name a row by its id and text; equal rows lose the same bytes.
    keys = F.xxhash64(id, text).alias("one"), F.xxhash64(F.lit(1), text, id).alias("two")
    rows = docs.select(*keys, F.col(id).alias("id"), content.alias("text"))
    long = rows.where(F.length("text") >= window)
    anchors = materialize(
        long.select("one", "two", "text").mapInArrow(
            lambda it: _find_anchors(it, window), "one long, two long, hash long, place long, low long, high long"
        ),
        "anchors",
    )
    # Written, so that the join can split a hash that very many anchors share.
    again = materialize(anchors.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-anchors")
    wanted = (
        anchors.join(again, "hash")
        .groupBy("one", "two")
        .agg(F.collect_set(F.struct("place", "low", "high", (F.col("n") > frequent).alias("frequent"))).alias("anchors"))
    )
    runs = (
        rows.join(wanted.hint("shuffle_hash"), ["one", "two"])
        .select("one", "two", "text", "anchors")
        .mapInArrow(lambda it: _sort_suffixes(it, window, buckets), _SENT)
    )
    spans = (
        runs.repartitionById(buckets, F.pmod("bucket", F.lit(buckets)))
        .mapInArrow(lambda it: _merge_suffixes(it, window), "one long, two long, start long, end long")
        .groupBy("one", "two")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    kind = rows.schema["id"].dataType.simpleString()
    out = (
        rows.join(spans.hint("shuffle_hash"), ["one", "two"], "left")
        .select("id", "text", "spans")
        .mapInArrow(_cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
    return out.withColumnRenamed("id", id)
