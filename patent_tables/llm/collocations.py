"""Phrases of two to four words that keep together, per language.

Phrases are counted in a trie of word ids whose upper two levels are nodes and
whose lower two are containers of continuations. Every text position adds one
entry, its next four words, since a node's count is the sum of what lies below
it. A task fills the trie with a few MB of text, then spills it: each subtree
goes, as a sorted run, to the partition of its two-word prefix, where the runs
of all tasks are merged and every phrase gets its exact count.

A phrase is never more frequent than its rarest word, so entries end before
the first word that is too rare. Tasks learn which words are from a bit filter
of fixed size: where it is too small for the vocabulary, more entries travel,
and the counts stay the same.

Word ids are 64-bit hashes of language and word. Two words of a vocabulary of
10^8 share one with a chance of 1 in 3,000.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .words import bounded_batches, mix

ORDER = 4
UNKNOWN = "und"
_BASE = 0x9E3779B97F4A7C15
_PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_BLANKS = b" \t"


class Occurrences(NamedTuple):
    """Words of many texts in order: id, first and last byte, and text."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    joined: np.ndarray  # whether the next word belongs to the same piece
    text: np.ndarray  # lower-cased bytes of all texts


def _byte_table(of: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(of)] = True
    return table


def read_words(texts: pa.Array, seeds: np.ndarray) -> Occurrences:
    """Lower-case A-Z and find the words of each text; ``seeds`` sets apart the ids of its rows."""
    data = texts.cast(pa.binary())
    offsets = np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + len(data) + 1].astype(np.int64)
    text = np.frombuffer(data.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    text = lower[text]
    first = np.zeros(len(text) + 1, bool)
    first[offsets] = True
    stop = _byte_table(_PIECE_ENDS)[text]
    inside = np.concatenate([[False], ~(stop | _byte_table(_BLANKS)[text]), [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    pieces = np.cumsum(stop, dtype=np.int32)[starts]
    joined = np.append((rows[1:] == rows[:-1]) & (pieces[1:] == pieces[:-1]), False)[: len(starts)]
    sizes = ends - starts
    ids = mix(_word_hashes(text, starts, ends) + seeds[rows] * sizes.astype(np.uint64))
    return Occurrences(ids, starts, ends, rows, joined, text)


def _word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """A polynomial over the letters of each word, modulo 2^64, a block of text at a time.

    The base is odd and so has an inverse: a word's value is a difference of two
    running sums, moved to the same power.
    """
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    up = down = np.empty(0, np.uint64)
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(int(np.searchsorted(ends, begin + block, "right")), first + 1)
        part = text[begin : ends[last - 1]]
        if len(part) >= len(up):
            up = np.full(len(part) + 1, _BASE, np.uint64)
            down = np.full(len(part) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            up, down = np.cumprod(up), np.cumprod(down)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(letters[part] * down[: len(part)], out=sums[1:])
        at = starts[first:last] - begin
        hashes[first:last] = (sums[ends[first:last] - begin] - sums[at]) * up[at]
        first = last
    return hashes


def _languages(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct languages of a batch, each row's number among them and its seed for word ids."""
    import xxhash

    coded = batch.column("lang").dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    seeds = np.array([xxhash.xxh3_64_intdigest(x.as_py()) | 1 for x in coded.dictionary], np.uint64)
    return coded.dictionary, codes, seeds[codes]


def _word_counts(batches: Iterator[pa.RecordBatch]):
    """``id, lang, word, n``: distinct words of each few MB of text; without a word, all of a language."""
    for batch in bounded_batches(batches):
        languages, codes, seeds = _languages(batch)
        words = read_words(batch.column("text"), seeds)
        ids, at, n = np.unique(words.ids, return_index=True, return_counts=True)
        # The bytes of the distinct words, one after the other.
        sizes = (words.ends - words.starts)[at]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        shift = np.repeat(words.starts[at] - offsets[:-1], sizes)
        letters = words.text[shift + np.arange(offsets[-1])]
        text = pa.Array.from_buffers(
            pa.binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)]
        )
        total = np.bincount(codes[words.rows], minlength=len(languages))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([ids.view(np.int64), np.zeros(len(total), np.int64)])),
                pa.concat_arrays([languages.take(pa.array(codes[words.rows[at]])), languages]),
                pa.concat_arrays([text.cast(pa.string()), pa.nulls(len(total), pa.string())]),
                pa.array(np.concatenate([n, total])),
            ],
            names=["id", "lang", "word", "n"],
        )


def _filter_of(ids: DataFrame, bits: int) -> np.ndarray:
    """A filter of ``bits`` bits that lets all ``ids`` through, and few others while it is sparse."""
    slot = F.pmod(F.col("id"), F.lit(bits))
    mask = F.expr("bit_or(shiftleft(1L, cast(pmod(id, 32) AS INT)))")
    words = ids.groupBy(F.shiftright(slot, 5).alias("at")).agg(mask.alias("mask"))
    found = words.toArrow()  # bits / 32 rows at most
    table = np.zeros(bits // 32, np.uint32)
    table[found.column("at").to_numpy()] = found.column("mask").to_numpy().astype(np.uint32)
    return table


def _passes(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = ids % np.uint64(len(table) * 32)
    return (table[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0


class Trie(NamedTuple):
    """Phrases in order of their word ids: two-word nodes, each with the continuations below it.

    A continuation is the third and fourth word id, 0 for none, and its count.
    """

    nodes: np.ndarray  # (n, 2) word ids
    sizes: np.ndarray  # continuations of each node
    below: np.ndarray  # (m, 2) word ids
    counts: np.ndarray

    def pack(self) -> bytes:
        head = np.array([len(self.nodes), len(self.below)], np.int64)
        sizes, counts = self.sizes.astype(np.uint32), self.counts.astype(np.int64)
        wide = counts >> 8  # most counts fit a byte, so the rest compresses to nothing
        parts = (head, self.nodes, sizes, self.below[:, 0], self.below[:, 1], (counts & 255).astype(np.uint8))
        rest = zlib.compress(wide.tobytes(), 1)
        return b"".join(np.ascontiguousarray(p).tobytes() for p in parts) + rest

    @staticmethod
    def unpack(data: bytes) -> Trie:
        n, m = (int(x) for x in np.frombuffer(data, np.int64, 2))
        at = 16
        nodes = np.frombuffer(data, np.uint64, 2 * n, at).reshape(n, 2)
        sizes = np.frombuffer(data, np.uint32, n, at := at + 16 * n)
        third = np.frombuffer(data, np.uint64, m, at := at + 4 * n)
        fourth = np.frombuffer(data, np.uint64, m, at := at + 8 * m)
        low = np.frombuffer(data, np.uint8, m, at := at + 8 * m)
        wide = np.frombuffer(zlib.decompress(data[at + m :]), np.int64)
        return Trie(nodes, sizes, np.stack([third, fourth], 1), low + (wide << 8))

    def part(self, first: int, last: int, ends: np.ndarray) -> Trie:
        """The subtrees of the nodes from ``first`` to ``last``."""
        below = slice(ends[first], ends[last])
        return Trie(self.nodes[first:last], self.sizes[first:last], self.below[below], self.counts[below])


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)


def _build(words: np.ndarray, upper: np.ndarray, lower: np.ndarray, counts: np.ndarray) -> Trie:
    """A trie of entries, given as two pairs each of numbers of ``words`` (sorted ids, 0 first)."""
    order = np.lexsort((lower, upper))
    upper, lower, counts = upper[order], lower[order], counts[order]
    node = np.append(True, upper[1:] != upper[:-1])[: len(upper)]
    new = np.flatnonzero(node | np.append(True, lower[1:] != lower[:-1])[: len(upper)])
    counts = np.add.reduceat(counts, new) if len(new) else counts
    at = np.flatnonzero(node[new])
    sizes = np.diff(np.append(at, len(new)))
    split = lambda x: np.stack([words[x >> np.uint64(32)], words[x & np.uint64(0xFFFFFFFF)]], 1)
    return Trie(split(upper[new[at]]), sizes, split(lower[new]), counts)


def _spill(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, buckets: int):
    """``bucket, run``: the trie of each few MB of text, cut into the subtrees of each bucket."""
    for batch in bounded_batches(batches, max_bytes=5 << 20):
        words = read_words(batch.column("text"), _languages(batch)[2])
        common = np.flatnonzero(_passes(frequent, words.ids))
        ids, codes = np.unique(words.ids[common], return_inverse=True)
        n = len(words.ids)
        joined = np.append(words.joined, np.zeros(ORDER, bool))
        del words
        number = np.zeros(n + ORDER, np.uint32)
        number[common] = codes + 1
        # An entry goes on while words are common and their piece lasts.
        entry = [number[:n]]
        for k in range(1, ORDER):
            entry.append(np.where((entry[-1] > 0) & joined[k - 1 : n + k - 1], number[k : n + k], 0))
        long = entry[1] > 0
        upper, lower = (_pairs(entry[k][long], entry[k + 1][long]) for k in (0, 2))
        del common, codes, joined, number, entry, long
        if not len(upper):
            continue
        trie = _build(np.append(np.uint64(0), ids), upper, lower, np.ones(len(upper), np.int32))
        del upper, lower
        bucket = (mix(trie.nodes[:, 0] ^ mix(trie.nodes[:, 1])) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")  # within a bucket the nodes stay sorted
        firsts = np.concatenate([[0], np.cumsum(trie.sizes)])[order]
        sizes = trie.sizes[order]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        moved = np.repeat(firsts - ends[:-1], sizes) + np.arange(ends[-1])
        dealt = Trie(trie.nodes[order], sizes, trie.below[moved], trie.counts[moved])
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            run = dealt.part(cuts[b], cuts[b + 1], ends).pack()
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([run])], names=["bucket", "run"])


def _merge(batches: Iterator[pa.RecordBatch], least: int):
    """``words, n``: phrases of two words or more found ``least`` times, from all runs of their prefix."""

    def merged(tries: list[Trie]) -> Trie:
        heads = [np.repeat(t.nodes, t.sizes, axis=0) for t in tries]
        entries = np.concatenate([np.concatenate(heads), np.concatenate([t.below for t in tries])], axis=1)
        words, codes = np.unique(np.append(np.uint64(0), entries), return_inverse=True)
        codes = codes[1:].reshape(-1, ORDER)
        upper, lower = _pairs(codes[:, 0], codes[:, 1]), _pairs(codes[:, 2], codes[:, 3])
        return _build(words, upper, lower, np.concatenate([t.counts for t in tries]))

    held: dict[int, list[bytes]] = {}
    for batch in batches:
        for bucket, run in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held.setdefault(bucket, []).append(run)
    for bucket in list(held):
        trie = merged([Trie.unpack(run) for run in held.pop(bucket)])
        entries = np.concatenate([np.repeat(trie.nodes, trie.sizes, axis=0), trie.below], axis=1)
        for length in range(2, ORDER + 1):
            longer = entries[:, length - 1] > 0
            part, counts = entries[longer, :length], trie.counts[longer]
            if not len(part):
                continue
            new = np.flatnonzero(np.append(True, (part[1:] != part[:-1]).any(axis=1)))
            n = np.add.reduceat(counts, new)
            ids = pa.array(part[new[n >= least]].view(np.int64).ravel())
            lists = pa.FixedSizeListArray.from_arrays(ids, length).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([lists, pa.array(n[n >= least])], names=["words", "n"])


def count_phrases(docs: DataFrame, least: int = 30, filter_bits: int = 1 << 25) -> tuple[DataFrame, DataFrame]:
    """``vocabulary, phrases`` of texts with columns ``lang`` and ``text``, neither null.

    The vocabulary has ``id, lang, word, n`` for each word found ``least``
    times, and a row without a word for all words of a language. The phrases
    have ``words`` (ids) and ``n``, one word included.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * partitions  # a task merges one bucket at a time
    counted = docs.mapInArrow(_word_counts, "id long, lang string, word string, n long")
    totals = counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))
    vocabulary = materialize(totals.where(F.col("word").isNull() | (F.col("n") >= least)), "vocabulary")
    single = vocabulary.where(F.col("word").isNotNull())
    frequent = _filter_of(single, filter_bits)
    runs = docs.mapInArrow(lambda it: _spill(it, frequent, buckets), "bucket int, run binary")
    dealt = runs.repartitionById(partitions, F.col("bucket") % partitions)
    phrases = dealt.mapInArrow(lambda it: _merge(it, least), "words array<long>, n long")
    return vocabulary, materialize(phrases.unionByName(single.select(F.array("id").alias("words"), "n")), "phrases")


def _first_of_each(rows: DataFrame, group: str, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows of each group, numbered in ``rank``; no task sorts a whole group."""
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("words"), F.lit(64)))
    ahead = F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order))
    short = salted.withColumn("_place", ahead).where(F.col("_place") <= limit).drop("_place", "_salt")
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= limit)


def find_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, limit: int = 2000, inside: int = 80
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``limit`` phrases of each language that keep together best.

    Texts are lower-cased (A to Z), cut into pieces at ``. , ; : ! ?`` and line
    ends, and those at blanks into words. ``a`` counts the phrase, ``l`` and
    ``r`` the two parts of its weakest cut, and ``score`` is a / ((l + r) / 2)
    in millionths, rounded down. ``n`` counts all words of the language.
    Phrases found fewer than ``least`` times are left out, and so are those
    that lie within a longer one at least ``inside`` percent as frequent.

    A null text has no words and a null language is ``und``; repeated rows
    count each; long texts are read whole, other columns not at all. An empty
    table gives no rows.
    """
    rows = docs.select(
        F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text, F.lit("")).alias("text")
    )
    vocabulary, phrases = count_phrases(rows, least)
    longer = phrases.where(F.size("words") > 1)

    def slices(shortest: int, proper: Column) -> Column:
        """All runs of ``shortest`` to three words of a phrase that are shorter than it."""
        runs = [
            F.when(F.size("words") >= at + size, F.slice("words", at + 1, size))
            for size in range(shortest, ORDER)
            for at in range(ORDER - size + 1)
        ]
        return F.filter(F.array(*runs), lambda x: x.isNotNull() & (F.size(x) < proper))

    covered = (
        longer.where(F.size("words") > 2)
        .select("n", F.explode(slices(2, F.size("words"))).alias("words"))
        .groupBy("words")
        .agg(F.max("n").alias("longest"))
    )
    kept = longer.join(covered, "words", "left").where(
        F.col("longest").isNull() | (F.col("longest") * 100 < F.col("n") * inside)
    )
    cuts = F.sequence(F.lit(1), F.size("words") - 1)
    cut = kept.select("words", F.col("n").alias("a"), F.explode(cuts).alias("cut")).select(
        "*",
        F.slice("words", F.lit(1), F.col("cut")).alias("left"),
        F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"),
    )
    parts = cut.join(phrases.select(F.col("words").alias("left"), F.col("n").alias("l")), "left").join(
        phrases.select(F.col("words").alias("right"), F.col("n").alias("r")), "right"
    )
    # Products may exceed 64 bits, so they are decimals; the quotient is at most a million.
    score = F.expr("cast(2000000 * cast(a AS DECIMAL(20, 0)) AS DECIMAL(38, 0)) div cast(l + r AS DECIMAL(20, 0))")
    scored = (
        parts.withColumn("score", score)
        .groupBy("words", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    spelled = (
        scored.select("*", F.posexplode("words").alias("at", "id"))
        .join(vocabulary.where(F.col("word").isNotNull()).select("id", "lang", "word"), "id")
        .groupBy("words", "a", "weakest", "lang")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .withColumn("phrase", F.array_join(F.col("spelled.word"), " "))
    )
    named = spelled.select("words", "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    sizes = vocabulary.where(F.col("word").isNull()).select("lang", F.col("n").alias("n"))
    top = _first_of_each(named, "lang", order, limit).join(sizes, "lang")
    return top.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
