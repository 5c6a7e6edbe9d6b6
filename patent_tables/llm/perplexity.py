"""Quality rules for texts: word and line repetition, and n-gram perplexity.

The language model is an interpolated modified Kneser-Ney model over the bytes
of words (a word's letters are predicted from up to ``order - 1`` before them).
Spark counts the n-grams of all texts. Texts are split into two halves by a
hash of their content and each half is scored by the model of the other, so
no text, nor its exact copies, makes itself likely.

The model keeps every n-gram and grows with the input, so no task holds all of
it: it is dealt out by a hash of the n-gram, as sorted arrays. A task reads a
few MB of text, scores the words whose n-grams are all among the most frequent
ones, which every task knows, and asks the parts of the model for the others.
The answers meet what the task noted about its texts.
"""

from __future__ import annotations

import pickle
import zlib
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .words import Words, bounded_batches, mix, split_words, word_grams


def _half(text: str = "text"):
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def count_grams(texts: DataFrame, order: int) -> DataFrame:
    """``half, gram, n`` over all texts; each task adds up its own counts first."""

    def count(batches):
        found: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]

        def merged(parts):
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(at, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)

        for batch in bounded_batches(batches):
            words = split_words(batch.column(0))
            starts, grams = word_grams(words.vocabulary, order)
            halves = batch.column(1).to_numpy()[words.rows()]
            for half in (0, 1):
                times = np.bincount(words.codes[halves == half], minlength=len(words.vocabulary))
                part = merged([(grams, np.repeat(times, np.diff(starts)))])
                found[half] = [merged([*found[half], part])]
        for half, parts in enumerate(found):
            for grams, n in parts:
                seen = n > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(seen.sum(), half, np.int32)), pa.array(grams[seen]), pa.array(n[seen])],
                    names=["half", "gram", "n"],
                )

    return (
        texts.select("text", _half().alias("half"))
        .mapInArrow(count, "half int, gram long, n long")
        .groupBy("half", "gram")
        .agg(F.sum("n").alias("n"))
    )


def kneser_ney(counts: DataFrame, order: int) -> DataFrame:
    """``half, size, gram, p, rest`` of each n-gram of 1 to ``order`` bytes.

    ``p`` is the discounted share of the n-gram among those with its context;
    ``rest`` is what the context's n-grams leave to the next shorter order. The
    longest n-grams count by occurrence, shorter ones by the number of
    different bytes before them.
    """
    levels = [counts.select("half", F.lit(order).alias("size"), "gram", "n")]
    for size in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))
        levels.append(
            levels[-1]
            .groupBy("half", shorter.alias("gram"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("half", F.lit(size).alias("size"), "gram", "n")
        )
    every = materialize(reduce(DataFrame.unionByName, levels), "gram-counts")
    group = ["half", "size"]
    times = [F.count(F.when(F.col("n") == k, 1)).cast("double").alias(f"n{k}") for k in (1, 2, 3, 4)]
    totals = every.groupBy(group).agg(*times)
    # Discounts of n-grams seen once, twice and more often, between 0 and their count.
    y = F.col("n1") / F.greatest(F.col("n1") + 2 * F.col("n2"), F.lit(1.0))

    def discount(k: int):
        ratio = F.col(f"n{k + 1}") / F.greatest(F.col(f"n{k}"), F.lit(1.0))
        return F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), k - (k + 1) * y * ratio))

    totals = totals.select(*group, *(discount(k).alias(f"d{k}") for k in (1, 2, 3)))
    context = F.shiftright("gram", 8)
    contexts = every.groupBy(*group, context.alias("context")).agg(F.sum("n").alias("of"))
    less = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    entries = (
        every.withColumn("context", context)
        .join(F.broadcast(totals), group)
        .join(contexts, [*group, "context"])
        .select(*group, "context", "gram", ((F.col("n") - less) / F.col("of")).alias("p"))
    )
    rest = entries.groupBy(*group, "context").agg((1 - F.sum("p")).alias("rest"))
    return entries.join(rest, [*group, "context"]).select(*group, "gram", "p", "rest")


def score_grams(model: DataFrame, order: int) -> DataFrame:
    """``gram, log_p0, log_p1``: log-probability of the last byte of each longest n-gram under both halves' models.

    An n-gram that a half has not seen gets what its context leaves to the
    shorter one, built up from single bytes.
    """
    halves = (0, 1)
    either = lambda name: [F.max(F.when(F.col("half") == h, F.col(name))).alias(f"{name}{h}") for h in halves]
    shorter = None
    for size in range(1, order + 1):
        level = model.where(F.col("size") == size).withColumn("context", F.shiftright("gram", 8))
        grams = level.groupBy("gram", "context").agg(*either("p"))
        found = grams.join(level.groupBy("context").agg(*either("rest")), "context").drop("context")
        if shorter is None:
            below = [F.lit(1 / 256)] * 2
        else:
            ending = shorter.select(F.col("gram").alias("ending"), *(F.col(f"all{h}").alias(f"below{h}") for h in halves))
            found = found.join(ending, F.col("gram").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1)) == F.col("ending"))
            below = [F.col(f"below{h}") for h in halves]
        total = [F.coalesce(f"p{h}", F.lit(0.0)) + F.coalesce(f"rest{h}", F.lit(1.0)) * below[h] for h in halves]
        shorter = found.select("gram", *(total[h].alias(f"all{h}") for h in halves))
    return shorter.select("gram", *(F.log(F.greatest(f"all{h}", F.lit(1e-9))).alias(f"log_p{h}") for h in halves))


def repeated_window_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of each row that lie in a window of ``size`` words found twice or more in the row."""
    n, rows = len(words.codes), words.rows()
    covered = np.zeros(n, bool)
    first = np.arange(max(n - size + 1, 0))
    first = first[rows[first] == rows[first + size - 1]]
    key = rows[first]
    for shift in range(size):
        # Renumbered after each word, so that the numbers stay below n times the vocabulary.
        part = key * len(words.vocabulary) + words.codes[first + shift]
        _, key, times = np.unique(part, return_inverse=True, return_counts=True)
    repeated = first[times[key] > 1] if len(first) else first
    for shift in range(size):
        covered[repeated + shift] = True
    total = np.concatenate([[0], np.cumsum(covered)])
    return total[words.starts[1:]] - total[words.starts[:-1]]


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


_MODEL, _NOTES, _GRAMS = 0, 1, 2
_SENT = "place int, chunk long, bucket int, kind int, data binary"


def _sent(*rows: tuple) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_SENT.split()[::2])


def _deal(grams: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``grams`` by bucket, and where each bucket begins in it."""
    bucket = (mix(grams.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _deal_model(batches, buckets: int):
    for batch in batches:
        grams, *logs = (batch.column(i).to_numpy() for i in range(3))
        order, cuts = _deal(grams, buckets)
        for b in np.flatnonzero(np.diff(cuts)):
            part = order[cuts[b] : cuts[b + 1]]
            data = grams[part].tobytes() + np.stack([x[part] for x in logs], 1).astype(np.float32).tobytes()
            yield _sent((b, -1, b, _MODEL, data))


def _measures(words: Words, texts: pa.Array) -> tuple[np.ndarray, ...]:
    vocabulary = words.vocabulary
    symbols = pc.count_substring_regex(vocabulary, r"[#*$%&|<>]").to_numpy(zero_copy_only=False)
    return (
        np.diff(words.starts),
        words.row_sums(pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)),
        words.row_sums(symbols.astype(np.int64)),
        np.array([repeated_lines(t or "") for t in texts.to_pylist()], np.int64),
        repeated_window_words(words),
    )


def common_scores(counts: DataFrame, scores: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """About the ``most`` most frequent n-grams, never more, sorted, with their two log-probabilities."""
    times = counts.groupBy("gram").agg(F.sum("n").alias("n"))
    share = max(0.0, 1 - most / max(times.count(), 1))
    least = times.agg(F.percentile_approx("n", share, 10_000)).first()[0] or 0
    chosen = times.where(F.col("n") > (least if share else 0)).limit(most).select("gram")
    found = scores.join(chosen, "gram").toArrow().sort_by("gram")
    logs = [found.column(f"log_p{h}").to_numpy().astype(np.float32) for h in (0, 1)]
    return found.column("gram").to_numpy(), np.stack(logs, 1)


def _sums_of_words(grams: np.ndarray, starts: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Sum of the log-probabilities of each word's n-grams, given those of the sorted distinct ``grams``."""
    total = np.concatenate([np.zeros((1, 2)), np.cumsum(logs[grams], axis=0)])
    return total[starts[1:]] - total[starts[:-1]]


def _ask(batches, order: int, buckets: int, common: tuple[np.ndarray, np.ndarray]):
    """Notes on each few MB of text, and the n-grams of its rarer words by bucket.

    Words of common n-grams are scored at once; the others go into the notes.
    """
    known, known_logs = common
    part = TaskContext.get().partitionId()
    for n, batch in enumerate(bounded_batches(batches)):
        chunk = (part << 32) + n
        words = split_words(batch.column("text"))
        measures = _measures(words, batch.column("text"))
        starts, grams = word_grams(words.vocabulary, order)
        size = words.row_sums(np.diff(starts))
        distinct, at = np.unique(grams, return_inverse=True)
        place = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
        found = known[place] == distinct if len(known) else np.zeros(len(distinct), bool)
        logs = np.where(found[:, None], known_logs[place], 0) if len(known) else np.zeros((len(distinct), 2))
        missing = np.concatenate([[0], np.cumsum(~found[at])])
        rare = missing[starts[1:]] > missing[starts[:-1]]
        sums = np.where(rare[:, None], 0, _sums_of_words(at, starts, logs))
        scored = [words.row_sums(sums[:, h]) for h in (0, 1)]
        left = rare[words.codes]
        codes = (np.cumsum(rare) - 1)[words.codes[left]].astype(np.uint32)
        vocabulary = words.vocabulary.filter(pa.array(rare))
        begins = np.concatenate([[0], np.cumsum(left)])[words.starts]
        ids, langs, half = batch.column("id"), batch.column("lang").to_pylist(), batch.column("half").to_numpy()
        notes = (ids.to_pylist(), ids.type, langs, half, measures, size, scored, begins, codes, vocabulary.to_pylist())
        yield _sent((chunk % buckets, chunk, -1, _NOTES, zlib.compress(pickle.dumps(notes), 1)))
        grams = np.unique(word_grams(vocabulary, order)[1])
        dealt, cuts = _deal(grams, buckets)
        for b in np.flatnonzero(np.diff(cuts)):
            yield _sent((b, chunk, b, _GRAMS, grams[dealt[cuts[b] : cuts[b + 1]]].tobytes()))


def _answer(batches):
    """Two log-probabilities for each n-gram asked for, from the bucket's part of the model."""
    model: dict[int, list[bytes]] = {}
    asked: dict[int, list[tuple[int, bytes]]] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            _, chunk, bucket, kind, data = row
            if kind == _NOTES:
                yield _sent(row)
            elif kind == _MODEL:
                model.setdefault(bucket, []).append(data)
            else:
                asked.setdefault(bucket, []).append((chunk, data))
    for bucket, questions in asked.items():
        parts = model.pop(bucket)
        grams = np.concatenate([np.frombuffer(d, np.int64, len(d) // 16) for d in parts])
        logs = np.concatenate([np.frombuffer(d, np.float32, offset=len(d) // 2).reshape(-1, 2) for d in parts])
        order = np.argsort(grams)
        grams, logs = grams[order], logs[order]
        for chunk, data in questions:
            found = logs[np.searchsorted(grams, np.frombuffer(data, np.int64))]
            yield _sent((bucket, chunk, bucket, _GRAMS, found.tobytes()))


def _score(batches, order: int, buckets: int):
    """The notes on each text with its log-perplexity."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, group in groupby(rows, key=lambda row: row[1]):
        notes = pickle.loads(zlib.decompress(next(group)[4]))  # they come first
        ids, kind, langs, half, measures, size, scored, starts, codes, vocabulary = notes
        words = Words(starts, codes, pa.array(vocabulary, pa.string()))
        firsts, grams = word_grams(words.vocabulary, order)
        distinct, at = np.unique(grams, return_inverse=True)
        dealt, cuts = _deal(distinct, buckets)
        logs = np.zeros((len(distinct), 2))
        for _, _, b, _, data in group:
            logs[dealt[cuts[b] : cuts[b + 1]]] = np.frombuffer(data, np.float32).reshape(-1, 2)
        sums = _sums_of_words(at, firsts, logs)
        sums = [scored[h] + words.row_sums(sums[:, h]) for h in (0, 1)]
        mean = -np.where(half == 1, sums[0], sums[1]) / np.maximum(size, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, kind), pa.array(langs, pa.string()), *map(pa.array, measures), pa.array(mean, mask=size == 0)],
            names=["id", "lang", *MEASURES, "log_ppl"],
        )


def measure(
    docs: DataFrame, scores: DataFrame, order: int, common: tuple[np.ndarray, np.ndarray]
) -> DataFrame:
    """``id, lang``, the measures of each text and ``log_ppl``, its log-perplexity per byte.

    Each text is scored by the model of the half it does not belong to.
    ``common`` holds n-grams that every task knows, so that it asks for fewer.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["id"].dataType.simpleString()
    fields = ", ".join(f"{m} long" for m in MEASURES)
    asked = docs.select("id", "lang", "text", _half().alias("half")).mapInArrow(lambda it: _ask(it, order, buckets, common), _SENT)
    model = scores.mapInArrow(lambda it: _deal_model(it, buckets), _SENT)
    return (
        asked.unionByName(model)
        .repartitionById(buckets, F.col("place"))
        .mapInArrow(_answer, _SENT)
        .repartition(buckets, "chunk")
        .sortWithinPartitions("chunk", "kind")
        .mapInArrow(lambda it: _score(it, order, buckets), f"id {kind}, lang string, {fields}, log_ppl double")
    )


def fit_bands(passed: DataFrame, least: int) -> DataFrame:
    """``_lang, _length, q``: quartiles of ``log_ppl`` for each language and doubling of the length.

    They come from the nearest group with ``least`` texts: those of the same
    language and length, of the neighbouring lengths too, of the language, of
    these lengths in all languages, or else all texts.
    """
    anything, none = F.lit(None).cast("string"), F.lit(None).cast("long")
    lang, length = F.col("lang"), F.col("_length")

    def group(level: int, lang, length):
        return F.struct(F.lit(level).alias("level"), lang.alias("of_lang"), length.alias("of_length"))

    near = [length + d for d in (-1, 0, 1)]
    member = [group(0, lang, length), *(group(1, lang, n) for n in near), group(2, lang, none)]
    member += [*(group(3, anything, n) for n in near), group(4, anything, none)]
    groups = (
        passed.select("log_ppl", F.explode(F.array(*member)).alias("group"))
        .groupBy("group.level", "group.of_lang", "group.of_length")
        .agg(F.count("log_ppl").alias("n"), F.percentile_approx("log_ppl", [0.25, 0.75], 1000).alias("q"))
        .where((F.col("n") >= least) | (F.col("level") == 4))
    )
    choice = [group(0, lang, length), group(1, lang, length), group(2, lang, none)]
    choice += [group(3, anything, length), group(4, anything, none)]
    wanted = passed.select("lang", "_length").distinct()
    wanted = wanted.select(lang.alias("_lang"), "_length", F.inline(F.array(*choice)).alias("_level", "_of", "_size"))
    same = F.col("_of").eqNullSafe(F.col("of_lang")) & F.col("_size").eqNullSafe(F.col("of_length"))
    found = wanted.join(groups, (F.col("_level") == F.col("level")) & same)
    return found.groupBy("_lang", "_length").agg(F.min_by("q", "level").alias("q"))


def judge_quality(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    order: int = 5,
    common: int = 1 << 19,
    spread: float = 3.0,
    margin: float = 0.05,
    least: int = 20,
) -> DataFrame:
    """Measures of each text, whether it fails the base rules, and whether to keep it.

    The base rules reject texts under 50 words and those with over half of
    their words in repeated windows. Of the rest, a text is kept if its
    log-perplexity lies in the band of its language: the middle half of the
    texts that pass the base rules, widened on both sides by ``spread`` times
    its width and by ``margin`` at least. Above are texts unlike the language,
    below those more monotonous than it. Short texts vary more, so each
    doubling of the length has its own band; where fewer than ``least`` texts
    would set it, similar ones join them. Texts with a null language share
    theirs. One row per input row; null texts have no words and fail, long ones
    are read whole. Every task gets the ``common`` most frequent n-grams and
    asks for the others, so that number changes no result.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    counts = materialize(count_grams(rows, order), "longest-grams")
    scores = materialize(score_grams(materialize(kneser_ney(counts, order), "gram-model"), order), "gram-scores")
    measured = materialize(measure(rows, scores, order, common_scores(counts, scores, common)), "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    length = F.floor(F.log2(F.greatest("n_words", F.lit(1))))
    low, high = F.col("q")[0], F.col("q")[1]
    more = F.greatest(spread * (high - low), F.lit(margin))
    bands = fit_bands(measured.where(~failed).select("lang", length.alias("_length"), "log_ppl"), least).select(
        "_lang", "_length", (low - more).alias("lower"), (high + more).alias("upper")
    )
    inside = F.coalesce(F.col("log_ppl").between(F.col("lower"), F.col("upper")), F.lit(False))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("_lang")) & (length == F.col("_length")), "left").select(
        F.col("id").alias(id),
        *MEASURES,
        "base_failed",
        (~F.col("base_failed") & inside).alias("kept"),
        F.exp("log_ppl").alias("perplexity"),
        F.exp("lower").alias("lower"),
        F.exp("upper").alias("upper"),
    )
