"""Language identification of texts that may mix languages.

Each language has a profile: the log-probabilities of byte n-grams inside
words. A text is a mixture of languages, each word drawn from one of them;
expectation-maximisation estimates the proportions. A larger set of languages
always fits at least as well, so the set is chosen by the Bayesian information
criterion: a language has to earn the parameter it adds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, bounded_batches, split_words, word_grams

UNKNOWN = "und"


class Profiles(NamedTuple):
    """Log-probability of each n-gram (row, sorted) in each language (column)."""

    languages: list[str]
    order: int
    grams: np.ndarray
    log_p: np.ndarray
    unseen: np.ndarray


def _letters(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"\P{L}+", "")


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 3000, order: int = 4
) -> Profiles:
    """Fit profiles to about ``texts_per_language`` labelled texts of each language.

    The texts are chosen by a hash of their content. Rows without a label or
    text are left out; with none left, there are no languages.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    shares = {r["lang"]: texts_per_language / r["count"] for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return Profiles([], order, np.empty(0, np.int64), np.empty((0, 0)), np.empty(0))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]

    def count(batches):
        for batch in bounded_batches(batches):
            for name in pc.unique(batch.column(0)):
                part = batch.filter(pc.equal(batch.column(0), name))
                words = split_words(part.column(1))
                starts, grams = word_grams(_letters(words.vocabulary), order)
                times = np.bincount(words.codes, minlength=len(words.vocabulary))
                found, at = np.unique(grams, return_inverse=True)
                n = np.bincount(at, np.repeat(times, np.diff(starts))).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(found), pa.string()), pa.array(found), pa.array(n)],
                    names=["lang", "gram", "n"],
                )

    counts = (
        rows.where(place < share)
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    grams, row = np.unique(counts["gram"].to_numpy(np.int64), return_inverse=True)
    n = np.full((len(grams), len(languages)), 0.5)
    n[row, np.searchsorted(languages, counts["lang"])] += counts["n"].to_numpy()
    total = n.sum(axis=0) + 0.5
    return Profiles(languages, order, grams, np.log(n / total).astype(np.float32), np.log(0.5 / total))


def _mixture(odds: np.ndarray, rows: np.ndarray, starts: np.ndarray, share: np.ndarray, rounds: int):
    """Proportions of each row's languages and its log-likelihood, by EM from ``share``."""
    sizes = np.diff(np.append(starts, len(rows)))[:, None]
    for _ in range(rounds):
        joint = odds * share[rows]
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, starts) / sizes
    fit = np.log((odds * share[rows]).sum(axis=1, dtype=np.float64))
    return share, np.add.reduceat(fit, starts)


def _word_odds(letters: pa.Array, profiles: Profiles, at_once: int = 10_000) -> np.ndarray:
    """How likely each word is in each language, compared with its likeliest one.

    A value for each n-gram and language takes far more room than the words, so
    only ``at_once`` words have them at a time.
    """
    parts = []
    for begin in range(0, len(letters), at_once):
        starts, grams = word_grams(letters.slice(begin, at_once), profiles.order)
        at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
        log_p = np.where((profiles.grams[at] == grams)[:, None], profiles.log_p[at], profiles.unseen)
        per_word = np.add.reduceat(log_p, starts[:-1])
        # Only the ratios between languages matter; the floor keeps them finite.
        parts.append(np.exp(np.maximum(per_word - per_word.max(axis=1, keepdims=True), -60)).astype(np.float32))
    return np.concatenate(parts)


def identify(words: Words, profiles: Profiles, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Language number (-1: none) and proportion of the main language of each row."""
    n_rows = len(words.starts) - 1
    best, score = np.full(n_rows, -1), np.zeros(n_rows)
    letters = _letters(words.vocabulary)
    real = pc.greater(pc.binary_length(letters), 0).to_numpy(zero_copy_only=False)
    keep = real[words.codes]
    rows, codes = words.rows()[keep], words.codes[keep]
    if not len(rows) or not profiles.languages:
        return best, score
    odds = _word_odds(letters, profiles)[codes]

    at, begins = np.unique(rows, return_index=True)
    sizes = np.diff(np.append(begins, len(rows)))
    rows = np.repeat(np.arange(len(at)), sizes)
    penalty = np.log(sizes + 1.0)
    # One language alone needs no EM.
    alone = np.add.reduceat(np.log(odds).astype(np.float64), begins)
    main, fit = alone.argmax(axis=1), alone.max(axis=1)
    share = np.ones(len(at))
    full, full_fit = _mixture(odds, rows, begins, np.full_like(alone, 1 / alone.shape[1], np.float32), rounds)
    cost = -2 * fit + penalty
    # No subset fits better than all languages: only where those beat the price of two is more to try.
    open_ = np.flatnonzero(-2 * full_fit + 2 * penalty < cost)
    order = np.argsort(-full, axis=1, kind="stable")
    for size in range(2, alone.shape[1] + 1):
        if not len(open_):
            break
        take = np.isin(rows, open_)
        sub_sizes = sizes[open_]
        sub_starts = np.concatenate([[0], np.cumsum(sub_sizes)])[:-1]
        start = np.zeros((len(open_), alone.shape[1]), np.float32)
        np.put_along_axis(start, order[open_, :size], np.float32(1 / size), axis=1)
        some, some_fit = _mixture(
            np.maximum(odds[take], 1e-30), np.repeat(np.arange(len(open_)), sub_sizes), sub_starts, start, rounds
        )
        price = -2 * some_fit + size * penalty[open_]
        better = price < cost[open_]
        won = open_[better]
        cost[won], main[won], share[won] = price[better], some[better].argmax(axis=1), some[better].max(axis=1)
        open_ = open_[-2 * full_fit[open_] + (size + 1) * penalty[open_] < cost[open_]]
    best[at], score[at] = main, np.clip(share, 0, 1)
    return best, score


def predict_language(
    docs: DataFrame, profiles: Profiles, id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Main language of each text and its share of the words: ``id``, the columns in ``keep``, ``lang_pred, score``.

    One row per input row. A text that is null or has no letter, and any text
    if no language was learned, is ``und`` with score 0. Only the text is used.
    """
    names = np.array([*profiles.languages, UNKNOWN], object)
    max_bytes = (8 << 20) // max(4, len(profiles.languages))
    carried = [c for c in keep if c != text]
    places = {c: i for i, c in enumerate(carried, 2)} | {text: 1}

    def predict(batches):
        for batch in bounded_batches(batches, max_bytes=max_bytes):
            best, score = identify(split_words(batch.column(1)), profiles)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *(batch.column(places[c]) for c in keep),
                    pa.array(names[best], pa.string()),
                    pa.array(score),
                ],
                names=[id, *keep, "lang_pred", "score"],
            )

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in (id, *keep))
    others = (F.col(c).alias(f"_{i}") for i, c in enumerate(carried))
    return docs.select(F.col(id), F.col(text).alias("text"), *others).mapInArrow(
        predict, f"{kinds}, lang_pred string, score double"
    )
