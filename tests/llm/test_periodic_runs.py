"""Periodic runs against a search that tries every period of every text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from patent_tables.llm.periodic_runs import Grammar, collapse_runs, find_runs
from patent_tables.llm.words import split_words


def plain_runs(words, shortest, times):
    """``start, length, period`` of every run, each with its smallest period."""
    found = {}
    for q in range(1, len(words) // times + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(shortest, times * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Invented texts of few words, so that runs of many periods overlap and nest."""
    rng = random.Random(3)
    out = [None, "", " \n ", "a", "a b", "a " * 40, "a b " * 30 + "a", "x " + "a a b " * 20, "ab " * 23, "ab " * 24]
    for letters in (1, 2, 3, 8):
        for _ in range(25):
            part = lambda n: [rng.choice("abcdefgh"[:letters]) for _ in range(n)]
            words = []
            for _ in range(rng.randrange(1, 5)):
                words += part(rng.randrange(12)) + part(rng.randrange(1, 14)) * rng.randrange(1, 9)
            out.append(" ".join(words))
    return out + ["y " + " ".join(f"w{i}" for i in range(900)) + " " + "p q r s t " * 2000 + "p q z"]


@pytest.mark.parametrize("shortest, times", [(24, 3), (4, 3), (6, 4)])
def test_equals_search_of_every_period(spark, shortest, times):
    texts = made_up_texts()
    docs = spark.createDataFrame([(f"d{i}", t, 1) for i, t in enumerate(texts)], "doc_id string, text string, runs int")
    got = {r.doc_id: r for r in collapse_runs(docs.repartition(3), shortest=shortest, times=times).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = plain_runs(words, shortest, times) if len(words) < 5000 else [(901, 10002, 5)]
        assert [tuple(x) for x in got[f"d{i}"].runs] == expected, text
        assert got[f"d{i}"].text == collapsed(words, expected)


def test_extensions_equal_comparison_symbol_by_symbol():
    rng = np.random.default_rng(5)
    for letters in (1, 2, 4):
        codes = np.append(rng.integers(0, letters, 300), 99)
        codes[50:150] = codes[150:250]
        a, b = (x.ravel() for x in np.meshgrid(np.arange(0, 300, 7), np.arange(301)))
        a, b = a[a != b], b[a != b]
        got = Grammar(codes, 1).common(a, b)
        for x, y, n in zip(a, b, got):
            assert np.array_equal(codes[x : x + n], codes[y : y + n]) and codes[x + n] != codes[y + n]


def test_texts_do_not_run_into_each_other():
    words = split_words(pa.array(["a " * 20, "a " * 20, "a " * 30]))
    assert [list(x) for x in find_runs(words)] == [[2], [0], [30], [1]]


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
