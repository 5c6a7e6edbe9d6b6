"""Collocations against a count of every phrase with plain dictionaries."""

import re
from collections import Counter, defaultdict

import pytest

from patent_tables.llm import collocations

SCHEMA = "doc_id long, text string, lang string"


def plain_collocations(rows, least, limit, inside=80):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at : at + size])] += 1
    out = []
    for lang, found in counts.items():
        often = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        scored = []
        for phrase, a in often.items():
            size = len(phrase)
            if any(
                len(q) > size and 100 * n >= inside * a and any(q[i : i + size] == phrase for i in range(len(q) - size + 1))
                for q, n in often.items()
            ):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, size)]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in collocations.find_collocations(docs, **options).collect())


ODD_ROWS = [
    (1, "The cat sat on the mat. The cat sat, on the Mat\tthe cat", "en"),
    (1, "The cat sat on the mat. The cat sat, on the Mat\tthe cat", "en"),
    (2, None, "en"),
    (3, "", None),
    (4, "la la la la la la la\nla la la la É é É é", None),
    (5, " .,;  the cat;the cat the  cat ", "fr"),
    (6, "the cat the cat " * 400, "en"),
    (None, "a b c d e f a b c d e f", "en"),
]


@pytest.mark.parametrize("least, limit", [(1, 2000), (2, 5), (3, 2000)])
def test_equals_plain_count(spark, least, limit):
    assert found(spark, ODD_ROWS, least=least, limit=limit) == plain_collocations(ODD_ROWS, least, limit)


def test_documents_equal_plain_count(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    rows = [tuple(r) for r in docs.collect()]
    out = collocations.find_collocations(docs)
    assert sorted(tuple(r) for r in out.collect()) == plain_collocations(rows, 30, 2000)


def test_small_filter_changes_nothing(spark):
    docs = spark.createDataFrame([(r[1] or "", r[2] or "und") for r in ODD_ROWS], "text string, lang string")
    wide, narrow = (collocations.count_phrases(docs, 2, bits)[1] for bits in (1 << 20, 32))
    rows = lambda phrases: sorted((tuple(r.words), r.n) for r in phrases.collect())
    assert rows(wide) == rows(narrow) != []


def test_empty_table(spark):
    assert found(spark, []) == []
