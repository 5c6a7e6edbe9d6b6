"""Repeated byte strings against a dictionary of all windows of all texts."""

import random
from collections import Counter

import pytest

from patent_tables.llm.byte_passages import Suffix, merge_runs, pack_run, remove_repeated_bytes, unpack_run


def plain_cut(texts, window):
    """``n_bytes, n_removed, n_spans, kept`` of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts():
    """Invented texts: passages in different surroundings, copies with edits, periodic texts."""
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passage, exact, short = prose(700), prose(180), prose(178)
    texts = [prose(300) + passage[i * 7 : 600 - i * 3] + prose(200) for i in range(12)]
    texts += [prose(40) + exact + prose(40), exact, prose(9) + short + prose(100), prose(100) + short]
    copy = prose(2500)
    texts += [copy, copy, copy[:900] + "X" + copy[901:], copy[300:1400] + copy[100:900]]
    texts += ["ab" * 900, "ab" * 90, "a" * 1500, "y" + "a" * 205, prose(6000), None, "", "x", None]
    return texts


@pytest.mark.parametrize("frequent", [10_000, 2])
@pytest.mark.parametrize("window", [200, 400])
def test_equals_dictionary_of_windows(spark, window, frequent):
    texts = made_up_texts()
    rows = [(f"d{i}", t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, one string, run int").repartition(5)
    got = remove_repeated_bytes(docs, window=window, frequent=frequent)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {
        f"d{i}": row for i, row in enumerate(plain_cut(texts, window))
    }


def test_repeated_rows_and_ids(spark):
    rng = random.Random(2)
    one, other = ("".join(rng.choice("abcdef") for _ in range(500)) for _ in range(2))
    rows = [(1, one), (1, one), (1, other), (None, other[:450]), (None, None)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(id, *row) for (id, _), row in zip(rows, plain_cut([t for _, t in rows], 400))]
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, expected))


def test_merge_gives_order_and_shared_bytes():
    rng = random.Random(4)
    word = lambda: bytes(rng.choice(b"ab") for _ in range(rng.randrange(12)))
    runs = [sorted(Suffix(word(), word(), 0, 1, 1, (i, -i), j) for j in range(rng.randrange(1, 40))) for i in range(7)]
    merged = list(merge_runs([unpack_run(pack_run(run)) for run in runs]))
    assert [s.right for _, s in merged] == sorted(s.right for run in runs for s in run)
    assert sorted(s for _, s in merged) == sorted(s for run in runs for s in run)
    for (_, a), (n, b) in zip(merged, merged[1:]):
        assert a.right[:n] == b.right[:n] and (a.right[n : n + 1] != b.right[n : n + 1] or a.right == b.right)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
