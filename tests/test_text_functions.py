"""Column functions on hand-written texts and the values they must give."""

from __future__ import annotations

import pytest

from patent_tables.functions import text as T
from patent_tables.operators.seeds import parse_number

# text: stripped, on one line, citation number, origin, literature title, cited number, count
CASES = {
    "US6739846B2*": ("US6739846B2*", "US6739846B2*", "US6739846B2*", "examiner", "US6739846B2", "US6739846B2", None),
    " US 12 † \n": ("US 12 †", " US 12 †  ", "US12†", "third_party", "US 12 †", "US12", None),
    "EP1‡": ("EP1‡", "EP1‡", "EP1‡", "family_to_family", "EP1‡", "EP1", None),
    "a†b*": ("a†b*", "a†b*", "a†b*", "examiner", "a†b", "ab", None),
    "x;y\tz": ("x;y\tz", "x y z", "x;y\tz", "", "x;y\tz", "x;yz", None),
    "\xa0Cited by (12)": ("Cited by (12)", "\xa0Cited by (12)", "Citedby(12)", "", "Cited by (12)", "Citedby(12)", 12),
    "Claims ( 7 ) (8)": ("Claims ( 7 ) (8)", "Claims ( 7 ) (8)", "Claims(7)(8)", "", "Claims ( 7 ) (8)", "Claims(7)(8)", 7),
    "By (1,234)": ("By (1,234)", "By (1,234)", "By(1,234)", "", "By (1,234)", "By(1,234)", None),
    "": ("", "", "", "", "", "", None),
}


def test_text_rules(spark):
    df = spark.createDataFrame([(s,) for s in CASES], "s STRING")
    rules = (T.py_strip, T.sanitize, T.citation_number, T.citation_origin, T.literature_title, T.cited_number, T.paren_count)
    got = df.select("s", *(rule("s").alias(f"r{i}") for i, rule in enumerate(rules))).collect()
    assert {r["s"]: tuple(r)[1:] for r in got} == CASES


@pytest.mark.parametrize(
    "pieces, folded",
    [
        (["1. A lid;", "2. A hinge."], "1. A lid2. A hinge."),
        ([" a;b ", None, "\tc\nd "], "a b c d"),
        (["  ", ""], ""),
    ],
)
def test_fold(spark, pieces, folded):
    df = spark.createDataFrame([(pieces,)], "p ARRAY<STRING>")
    assert df.select(T.fold_text("p")).first()[0] == folded


def test_numbers(spark):
    numbers = {
        "3050001.0": 3050001, " 03050001\n": 3050001, "1e6": 1000000, "-2.9": -2, ".5": 0, "D3050001": None,
        "3,050": None, "": None, "1e": None, "9223372036854775808": 2**63, "123456789012345678901234": 123456789012345678901234,
    }
    got = spark.createDataFrame([(s,) for s in numbers], "s STRING").select("s", parse_number("s").alias("n")).collect()
    assert {r["s"]: r["n"] for r in got} == {s: n if n is None else str(n) for s, n in numbers.items()}


def test_whole_numbers_end_with_a_digit(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("1 2",)], "s STRING")
    assert [r[0] for r in df.select(T.digits_int("s")).collect()] == [12, None, None]
