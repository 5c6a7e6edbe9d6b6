"""Numbers of seed lists against exact decimal arithmetic."""

from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from patent_tables.operators.seeds import number_rank, parse_number

TEXTS = """3050001 03050001 3050001.0 +7 -7 -0.5 0.9999999999999999999 1e40 1e6 1.5E3 12345e-3 .5 5. 0e99 00 -12e-1
12345678901234567890123456789012345678 -1e39 999e997 0.001e5 1e-9999999999""".split()
FAILURES = ["", " ", ".", "e5", "D3050001", "3,050", "1 2", "0x1", "12d", "inf", "NaN", "--1", "1e", "1e1001", "1e9999999999", None]


def test_numbers_are_cut_exactly(spark):
    texts = [*TEXTS, " 12 ", " 7\n", *FAILURES]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_number("t").alias("n")).collect()
    with localcontext() as context:
        context.prec = 2000
        exact = {t: str(int(Decimal(t.strip()))) for t in texts if t not in FAILURES}
    assert {r.t: r.n for r in rows} == {t: exact.get(t) for t in texts}


def test_rank_sorts_by_value(spark):
    numbers = [0, 1, 9, 10, 99, 100, -1, -9, -10, -100, 10**40, -(10**40), 2010, 1999]
    rows = spark.createDataFrame([(str(n),) for n in numbers], "n string").orderBy(number_rank(F.col("n"))).collect()
    assert [int(r.n) for r in rows] == sorted(numbers)
