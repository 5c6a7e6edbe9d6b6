"""Seed list cleaning: first line per raw number, missing values, numeric keys.

Seed lists are read as text. File order is kept in ``line_no``; "first"
always means smallest ``line_no``. Deduplication uses one aggregate per raw
value (combined map-side), so a value repeated on a third of all lines costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import py_strip
from .positions import slice_positions, with_position

# Text that a spreadsheet export writes for a missing value; such keys are
# dropped like NULL and ''.
NA_TOKENS = (
    "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#N/A", "#NA",
)

LONGEST_NUMBER = 1000
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def dedupe_keep_first(df: DataFrame, key: str, order: str = "line_no") -> DataFrame:
    """Keep the first row (smallest ``order``) of each distinct raw ``key``."""
    rest = [c for c in df.columns if c not in (key, order)]
    firsts = df.groupBy(key).agg(F.min(F.struct(order, *rest)).alias("_r"))
    return firsts.select(
        *[F.col(key) if c == key else F.col(f"_r.{c}").alias(c) for c in df.columns]
    )


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop NULL keys and the missing-value tokens."""
    return df.where(F.col(key).isNotNull() & ~F.col(key).isin(*NA_TOKENS))


def drop_empty_keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key) != F.lit(""))


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def parse_number(c: Column | str) -> Column:
    """Decimal text (sign, fraction, exponent; edge white space ignored)
    truncated toward zero to a whole number, as text of any length.

    NULL if it does not parse or has over ``LONGEST_NUMBER`` digits.
    """
    s = py_strip(_col(c))
    part = lambda i: F.regexp_extract(s, r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?", i)

    def number(x: Column) -> Column:
        power = F.when(x["power"] == "", F.lit(0)).otherwise(
            F.coalesce(x["power"].try_cast("int"), F.when(x["power"].startswith("-"), -(10**9)).otherwise(10**9))
        )
        significant = F.ltrim(F.concat(x["whole"], x["fraction"]), F.lit("0"))
        # Digits before the decimal point, once it has moved by the exponent.
        size = F.length(significant) - F.length(x["fraction"]) + power.cast("long")
        sign = F.when(x["sign"] == "-", "-").otherwise("")
        return _let(
            F.struct(significant.alias("digits"), size.alias("size")),
            lambda y: F.when((y["digits"] == "") | (y["size"] <= 0), F.lit("0")).when(
                y["size"] <= LONGEST_NUMBER, F.concat(sign, F.rpad(y["digits"], y["size"].cast("int"), "0"))
            ),
        )

    names = ("sign", "whole", "fraction", "power")
    parts = F.struct(*(part(i).alias(name) for i, name in enumerate(names, 1)))
    return F.when(s.rlike(_DECIMAL), _let(parts, number))


def number_rank(number: Column) -> Column:
    """Text that sorts as the whole numbers of ``parse_number`` do by value."""

    def rank(n: Column) -> Column:
        digits = F.ltrim(n, F.lit("-"))
        size = F.length(digits)
        above = F.concat(F.lit("1"), F.lpad(size.cast("string"), 4, "0"), digits)
        below = F.concat(
            F.lit("0"), F.lpad((9999 - size).cast("string"), 4, "0"), F.translate(digits, "0123456789", "9876543210")
        )
        return F.when(n.startswith("-"), below).otherwise(above)

    return _let(number, rank)


def coerce_numeric_keys(df: DataFrame, key: str, name: str = "number") -> DataFrame:
    """Parse ``key`` as a number, drop failures, keep the integer's text in ``name``."""
    return df.withColumn(name, parse_number(key)).where(F.col(name).isNotNull())


def publication_keys(df: DataFrame, country: str, number: str, name: str = "publication_number") -> DataFrame:
    """``<country><number>`` as the key and the number's text as ``original_number``."""
    if country not in ("US", "NL"):
        raise ValueError(f"unsupported country {country!r}")
    text = F.col(number).cast("string")
    return df.withColumn(name, F.concat(F.lit(country), text)).withColumn("original_number", text)


def page_urls(df: DataFrame, base: str, key: str = "publication_number", name: str = "url") -> DataFrame:
    """Page address ``<base>/patent/<key>/en?oq=<key>`` of each key as stored."""
    k = F.col(key)
    return df.withColumn(
        name, F.concat(F.lit(base.rstrip("/")), F.lit("/patent/"), k, F.lit("/en?oq="), k)
    )


def newest_first_order(year: str = "year", line: str = "line_no") -> list:
    """Year descending with missing or unparseable years last, then file order."""
    return [number_rank(parse_number(year)).desc_nulls_last(), F.col(line).asc()]


def clean_us(us: DataFrame) -> DataFrame:
    """Legacy US list: first line per raw number, missing and non-numeric
    dropped, newest year first, positioned from 0."""
    kept = drop_null_keys(dedupe_keep_first(us, "patent_num"), "patent_num")
    kept = drop_empty_keys(kept, "patent_num")
    numeric = coerce_numeric_keys(kept, "patent_num")
    keyed = publication_keys(numeric, "US", "number")
    ordered = keyed.select(
        "line_no", "publication_number", "original_number", number_rank(parse_number("year")).alias("_year")
    )
    positioned = with_position(
        ordered, [F.col("_year").desc_nulls_last(), F.col("line_no").asc()], "pos"
    )
    return positioned.select("pos", "line_no", "publication_number", "original_number")


def clean_us_basic(us: DataFrame) -> DataFrame:
    """Older US cleaning: first line per raw number, missing dropped, text kept."""
    kept = drop_empty_keys(drop_null_keys(dedupe_keep_first(us, "patent_num"), "patent_num"), "patent_num")
    keyed = kept.select(
        "line_no",
        F.concat(F.lit("US"), F.col("patent_num")).alias("publication_number"),
        F.col("patent_num").alias("original_number"),
    )
    positioned = with_position(keyed, ["line_no"], "pos")
    return positioned.select("pos", "line_no", "publication_number", "original_number")


def clean_nl(nl: DataFrame) -> DataFrame:
    """Dutch list: first line per raw number, missing and non-numeric dropped."""
    key = "appln_nr_original"
    kept = drop_empty_keys(drop_null_keys(dedupe_keep_first(nl, key), key), key)
    numeric = coerce_numeric_keys(kept, key)
    keyed = publication_keys(numeric, "NL", "number").select(
        "line_no", "publication_number", "original_number"
    )
    positioned = with_position(keyed, ["line_no"], "pos")
    return positioned.select("pos", "line_no", "publication_number", "original_number")


def slice_seeds(cleaned: DataFrame, lo: int = 130, hi: int = 140) -> DataFrame:
    """Positions ``[lo, hi)`` of a positioned seed list: one worker's share."""
    return slice_positions(cleaned, lo, hi)


def check_keyed(keyed: DataFrame) -> DataFrame:
    """Lines with a missing key, a key repeated from an earlier line, or a
    key that differs from ``'US' + patent_num``; one row per line and problem."""
    key = F.col("publication_number")
    firsts = (
        keyed.where(key.isNotNull())
        .groupBy("publication_number")
        .agg(F.min("line_no").alias("line_no"))
        .select("line_no", F.lit(True).alias("_first"))
    )
    # Joined on the unique line number, so a much-repeated key does not skew it.
    flagged = keyed.join(firsts, "line_no", "left")
    missing = key.isNull() | (py_strip(key) == F.lit(""))
    repeated = key.isNotNull() & F.col("_first").isNull()
    mismatch = ~missing & F.coalesce(key != F.concat(F.lit("US"), F.col("patent_num")), F.lit(True))
    problems = F.array_compact(
        F.array(
            F.when(missing, F.lit("missing")),
            F.when(repeated, F.lit("repeated")),
            F.when(mismatch, F.lit("mismatch")),
        )
    )
    return flagged.select("line_no", F.explode(problems).alias("problem"), "publication_number")
