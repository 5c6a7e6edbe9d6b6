"""Rows in the stored text layout: patent rows, tombstones, compat citations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frontier import KEY, NOT_FOUND_STATUS
from .pages import patent_fields

PATENT_TEXT_COLUMNS = (
    "publication_number", "original_number", "patent_title", "abstract", "description", "claims",
    "total_number_of_claims", "total_cited_by", "total_patent_citations", "status",
)


def original_numbers(keyed: DataFrame) -> DataFrame:
    """``patent_num`` of the first seed line (smallest ``line_no``) of each key."""
    return (
        keyed.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.min(F.struct("line_no", "patent_num")).alias("_f"))
        .select(KEY, F.col("_f.patent_num").alias("original_number"))
    )


def to_compat(fields: DataFrame) -> DataFrame:
    """Typed patent fields as the stored text row: counts in decimal text."""
    return fields.select(
        KEY,
        "original_number",
        "patent_title",
        "abstract",
        "description",
        "claims",
        F.col("total_number_of_claims").cast("string").alias("total_number_of_claims"),
        F.col("total_cited_by").cast("string").alias("total_cited_by"),
        F.col("total_patent_citations").cast("string").alias("total_patent_citations"),
        "status",
    )


def patent_rows(pages: DataFrame, new_keys: DataFrame, originals: DataFrame) -> DataFrame:
    """Stored ten-column text rows of newly found patents."""
    wanted = new_keys.where(F.col("kind") == F.lit("patent")).select(KEY)
    fields = patent_fields(pages.join(wanted, KEY, "left_semi"))
    return to_compat(fields.join(originals, KEY, "left"))


def tombstone_rows(new_keys: DataFrame, originals: DataFrame) -> DataFrame:
    """The row recording a key as not found: empty text, zero counts, '404'."""
    keys = new_keys.where(F.col("kind") == F.lit("tombstone")).select(KEY)
    empty, zero = F.lit(""), F.lit("0")
    return keys.join(originals, KEY, "left").select(
        KEY,
        "original_number",
        empty.alias("patent_title"),
        empty.alias("abstract"),
        empty.alias("description"),
        empty.alias("claims"),
        zero.alias("total_number_of_claims"),
        zero.alias("total_cited_by"),
        zero.alias("total_patent_citations"),
        F.lit(NOT_FOUND_STATUS).alias("status"),
    )
