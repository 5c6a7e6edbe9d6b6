"""Views over the stored tables: current rows, typed rows, integrity checks.

The stored tables keep every value as text, exactly as earlier runs wrote
them: repeated rows, tombstones (status '404') and placeholder citation rows
(all four text columns '0') included. These views read them without
changing them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import PLACEHOLDER, citation_origin, digits_int, is_placeholder_row
from .frontier import KEY, NOT_FOUND_STATUS, done_key_set

PATENT_COLUMNS = (
    "id", "publication_number", "original_number", "patent_title", "abstract", "description",
    "claims", "total_number_of_claims", "total_cited_by", "total_patent_citations", "status",
)
CITATION_COLUMNS = (
    "id", "publication_number", "patent_citation", "publication_date", "assignee", "title", "cited_by",
)
LITERATURE_COLUMNS = CITATION_COLUMNS[:-1]
STORE_LAYOUT = {
    "patent_datas": PATENT_COLUMNS,
    "patent_citations": CITATION_COLUMNS,
    "non_patent_citations": LITERATURE_COLUMNS,
    "data_cited_by": CITATION_COLUMNS,
}


def union_tagged(tables: dict[str, DataFrame], cols: list[str]) -> DataFrame:
    """Union of several tables' columns with a ``table_name`` column first."""
    parts = [df.select(F.lit(name).alias("table_name"), *cols) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def current_patents(patents: DataFrame) -> DataFrame:
    """One current row per key: the smallest-id non-tombstone row, else the
    smallest-id tombstone; ``copies`` counts all rows of the key."""
    is_404 = F.col("status") == F.lit(NOT_FOUND_STATUS)
    row = F.struct("id", "status", "source_db")
    agg = patents.groupBy(KEY).agg(
        F.min(F.when(~is_404, row)).alias("good"),
        F.min(F.when(is_404, row)).alias("tomb"),
        F.count(F.lit(1)).alias("copies"),
    )
    chosen = F.coalesce(F.col("good"), F.col("tomb"))
    return agg.select(
        KEY,
        chosen["id"].alias("id"),
        chosen["status"].alias("status"),
        chosen["source_db"].alias("source_db"),
        (chosen["status"] == F.lit(NOT_FOUND_STATUS)).alias("is_tombstone"),
        "copies",
    )


def typed_patents(patents: DataFrame) -> DataFrame:
    """Counts as integers (only when all ASCII digits) and a tombstone flag."""
    return patents.select(
        "id",
        KEY,
        digits_int("total_number_of_claims").alias("claims_count"),
        digits_int("total_cited_by").alias("cited_by_count"),
        digits_int("total_patent_citations").alias("citations_count"),
        F.coalesce(F.col("status") == F.lit(NOT_FOUND_STATUS), F.lit(False)).alias("is_tombstone"),
    )


def iso_date(c) -> F.Column:
    """The date of a ``YYYY-MM-DD`` text that names a real calendar day."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(
        col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(col, "yyyy-MM-dd")
    )


def typed_citations(backward: DataFrame, forward: DataFrame) -> DataFrame:
    rows = union_tagged(
        {"patent_citations": backward, "data_cited_by": forward},
        ["id", "patent_citation", "publication_date", "assignee", "title"],
    )
    return rows.select(
        "table_name",
        "id",
        iso_date("publication_date").alias("publication_date_value"),
        is_placeholder_row("patent_citation", "publication_date", "assignee", "title").alias(
            "is_placeholder"
        ),
    )


def citation_origin_check(backward: DataFrame, forward: DataFrame) -> DataFrame:
    """Stored rows whose ``cited_by`` disagrees with the marker in the number."""
    rows = union_tagged(
        {"patent_citations": backward, "data_cited_by": forward},
        ["id", "patent_citation", "cited_by"],
    )
    expected = citation_origin(F.coalesce(F.col("patent_citation"), F.lit("")))
    return (
        rows.withColumn("expected", expected)
        .where(~F.col("cited_by").eqNullSafe(F.col("expected")))
        .select("table_name", "id", "patent_citation", "cited_by", "expected")
    )


def dedupe_stored_citations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows equal in every column but ``id`` collapse to their smallest id."""
    parts = []
    for name, df in tables.items():
        group = [c for c in df.columns if c != "id"]
        parts.append(
            df.groupBy(*group)
            .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
            .select(F.lit(name).alias("table_name"), "id", KEY, "copies")
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_citations(patents: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Citation rows whose key has no non-tombstone patent row."""
    rows = union_tagged(tables, ["id", KEY])
    return rows.join(done_key_set(patents), KEY, "left_anti").select("table_name", "id", KEY)


def patents_missing_citations(patents: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Found keys with no row at all (placeholders count) in a citation table."""
    names = F.array(*[F.lit(n) for n in tables])
    expected = done_key_set(patents).select(KEY, F.explode(names).alias("table_name"))
    present = union_tagged(tables, [KEY]).distinct()
    return expected.join(present, [KEY, "table_name"], "left_anti")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def range_bounds(source_db: str = "source_db") -> tuple[F.Column, F.Column]:
    """``lo`` and ``hi`` of a legacy range database name, NULL for others."""
    pattern = r"^patent_data_US_([0-9]+)_([0-9]+)\.db\z"
    col = F.col(source_db)
    ok = col.rlike(pattern)
    lo = F.when(ok, F.regexp_extract(col, pattern, 1).try_cast("bigint"))
    hi = F.when(ok, F.regexp_extract(col, pattern, 2).try_cast("bigint"))
    return lo, hi


def match_exports(tables: dict[str, DataFrame], exports: DataFrame) -> DataFrame:
    """Each stored database times each table, with its latest export's status."""
    names = F.array(*[F.lit(n) for n in tables])
    dbs = reduce(DataFrame.unionByName, [df.select("source_db") for df in tables.values()]).distinct()
    pairs = dbs.select("source_db", F.explode(names).alias("table_name"))
    latest = exports.groupBy("source_db", "table_name").agg(
        F.max(F.struct("finished_at", "export_id", "status")).alias("last")
    )
    joined = pairs.join(latest, ["source_db", "table_name"], "left")
    return joined.select(
        "source_db",
        "table_name",
        F.when(F.col("last").isNull(), F.lit("missing"))
        .when(F.col("last.status").isNull(), F.lit("interrupted"))
        .otherwise(F.col("last.status"))
        .alias("last_status"),
        F.col("last.export_id").alias("last_export_id"),
    )


def non_placeholder(df: DataFrame) -> DataFrame:
    """Citation rows other than the placeholder of an absent section."""
    return df.where(F.col("patent_citation").isNull() | (F.col("patent_citation") != F.lit(PLACEHOLDER)))
