"""Captured pages to patent fields and citation rows.

``locate_pages`` is the single Python step (Arrow batches, one row per
capture, no shuffle). Everything after it is column expressions, one
aggregate per key for attempt resolution, and an equi-join on the chosen
delivery (capture id and row id) to pick the chosen page of each key. No
key's captures are ever gathered into one task, so a key fetched very many
times costs no more than others.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    PLACEHOLDER,
    citation_number,
    citation_origin,
    fold_text,
    literature_title,
    paren_count,
    py_strip,
    sanitize,
)
from . import page_locator

# Workers may not have this package on their path: ship the locator by value.
cloudpickle.register_pickle_by_value(page_locator)

NOT_FOUND_MARKER = "Error 404"
OUTCOMES = ("fetch_error", "not_found", "not_ready", "parse_error", "ok")
REJECTED = ("fetch_error", "not_ready", "parse_error")

_PASSTHROUGH_DDL = (
    "capture_id BIGINT, publication_number STRING, attempt INT, fetched_at TIMESTAMP, "
    "error STRING, html_missing BOOLEAN, row_id BIGINT"
)
_PASSTHROUGH = [
    "capture_id", "publication_number", "attempt", "fetched_at", "error", "html_missing", "row_id",
]


def dedupe_captures(captures: DataFrame) -> DataFrame:
    """One row per capture id; copies of a capture are identical, any one serves."""
    return captures.dropDuplicates(["capture_id"])


def _spread(pages: DataFrame) -> DataFrame:
    """Deal a small input out to all cores; leave one that has splits enough where it is.

    The parse takes far longer than the scan, and a small table may be stored
    in a single row group, which is one task.
    """
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = pages._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return pages.repartition(cores, "row_id") if int(str(size)) < cores * int(split) else pages


def locate_pages(captures: DataFrame, texts: Iterable[str] = page_locator.OPTIONAL_TEXTS) -> DataFrame:
    """Raw located fields of every capture row (copies included), html dropped.

    ``row_id`` tells apart repeated deliveries of one capture, so that a
    chosen page can be joined back exactly once without deduplicating the
    text-heavy rows; it is stable once the located rows are written.

    ``texts`` names those of ``page_locator.OPTIONAL_TEXTS`` to read; the others
    are NULL.
    """
    src = captures.select(
        "capture_id",
        "publication_number",
        F.col("attempt").cast("int").alias("attempt"),
        "fetched_at",
        "error",
        F.col("html").isNull().alias("html_missing"),
        F.monotonically_increasing_id().alias("row_id"),
        "html",
    )
    body = functools.partial(page_locator.locate_batches, passthrough=_PASSTHROUGH, texts=frozenset(texts))
    return _spread(src).mapInArrow(body, f"{_PASSTHROUGH_DDL}, {page_locator.RAW_DDL}")


def country(key: Column | str = "publication_number") -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.substring(k, 1, 2)


def _is_data_row(row: Column) -> Column:
    text = py_strip(row["text"])
    return ~(text.startswith("Publication") | text.startswith("Family"))


def _short_row(rows: Column) -> Column:
    return F.coalesce(
        F.exists(rows, lambda r: _is_data_row(r) & (F.size(r["cells"]) < 5)), F.lit(False)
    )


def _bad_count(link: str) -> Column:
    return F.col(link).isNotNull() & paren_count(link).isNull()


def parse_failure() -> Column:
    """True when a loaded page cannot give a patent row.

    A required element is missing (title heading, US claims section, claims
    or description text, NL claims section, the status span after a status
    block, the table after a citation heading), an announced total is not an
    integer, or a citation data row has fewer than five cells.
    """
    c = country()
    return (
        F.col("parse_failed")
        | F.col("h1_title").isNull()
        | _bad_count("cited_by_link")
        | _bad_count("citations_link")
        | (F.col("status_div") & F.col("status_text").isNull())
        | (
            (c == F.lit("US"))
            & (
                ~F.col("claims_section")
                | ~F.coalesce(F.col("us_claims_found"), F.lit(False))
                | ~F.coalesce(F.col("us_description_found"), F.lit(False))
            )
        )
        | ((c == F.lit("NL")) & ~F.col("claims_section"))
        | (F.col("backward_heading") & F.col("backward_rows").isNull())
        | (F.col("forward_heading") & F.col("forward_rows").isNull())
        | (F.col("npl_heading") & F.col("npl_rows").isNull())
        | _short_row(F.col("backward_rows"))
        | _short_row(F.col("forward_rows"))
    )


def with_outcome(located: DataFrame, marker: str = NOT_FOUND_MARKER) -> DataFrame:
    """Add ``country`` and ``outcome``: the first of fetch error, not found,
    not ready (no footer), parse error, else ok."""
    outcome = (
        F.when(F.col("error").isNotNull() | F.col("html_missing"), F.lit("fetch_error"))
        .when(F.coalesce(F.col("doc_title").contains(marker), F.lit(False)), F.lit("not_found"))
        .when(~F.coalesce(F.col("has_footer"), F.lit(False)), F.lit("not_ready"))
        .when(F.coalesce(parse_failure(), F.lit(True)), F.lit("parse_error"))
        .otherwise(F.lit("ok"))
    )
    return located.withColumn("country", country()).withColumn("outcome", outcome)


def classify_captures(located: DataFrame, marker: str = NOT_FOUND_MARKER) -> DataFrame:
    """One outcome per distinct capture."""
    return (
        with_outcome(located, marker)
        .select("capture_id", "publication_number", "attempt", "fetched_at", "country", "outcome")
        .dropDuplicates(["capture_id"])
    )


def flag_not_found(located: DataFrame, marker: str = NOT_FOUND_MARKER) -> DataFrame:
    """Pages whose document title holds the not-found marker (case-sensitive)."""
    return (
        located.where(~F.col("html_missing"))
        .select(
            "capture_id",
            F.coalesce(F.col("doc_title").contains(marker), F.lit(False)).alias("not_found"),
        )
        .dropDuplicates(["capture_id"])
    )


def flag_ready(located: DataFrame) -> DataFrame:
    """Pages that finished loading: some element has the class token ``footer``."""
    return (
        located.where(~F.col("html_missing"))
        .select("capture_id", F.coalesce(F.col("has_footer"), F.lit(False)).alias("ready"))
        .dropDuplicates(["capture_id"])
    )


def resolve_attempts(outcomes: DataFrame, max_attempts: int = 3) -> DataFrame:
    """One outcome per key from all its captures.

    The earliest good capture wins (ties: smallest capture id). Otherwise the
    latest capture decides (ties: largest capture id); it is final as
    ``not_found`` only on attempt ``max_attempts``, else the key stays
    ``pending``. Min and max ignore repeated deliveries, so the input need not
    be deduplicated, and the aggregate combines map-side, so a key with very
    many captures does not skew the job.

    Besides the outcome, the chosen capture's locating columns (``row_id``
    and, when the input has it, the ``batch_id`` it was stored under) are
    returned so its page can be joined back exactly.
    """
    where = _locating_columns(outcomes)
    is_ok = F.col("outcome") == F.lit("ok")
    agg = outcomes.groupBy("publication_number").agg(
        F.min(F.when(is_ok, F.struct("fetched_at", "capture_id", *where))).alias("first_ok"),
        F.max(F.struct("fetched_at", "capture_id", *where, "attempt", "outcome")).alias("latest"),
    )
    good = F.col("first_ok").isNotNull()
    final_404 = (F.col("latest.outcome") == F.lit("not_found")) & (
        F.col("latest.attempt") == F.lit(max_attempts)
    )
    return agg.select(
        "publication_number",
        F.when(good, F.lit("ok"))
        .when(final_404, F.lit("not_found"))
        .otherwise(F.lit("pending"))
        .alias("outcome"),
        F.coalesce(F.col("first_ok.capture_id"), F.col("latest.capture_id")).alias("capture_id"),
        F.when(good, F.lit("ok")).otherwise(F.col("latest.outcome")).alias("last_outcome"),
        *[F.coalesce(F.col(f"first_ok.{c}"), F.col(f"latest.{c}")).alias(c) for c in where],
    )


def _locating_columns(df: DataFrame) -> list[str]:
    return [c for c in ("row_id", "batch_id") if c in df.columns]


def chosen_pages(located: DataFrame, resolved: DataFrame, outcome: str = "ok") -> DataFrame:
    """Located fields of the chosen capture of each key resolved to ``outcome``.

    The join is on the chosen delivery (capture and row id), so each key
    gets exactly one page and no deduplication of page rows is needed. When
    the located rows are stored by batch, the batch number is part of the
    join, which lets the scan skip batches holding no chosen page.
    """
    keys = ["capture_id"] + [c for c in _locating_columns(resolved) if c in located.columns]
    chosen = resolved.where(F.col("outcome") == F.lit(outcome)).select(*keys)
    return located.join(chosen, keys, "left_semi")


# Field extraction ------------------------------------------------------------


def patent_title() -> Column:
    return py_strip("h1_title")


def total_cited_by() -> Column:
    return F.coalesce(paren_count("cited_by_link"), F.lit(0))


def total_patent_citations() -> Column:
    return F.coalesce(paren_count("citations_link"), F.lit(0))


def abstract() -> Column:
    """Strip first, then sanitise; '' without an abstract block."""
    return F.coalesce(sanitize(py_strip("abstract_text")), F.lit(""))


def legal_status() -> Column:
    return F.when(F.col("status_div"), py_strip("status_text")).otherwise(F.lit(""))


def us_claims() -> Column:
    return py_strip(sanitize("us_claims"))


def us_description() -> Column:
    return py_strip(sanitize("us_description"))


def us_claim_count() -> Column:
    n = F.regexp_extract(F.col("claims_heading"), r"Claims \((\d+)\)", 1).try_cast("int")
    return F.coalesce(n, F.lit(0))


def nl_claims() -> Column:
    return F.coalesce(fold_text("nl_claim_pieces"), F.lit(""))


def nl_claim_count() -> Column:
    return F.coalesce(F.size("nl_claim_pieces"), F.lit(0))


def nl_description() -> Column:
    return F.coalesce(fold_text("nl_description_pieces"), F.lit(""))


def patent_fields(pages: DataFrame) -> DataFrame:
    """The patent row of each page as typed values (counts are integers).

    US keys take US claims and description, NL keys the English pieces; any
    other country gets empty text and a zero claim count.
    """
    c = country()
    is_us = c == F.lit("US")
    is_nl = c == F.lit("NL")
    return pages.select(
        "publication_number",
        "capture_id",
        patent_title().alias("patent_title"),
        abstract().alias("abstract"),
        F.when(is_us, us_description())
        .when(is_nl, nl_description())
        .otherwise(F.lit(""))
        .alias("description"),
        F.when(is_us, us_claims()).when(is_nl, nl_claims()).otherwise(F.lit("")).alias("claims"),
        F.when(is_us, us_claim_count())
        .when(is_nl, nl_claim_count())
        .otherwise(F.lit(0))
        .alias("total_number_of_claims"),
        total_cited_by().alias("total_cited_by"),
        total_patent_citations().alias("total_patent_citations"),
        legal_status().alias("status"),
    )


# Citation rows ---------------------------------------------------------------


def _citation_rows(pages: DataFrame, rows_col: str) -> DataFrame:
    rows = F.filter(F.col(rows_col), _is_data_row)
    exploded = pages.select("publication_number", F.posexplode(rows).alias("ordinal", "row"))
    cells = F.col("row.cells")
    raw_number = F.translate(F.get(cells, 0), " \n", "")
    return exploded.select(
        "publication_number",
        F.col("ordinal").cast("int").alias("ordinal"),
        citation_number(F.get(cells, 0)).alias("patent_citation"),
        py_strip(F.get(cells, 2)).alias("publication_date"),
        py_strip(F.get(cells, 3)).alias("assignee"),
        py_strip(F.get(cells, 4)).alias("title"),
        citation_origin(raw_number).alias("cited_by"),
    )


def backward_citations(pages: DataFrame) -> DataFrame:
    """Patents each page cites, in page order, with the citation's origin."""
    return _citation_rows(pages, "backward_rows")


def forward_citations(pages: DataFrame) -> DataFrame:
    """Later patents that cite each page, in page order."""
    return _citation_rows(pages, "forward_rows")


def literature_citations(pages: DataFrame) -> DataFrame:
    """Non-patent references: the table's first row is dropped by position."""
    rows = F.filter(F.col("npl_rows"), lambda r, i: i > 0)
    return pages.select(
        "publication_number", F.posexplode(rows).alias("ordinal", "text")
    ).select(
        "publication_number",
        F.col("ordinal").cast("int").alias("ordinal"),
        literature_title("text").alias("title"),
    )


def citation_placeholders(pages: DataFrame) -> DataFrame:
    """One row per page and citation section whose heading is absent."""
    missing = F.array_compact(
        F.array(
            F.when(~F.col("backward_heading"), F.lit("patent_citations")),
            F.when(~F.col("forward_heading"), F.lit("data_cited_by")),
            F.when(~F.col("npl_heading"), F.lit("non_patent_citations")),
        )
    )
    return pages.select("publication_number", F.explode(missing).alias("table_name"))


def compat_citation_rows(pages: DataFrame) -> DataFrame:
    """Text rows for the three stored citation tables, placeholders included.

    A section whose heading is absent gives one row of '0's (``cited_by`` ''
    or NULL for literature); a section present with no data rows gives none.
    """
    backward = backward_citations(pages).withColumn("table_name", F.lit("patent_citations"))
    forward = forward_citations(pages).withColumn("table_name", F.lit("data_cited_by"))
    literature = literature_citations(pages).select(
        F.lit("non_patent_citations").alias("table_name"),
        "publication_number",
        "ordinal",
        F.lit(PLACEHOLDER).alias("patent_citation"),
        F.lit(PLACEHOLDER).alias("publication_date"),
        F.lit(PLACEHOLDER).alias("assignee"),
        "title",
        F.lit(None).cast("string").alias("cited_by"),
    )
    holders = citation_placeholders(pages).select(
        "table_name",
        "publication_number",
        F.lit(0).alias("ordinal"),
        F.lit(PLACEHOLDER).alias("patent_citation"),
        F.lit(PLACEHOLDER).alias("publication_date"),
        F.lit(PLACEHOLDER).alias("assignee"),
        F.lit(PLACEHOLDER).alias("title"),
        F.when(F.col("table_name") != F.lit("non_patent_citations"), F.lit("")).alias("cited_by"),
    )
    cols = [
        "table_name",
        "publication_number",
        "ordinal",
        "patent_citation",
        "publication_date",
        "assignee",
        "title",
        "cited_by",
    ]
    return (
        backward.select(*cols)
        .unionByName(forward.select(*cols))
        .unionByName(literature.select(*cols))
        .unionByName(holders.select(*cols))
    )
