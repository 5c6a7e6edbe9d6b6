"""Jobs over captured pages: outcomes, attempt resolution and extracted fields.

Each job takes the session and the folder holding the input tables and
returns a DataFrame. Jobs that read the fields of chosen pages parse the
captures once, write the located fields to the work folder, and derive both
the per-key resolution and the fields from that one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pages as P
from ..session import materialize
from ..sources.tables import read_captures


def located_captures(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Located fields of every capture with its outcome, parsed once and
    written to the work folder.

    ``keep`` names the located fields a job needs beyond the outcome; only
    those are read and written, so a job reading titles never collects
    descriptions.
    """
    captures = read_captures(spark, folder)
    located = P.with_outcome(P.locate_pages(captures) if keep is None else P.locate_pages(captures, keep))
    if keep is not None:
        base = ["capture_id", "publication_number", "attempt", "fetched_at", "row_id", "country", "outcome"]
        located = located.select(*base, *[c for c in keep if c not in base])
    return materialize(located, "located")


def found_pages(
    spark: SparkSession, folder: str, keep: list[str] | None = None, max_attempts: int = 3
) -> DataFrame:
    """Located fields of the chosen capture of every key resolved ``ok``."""
    located = located_captures(spark, folder, keep)
    resolved = P.resolve_attempts(located, max_attempts)
    return P.chosen_pages(located, resolved, "ok")


def classify_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome per distinct capture: fetch error, not found, not ready, parse error or ok."""
    return P.classify_captures(P.locate_pages(read_captures(spark, folder), ()))


def dedupe_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures with repeated deliveries removed: one row per capture id."""
    return P.dedupe_captures(read_captures(spark, folder))


def flag_not_found(spark: SparkSession, folder: str, marker: str = P.NOT_FOUND_MARKER) -> DataFrame:
    """Whether each delivered page's document title holds the not-found marker."""
    return P.flag_not_found(P.locate_pages(read_captures(spark, folder), ()), marker)


def flag_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each delivered page finished loading (an element with class token footer)."""
    return P.flag_ready(P.locate_pages(read_captures(spark, folder), ()))


def resolve_attempts(spark: SparkSession, folder: str, max_attempts: int = 3) -> DataFrame:
    """One outcome per fetched key from all its attempts, with the deciding capture."""
    located = P.with_outcome(P.locate_pages(read_captures(spark, folder), ()))
    return P.resolve_attempts(located, max_attempts).select(
        "publication_number", "outcome", "capture_id", "last_outcome"
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Captures and keys per outcome; repeated deliveries count once."""
    return summarize_outcomes(P.classify_captures(P.locate_pages(read_captures(spark, folder), ())))


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("outcome").agg(
        F.count_distinct("capture_id").alias("captures"),
        F.count_distinct("publication_number").alias("keys"),
    )


def quarantine_rejected_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Captures that failed to fetch, load or parse, with their outcome."""
    outcomes = P.classify_captures(P.locate_pages(read_captures(spark, folder), ()))
    return rejected(outcomes)


def rejected(outcomes: DataFrame) -> DataFrame:
    """Captures that failed to fetch, load or parse."""
    return outcomes.where(F.col("outcome").isin(*P.REJECTED)).select(
        "capture_id", "publication_number", "attempt", "outcome"
    )


def patent_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title of each found patent page (chosen capture of keys resolved ok)."""
    return found_pages(spark, folder, ["h1_title"]).select(
        "publication_number", "capture_id", P.patent_title().alias("patent_title")
    )


def citation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Citing and cited totals announced in each found page's section links."""
    return found_pages(spark, folder, ["cited_by_link", "citations_link"]).select(
        "publication_number",
        P.total_cited_by().alias("total_cited_by"),
        P.total_patent_citations().alias("total_patent_citations"),
    )


def abstracts(spark: SparkSession, folder: str) -> DataFrame:
    """Abstract of each found page as one line of text ('' without one)."""
    return found_pages(spark, folder, ["abstract_text"]).select("publication_number", P.abstract().alias("abstract"))


def legal_status(spark: SparkSession, folder: str) -> DataFrame:
    """Legal status of each found page, such as Active ('' without a status block)."""
    return found_pages(spark, folder, ["status_div", "status_text"]).select("publication_number", P.legal_status().alias("status"))


def _us_pages(spark, folder, keep):
    return found_pages(spark, folder, keep).where(P.country() == F.lit("US"))


def _nl_pages(spark, folder, keep):
    return found_pages(spark, folder, keep).where(P.country() == F.lit("NL"))


def us_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims text and claim count of found US pages."""
    return _us_pages(spark, folder, ["us_claims", "claims_heading"]).select(
        "publication_number",
        P.us_claims().alias("claims"),
        P.us_claim_count().alias("total_number_of_claims"),
    )


def us_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Full description text of found US pages as one line."""
    return _us_pages(spark, folder, ["us_description"]).select(
        "publication_number", P.us_description().alias("description")
    )


def nl_claims(spark: SparkSession, folder: str) -> DataFrame:
    """English claims text of found Dutch pages and their claim count."""
    return _nl_pages(spark, folder, ["nl_claim_pieces"]).select(
        "publication_number",
        P.nl_claims().alias("claims"),
        P.nl_claim_count().alias("total_number_of_claims"),
    )


def nl_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """English description text of found Dutch pages."""
    return _nl_pages(spark, folder, ["nl_description_pieces"]).select(
        "publication_number", P.nl_description().alias("description")
    )


def backward_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Patents each found page cites, in page order, with who made each citation."""
    return P.backward_citations(found_pages(spark, folder, ["backward_rows"]))


def forward_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Later patents that cite each found page, in page order."""
    return P.forward_citations(found_pages(spark, folder, ["forward_rows"]))


def literature_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Non-patent literature references of each found page."""
    return P.literature_citations(found_pages(spark, folder, ["npl_rows"]))


def citation_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Found pages lacking a citation section, one row per missing section."""
    return P.citation_placeholders(
        found_pages(spark, folder, ["backward_heading", "forward_heading", "npl_heading"])
    )


# Expected result stated in SQL (DuckDB): copies of a capture are identical rows.
DEDUPE_CAPTURES_SQL = (
    "SELECT DISTINCT capture_id, publication_number, attempt, fetched_at, html, error FROM captures"
)
