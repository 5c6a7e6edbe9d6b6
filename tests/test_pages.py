"""Extraction rules on hand-written pages and one mutation per rule."""

from __future__ import annotations

import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patent_tables.operators import page_locator
from patent_tables.operators import pages as P
from patent_tables.operators import records as C

from .pages_fixture import NL, US

T0 = datetime.datetime(2025, 5, 1, tzinfo=datetime.timezone.utc)
SCHEMA = "capture_id BIGINT, publication_number STRING, attempt INT, fetched_at TIMESTAMP, html STRING, error STRING"


def captures(spark, rows):
    full = [
        (i + 1, key, attempt, T0 + datetime.timedelta(hours=i), html, err)
        for i, (key, attempt, html, err) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SCHEMA)


def outcome_of(spark, html, key="US1000404", err=None):
    located = P.locate_pages(captures(spark, [(key, 1, html, err)]))
    return P.classify_captures(located).first()["outcome"]


def found(spark, html, key="US1000404"):
    located = P.with_outcome(P.locate_pages(captures(spark, [(key, 1, html, None)])))
    return P.chosen_pages(located, P.resolve_attempts(located), "ok")


def test_us_page_fields(spark):
    row = P.patent_fields(found(spark, US)).first()
    assert row["patent_title"] == "Hinged lid; improved"
    assert row["abstract"] == "A lid light & strong "
    assert row["description"] == "First Second"
    assert row["claims"] == "1. A lid 2. A hinge."
    assert row["total_number_of_claims"] == 2
    assert row["total_cited_by"] == 12
    assert row["total_patent_citations"] == 3
    assert row["status"] == "Active"


def test_nl_page_fields(spark):
    row = P.patent_fields(found(spark, NL, "NL2000001")).first()
    assert row["patent_title"] == "Lid"
    assert row["abstract"] == ""
    assert row["description"] == "First. Second."
    assert row["claims"] == "1. A lid2. A hinge."
    assert row["total_number_of_claims"] == 3
    assert (row["total_cited_by"], row["total_patent_citations"], row["status"]) == (0, 0, "")


def test_us_citation_rows(spark):
    pages = found(spark, US)
    back = [tuple(r) for r in P.backward_citations(pages).orderBy("ordinal").collect()]
    assert back == [
        ("US1000404", 0, "US11A*", "1990-02-03", "Acme", "Lid", "examiner"),
        ("US1000404", 1, "EP22B1†", "1995-06-07", "", "Pin", "third_party"),
        ("US1000404", 2, "JP33A‡", "2000-01-02", "Kobo", "Cap", "family_to_family"),
    ]
    fwd = [tuple(r) for r in P.forward_citations(pages).collect()]
    assert fwd == [("US1000404", 0, "US44B2", "2015-08-09", "Boxco", "Box", "")]
    lit = [tuple(r) for r in P.literature_citations(pages).collect()]
    assert lit == [("US1000404", 0, 'Doe, "Lids", 1988')]
    assert P.citation_placeholders(pages).count() == 0


def test_nl_placeholders(spark):
    rows = P.compat_citation_rows(found(spark, NL, "NL2000001")).collect()
    got = sorted((r["table_name"], r["patent_citation"], r["title"], r["cited_by"]) for r in rows)
    assert got == [
        ("data_cited_by", "0", "0", ""),
        ("non_patent_citations", "0", "0", None),
        ("patent_citations", "0", "0", ""),
    ]


MUTATIONS = [
    ("no footer", lambda h: h.replace('<div class="footer"></div>', ""), "not_ready"),
    ("no title heading", lambda h: h.replace('<h1 id="title">', "<h2>").replace("</h1>", "</h2>"), "parse_error"),
    ("count with comma", lambda h: h.replace("Cited by (12)", "Cited by (1,234)"), "parse_error"),
    ("count without parenthesis", lambda h: h.replace("Cited by (12)", "Cited by"), "parse_error"),
    ("status without span", lambda h: h.replace('<span class="title-text style-scope application-timeline"> Active </span>', ""), "parse_error"),
    ("no claims section", lambda h: h.replace('<section id="claims">', "<section>"), "parse_error"),
    ("no description", lambda h: h.replace('name="description"', 'name="other"'), "parse_error"),
    ("four cells", lambda h: h.replace('<span class="td">x</span><span class="td">1990-02-03</span>', '<span class="td">1990-02-03</span>'), "parse_error"),
    ("not found title", lambda h: h.replace("<title>US1000404 - Hinged lid</title>", "<title>Error 404 (Not Found)</title>"), "not_found"),
    ("empty page", lambda h: "", "not_ready"),
]


@pytest.mark.parametrize("name,mutate,expected", MUTATIONS, ids=[m[0] for m in MUTATIONS])
def test_mutation_outcome(spark, name, mutate, expected):
    assert outcome_of(spark, mutate(US)) == expected


def test_fetch_error_and_missing_page(spark):
    assert outcome_of(spark, US, err="TimeoutException: made-up error") == "fetch_error"
    assert outcome_of(spark, None) == "fetch_error"


def test_field_mutations(spark):
    no_link = P.patent_fields(found(spark, US.replace('href="#citedBy"', 'href="#other"'))).first()
    assert no_link["total_cited_by"] == 0
    reordered = US.replace("abstract style-scope patent-text", "style-scope abstract patent-text")
    assert P.patent_fields(found(spark, reordered)).first()["abstract"] == ""
    no_number = US.replace("<h3>Claims (2)</h3>", "<h3>Claims</h3>")
    assert P.patent_fields(found(spark, no_number)).first()["total_number_of_claims"] == 0


def test_marker_precedence_and_header_only_table(spark):
    both = US.replace("US 11A *", "US 11A †*")
    rows = P.backward_citations(found(spark, both)).where("ordinal = 0").first()
    assert rows["cited_by"] == "examiner"
    header_only = US.replace(
        '<div class="tr"><span class="td">US44B2</span><span class="td">x</span><span class="td">2015-08-09</span><span class="td">Boxco</span><span class="td">Box</span></div>',
        "",
    )
    pages = found(spark, header_only)
    assert P.forward_citations(pages).count() == 0
    assert P.citation_placeholders(pages).count() == 0


def test_heading_without_table_reads_next_table(spark):
    start = US.index('<h3 id="patentCitations">')
    table_start = US.index('<div class="responsive-table">', start)
    table_end = US.index('<h3 id="citedBy">')
    page = US[:table_start] + US[table_end:]
    pages = found(spark, page)
    back = [r["patent_citation"] for r in P.backward_citations(pages).collect()]
    fwd = [r["patent_citation"] for r in P.forward_citations(pages).collect()]
    assert back == ["US44B2"] and fwd == ["US44B2"]


def test_not_found_is_final_only_on_last_attempt(spark):
    nf = US.replace("<title>US1000404 - Hinged lid</title>", "<title>Error 404</title>")
    caps = captures(spark, [("US1", 1, nf, None), ("US1", 2, nf, None), ("US2", 1, nf, None),
                            ("US2", 2, nf, None), ("US2", 3, nf, None), ("US3", 3, nf, None), ("US3", 1, US, None)])
    resolved = {r["publication_number"]: r["outcome"] for r in P.resolve_attempts(P.with_outcome(P.locate_pages(caps))).collect()}
    assert resolved == {"US1": "pending", "US2": "not_found", "US3": "ok"}


def test_tombstone_row(spark):
    new = spark.createDataFrame([("US9", "tombstone")], "publication_number STRING, kind STRING")
    originals = spark.createDataFrame([("US9", "9")], "publication_number STRING, original_number STRING")
    row = C.tombstone_rows(new, originals).first().asDict()
    assert row == {
        "publication_number": "US9", "original_number": "9", "patent_title": "", "abstract": "",
        "description": "", "claims": "", "total_number_of_claims": "0", "total_cited_by": "0",
        "total_patent_citations": "0", "status": "404",
    }


def test_fold_of_claim_pieces(spark):
    pieces = [" 1. A lid; ", "2. A hinge.", None, "\t3.\nx;  ", "   ", "end\r"]

    df = spark.createDataFrame([(pieces,)], "p ARRAY<STRING>")
    from patent_tables.functions.text import fold_text

    assert df.select(fold_text("p")).first()[0] == "1. A lid2. A hinge. 3. xend"


def test_older_not_found_marker_flags_numbers_with_404(spark):
    located = P.locate_pages(captures(spark, [("US1000404", 1, US, None)]))
    assert P.flag_not_found(located).first()["not_found"] is False
    assert P.flag_not_found(located, "404").first()["not_found"] is True
    assert P.classify_captures(located, "404").first()["outcome"] == "not_found"


def test_large_batches_are_handed_on_in_parts():
    pages = [US.replace("First", "First" + " word" * 200_000)] * 12
    batch = pa.RecordBatch.from_pydict(
        {"capture_id": range(12), "publication_number": ["US1000404"] * 11 + [None], "html": [*pages[:-1], None]}
    )
    parts = list(page_locator.locate_batches(iter([batch]), ["capture_id"], frozenset()))
    assert max(part.num_rows for part in parts) <= 5
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [row["capture_id"] for row in rows] == list(range(12))
    assert [row["doc_title"] for row in rows] == [page_locator.locate_page(html, "US")["doc_title"] for html in batch.to_pydict()["html"]]
