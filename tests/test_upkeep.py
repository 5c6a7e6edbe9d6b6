"""Merging databases, refilling citation sections, and ingests of whole number lists."""

from __future__ import annotations

import pytest

from patent_tables.__main__ import main
from patent_tables.plans import ingest, upkeep
from patent_tables.session import scratch_path
from patent_tables.sources.store import PatentStore
from patent_tables.sources.tables import CITATION_TABLES, STORED_TABLES, read_table

from .pages_fixture import US


def _tables(store):
    return {name: store.table(name) for name in STORED_TABLES}


def test_merging_a_merged_store_changes_no_count(spark, odd_dir):
    first, second = (PatentStore(spark, scratch_path(spark, "merged")) for _ in range(2))
    upkeep.consolidate({name: read_table(spark, odd_dir, name) for name in STORED_TABLES}, first)
    upkeep.consolidate(_tables(first), second)
    for name in STORED_TABLES:
        rows = first.table(name)
        assert rows.count() == second.table(name).count() == rows.select("id").distinct().count() > 0


def test_repair_fills_gaps_once(spark):
    # Made-up store: US1 was stored without citations, US2 has no page, US3 is complete.
    store = PatentStore(spark, scratch_path(spark, "repair"))
    store.ensure()
    patents = spark.createDataFrame([(f"US{i}", "Active", "a.db") for i in (1, 2, 3)], "publication_number STRING, status STRING, source_db STRING")
    empty = {c: "" for c in ("original_number", "patent_title", "abstract", "description", "claims")}
    zero = {c: "0" for c in ("total_number_of_claims", "total_cited_by", "total_patent_citations")}
    for name, value in (empty | zero).items():
        patents = patents.selectExpr("*", f"'{value}' AS {name}")
    held = spark.createDataFrame(
        [("US3", "US9", "2001-01-01", "x", "y", "", "a.db")],
        "publication_number STRING, patent_citation STRING, publication_date STRING, assignee STRING, title STRING, "
        "cited_by STRING, source_db STRING",
    )
    store.append_batch({"patent_datas": patents} | {name: held for name in CITATION_TABLES}, 1)
    store.commit(1)
    captures = spark.createDataFrame(
        [(1, "US1", 1, US, None), (2, "US3", 1, US, None)],
        "capture_id BIGINT, publication_number STRING, attempt INT, html STRING, error STRING",
    ).selectExpr("*", "timestamp'2025-01-01' AS fetched_at")
    page = ingest.P.compat_citation_rows(ingest.P.locate_pages(captures.where("capture_id = 1")))
    expected = {name: page.where(f"table_name = '{name}'").count() for name in CITATION_TABLES}
    assert any(expected.values())

    before = {name: store.table(name).count() for name in STORED_TABLES}
    added = {(r[0], r[1]): r[2] for r in upkeep.repair_citations(captures, store).collect()}
    assert added == {("US1", n): expected[n] for n in CITATION_TABLES} | {("US2", n): None for n in CITATION_TABLES}
    after = {name: store.table(name).count() for name in STORED_TABLES}
    assert after == {name: before[name] + expected.get(name, 0) for name in STORED_TABLES}
    assert not any(r["rows_added"] for r in upkeep.repair_citations(captures, store).collect())
    assert {name: store.table(name).count() for name in STORED_TABLES} == after


def test_whole_lists_are_ingested_once(spark, odd_dir):
    read = lambda name: read_table(spark, odd_dir, name)
    lists = {"US": (read("us_numbers"), read("us_captures")), "NL": (read("nl_numbers"), read("captures"))}
    store = PatentStore(spark, scratch_path(spark, "lists"), base=odd_dir)
    before = store.table("patent_datas").count()
    written = ingest.ingest_lists(lists, store).collect()
    keys = {r["publication_number"] for r in written}
    assert {k[:2] for k in keys} == {"US", "NL"} and len(keys) == len(written)
    assert all(r["publication_number"][2:] == r["original_number"] for r in written)
    assert store.table("patent_datas").count() == before + len(keys)
    assert ingest.ingest_lists(lists, store).count() == 0
    assert store.table("patent_datas").count() == before + len(keys)
    # A slice holds the keys whose smallest position in it lies there.
    part = ingest.ingest_lists(lists, PatentStore(spark, scratch_path(spark, "lists"), base=odd_dir), 5, 40).collect()
    assert all(5 <= r["pos"] < 40 for r in part) and {r["publication_number"] for r in part} <= keys
    with pytest.raises(ValueError):
        ingest.ingest_lists({"DE": lists["US"]}, store)


def test_commands_ingest_and_check_an_export(spark, sf_dir, capsys):
    root = scratch_path(spark, "commands")
    main(["ingest", "--tables", sf_dir, "--store", f"{root}/store", "--seeds", "nl"])
    assert PatentStore(spark, f"{root}/store").table("patent_datas").count() > 0
    main(["export", "--tables", sf_dir, "--out", f"{root}/csv"])
    capsys.readouterr()
    main(["verify", "--tables", sf_dir, "--export", f"{root}/csv"])
    shown = capsys.readouterr().out
    assert shown.count("match") == len(STORED_TABLES) and "mismatch" not in shown
