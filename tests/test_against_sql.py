"""Jobs over the stored tables and seed lists against SQL statements of their results, run in DuckDB."""

from __future__ import annotations

import pytest

from patent_tables.plans import exports, pages, store, upkeep

from .conftest import assert_same_rows, duck

CASES = [
    ("consolidate_databases", upkeep.consolidate_databases, upkeep.CONSOLIDATE_DATABASES_SQL),
    ("stored_keys", store.stored_keys, store.STORED_KEYS_SQL),
    ("done_keys", store.done_keys, store.DONE_KEYS_SQL),
    ("not_found_keys", store.not_found_keys, store.NOT_FOUND_KEYS_SQL),
    ("pending_seeds", store.pending_seeds, store.PENDING_SEEDS_SQL),
    ("pending_seeds_strict", store.pending_seeds_strict, store.PENDING_SEEDS_STRICT_SQL),
    ("current_patents", store.current_patents, store.CURRENT_PATENTS_SQL),
    ("typed_patents", store.typed_patents, store.TYPED_PATENTS_SQL),
    ("typed_citations", store.typed_citations, store.TYPED_CITATIONS_SQL),
    ("citation_origin_check", store.citation_origin_check, store.CITATION_ORIGIN_CHECK_SQL),
    ("dedupe_stored_citations", store.dedupe_stored_citations, store.DEDUPE_STORED_CITATIONS_SQL),
    ("orphan_citations", store.orphan_citations, store.ORPHAN_CITATIONS_SQL),
    ("patents_missing_citations", store.patents_missing_citations, store.PATENTS_MISSING_CITATIONS_SQL),
    ("table_counts", store.table_counts, store.TABLE_COUNTS_SQL),
    ("match_exports", store.match_exports, store.MATCH_EXPORTS_SQL),
    ("export_ids", store.export_ids, store.EXPORT_IDS_SQL),
    ("most_cited_patents", store.most_cited_patents, store.MOST_CITED_PATENTS_SQL),
    ("citation_origin_share", store.citation_origin_share, store.CITATION_ORIGIN_SHARE_SQL),
    ("assignee_citation_counts", store.assignee_citation_counts, store.ASSIGNEE_CITATION_COUNTS_SQL),
    ("citation_count_consistency", store.citation_count_consistency, store.CITATION_COUNT_CONSISTENCY_SQL),
    ("check_seeds_keyed", store.check_seeds_keyed, store.CHECK_SEEDS_KEYED_SQL),
    ("clean_seeds_us_basic", store.clean_seeds_us_basic, store.CLEAN_SEEDS_US_BASIC_SQL),
    ("clean_seeds_us", store.clean_seeds_us, store.CLEAN_SEEDS_US_SQL),
    ("clean_seeds_nl", store.clean_seeds_nl, store.CLEAN_SEEDS_NL_SQL),
    ("slice_seeds", store.slice_seeds, store.SLICE_SEEDS_SQL),
    ("skip_existing_seeds", store.skip_existing_seeds, store.SKIP_EXISTING_SEEDS_SQL),
    ("fetch_worklist", store.fetch_worklist, store.FETCH_WORKLIST_SQL),
    ("frontier_counts", store.frontier_counts, store.FRONTIER_COUNTS_SQL),
    ("attach_pages", store.attach_pages, store.ATTACH_PAGES_SQL),
    ("dedupe_captures", pages.dedupe_captures, pages.DEDUPE_CAPTURES_SQL),
    ("citation_date_span", store.citation_date_span, store.CITATION_DATE_SPAN_SQL),
    ("export_tables", exports.export_tables, exports.EXPORT_TABLES_SQL),
    ("export_counts", exports.export_counts, exports.EXPORT_COUNTS_SQL),
    ("export_and_reconcile", exports.export_and_reconcile, exports.EXPORT_AND_RECONCILE_SQL),
    ("export_csv", exports.export_csv, exports.EXPORT_CSV_SQL),
    ("partition_store_by_range", exports.partition_store_by_range, exports.PARTITION_STORE_BY_RANGE_SQL),
    ("export_pending_ranges", exports.export_pending_ranges, exports.EXPORT_PENDING_RANGES_SQL),
    ("split_seed_file", exports.split_seed_file, exports.SPLIT_SEED_FILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck(sf_dir).execute(sql).df())


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir).execute(sql).df())
