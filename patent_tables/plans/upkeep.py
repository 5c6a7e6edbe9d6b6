"""Upkeep of the store: merging its databases and refilling citation sections that a stopped run left out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pages as P
from ..operators import store_views as V
from ..session import materialize, scratch_path
from ..sources.store import PatentStore
from ..sources.tables import CITATION_TABLES, STORED_TABLES, read_table
from .ingest import by_table

KEY = "publication_number"


def merged_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored tables with every patent and every citation once, without ids.

    A patent keeps its current row. Citation rows that differ only in id and
    database become one, which names the first database by name.
    """
    patents = tables["patent_datas"]
    chosen = V.current_patents(patents).select(KEY, "id")
    merged = {"patent_datas": patents.join(chosen, [KEY, "id"], "left_semi").dropDuplicates([KEY]).drop("id")}
    for name in CITATION_TABLES:
        columns = [c for c in V.STORE_LAYOUT[name] if c != "id"]
        merged[name] = tables[name].groupBy(*columns).agg(F.min("source_db").alias("source_db"))
    return merged


def consolidate(tables: dict[str, DataFrame], target: PatentStore) -> DataFrame:
    """Write the merged tables to ``target``, a new store, and count what each patent has there.

    Returns each key with the database of its row, the number of databases
    that held it, and its backward, forward and literature citation rows.
    """
    target.ensure()
    batch_id = target.next_batch()
    target.append_batch(merged_tables(tables), batch_id)
    target.commit(batch_id)
    counted = {"patent_citations": "backward_rows", "data_cited_by": "forward_rows", "non_patent_citations": "literature_rows"}
    rows = V.union_tagged({name: target.table(name) for name in counted}, [KEY])
    counts = rows.groupBy(KEY).agg(*(F.count_if(F.col("table_name") == name).alias(c) for name, c in counted.items()))
    databases = tables["patent_datas"].groupBy(KEY).agg(F.count_distinct("source_db").alias("databases"))
    return (
        target.table("patent_datas")
        .select(KEY, "source_db")
        .join(databases, KEY)
        .join(counts, KEY, "left")
        .select(KEY, "source_db", "databases", *(F.coalesce(c, F.lit(0)).alias(c) for c in counted.values()))
    )


def repair_citations(captures: DataFrame, store: PatentStore, max_attempts: int = 3) -> DataFrame:
    """Add the citation rows that found patents lack, from their captured pages.

    A patent without any row in a citation table gets those of its chosen
    page, or the placeholder row if the page has no such section. Returns one
    row per gap with ``rows_added``: 0 if the section is there but empty,
    NULL if no capture of the patent is good. The rows join the database of
    the patent's current row. Running it again adds nothing.
    """
    store.ensure()
    patents = store.table("patent_datas")
    gaps = materialize(
        V.patents_missing_citations(patents, {name: store.table(name) for name in CITATION_TABLES}), "citation-gaps"
    )
    wanted = captures.join(gaps.select(KEY).distinct(), KEY, "left_semi")
    located = materialize(P.with_outcome(P.locate_pages(wanted)), "located")
    pages = P.chosen_pages(located, P.resolve_attempts(located, max_attempts), "ok")
    rows = materialize(
        P.compat_citation_rows(pages)
        .join(gaps, [KEY, "table_name"], "left_semi")
        .join(V.current_patents(patents).select(KEY, "source_db"), KEY),
        "missing-citations",
    )
    batch_id = store.next_batch()
    store.append_batch(by_table(rows), batch_id)
    store.commit(batch_id)
    added = rows.groupBy(KEY, "table_name").agg(F.count(F.lit(1)).alias("n"))
    good = pages.select(KEY, F.lit(0).cast("long").alias("none"))
    return (
        gaps.join(good, KEY, "left")
        .join(added, [KEY, "table_name"], "left")
        .select(KEY, "table_name", F.coalesce("n", "none").alias("rows_added"))
    )


def consolidate_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all databases of the folder's tables into a new store; each patent with its citation rows."""
    tables = {name: read_table(spark, folder, name) for name in STORED_TABLES}
    return consolidate(tables, PatentStore(spark, scratch_path(spark, "merged")))


def repair_missing_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Refill missing citation sections in a new store over the folder's tables; rows added per gap."""
    store = PatentStore(spark, scratch_path(spark, "store"), base=folder)
    return repair_citations(read_table(spark, folder, "captures"), store)


CONSOLIDATE_DATABASES_SQL = """
WITH kept AS (
  SELECT publication_number, source_db FROM patent_datas
  QUALIFY row_number() OVER (PARTITION BY publication_number ORDER BY status = '404', id) = 1
), backward AS (
  SELECT DISTINCT publication_number, patent_citation, publication_date, assignee, title, cited_by FROM patent_citations
), forward AS (
  SELECT DISTINCT publication_number, patent_citation, publication_date, assignee, title, cited_by FROM data_cited_by
), literature AS (
  SELECT DISTINCT publication_number, patent_citation, publication_date, assignee, title FROM non_patent_citations
)
SELECT publication_number, source_db,
       (SELECT count(DISTINCT p.source_db) FROM patent_datas p WHERE p.publication_number = k.publication_number) AS databases,
       (SELECT count(*) FROM backward b WHERE b.publication_number = k.publication_number) AS backward_rows,
       (SELECT count(*) FROM forward f WHERE f.publication_number = k.publication_number) AS forward_rows,
       (SELECT count(*) FROM literature l WHERE l.publication_number = k.publication_number) AS literature_rows
FROM kept k
"""
