"""Ingest jobs: from seed lists and captured pages to rows in the store.

All ingests share one shape:

1. the pending keys of a seed list (an anti-join against the store);
2. one parse of the captured pages, written once (``located``);
3. one outcome per key from all its captures (an aggregate per key);
4. the keys the store does not hold yet (anti-joins);
5. the chosen page of each new key (an equi-join on capture id), from which
   the patent row and the three citation tables are derived;
6. every table written as batch ``batch_id`` and then committed together.

Each run adds a new batch and finds the keys of earlier ones already stored, so
re-running adds nothing. Only a run that names an earlier batch replaces it.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import frontier as R
from ..operators import pages as P
from ..operators import records as C
from ..operators import seeds as S
from ..session import materialize, scratch_path
from ..sources.store import QUARANTINE, SUMMARY, PatentStore
from ..sources.tables import CITATION_TABLES, read_table
from .pages import rejected, summarize_outcomes

KEY = R.KEY
CURRENT_DB = "patent_data.db"
NL_DB = "patent_data_NL.db"
US_LIST_DB = "patent_data_US.db"


def range_db(lo: int, hi: int) -> str:
    """Name of the database file of a legacy US range."""
    return f"patent_data_US_{lo}_{hi}.db"


def _located(captures: DataFrame, keys: DataFrame, marker: str = P.NOT_FOUND_MARKER) -> DataFrame:
    """Parse only the captures of the given keys, once, with outcomes.

    The key filter comes before the Python step because filters cannot move
    across it; the join strategy is chosen at run time from the key set's
    measured size (a broadcast keeps the pages where they are).
    """
    wanted = captures.join(keys, KEY, "left_semi")
    return materialize(P.with_outcome(P.locate_pages(wanted), marker), "located")


def _write_batch(
    store: PatentStore,
    batch_id: int,
    source_db: str,
    located: DataFrame,
    resolved: DataFrame,
    new: DataFrame,
    originals: DataFrame,
    tombstones: bool = True,
) -> None:
    """Write the rows of new keys, quarantined captures and the batch's
    captures and keys per outcome, then commit."""
    wanted = new.where(F.col("kind") == F.lit("patent")).select(KEY)
    pages = materialize(
        P.chosen_pages(located, resolved, "ok").join(wanted, KEY, "left_semi"), "new-pages"
    )
    patent_rows = C.patent_rows(pages, new, originals)
    if tombstones:
        patent_rows = patent_rows.unionByName(C.tombstone_rows(new, originals))
    append_new_rows(store, batch_id, source_db, patent_rows, P.compat_citation_rows(pages))
    outcomes = located.select("capture_id", KEY, "attempt", "fetched_at", "country", "outcome").dropDuplicates(["capture_id"])
    store.write_batch(QUARANTINE, rejected(outcomes), batch_id)
    store.write_batch(SUMMARY, summarize_outcomes(outcomes), batch_id)
    store.commit(batch_id)


def append_new_rows(
    store: PatentStore, batch_id: int, source_db: str, patent_rows: DataFrame, citations: DataFrame
) -> None:
    """Append patent rows and the three citation tables' rows as one batch."""
    store.append_batch({"patent_datas": patent_rows} | by_table(citations), batch_id, source_db)


def by_table(citations: DataFrame) -> dict[str, DataFrame]:
    """Citation rows split by the stored table they belong to."""
    tables = {name: citations.where(F.col("table_name") == F.lit(name)).drop("table_name") for name in CITATION_TABLES}
    tables["non_patent_citations"] = tables["non_patent_citations"].drop("cited_by")
    return tables


def _written_keys(store: PatentStore, batch_id: int) -> DataFrame:
    rows = store.read_written("patent_datas").where(F.col("batch_id") == F.lit(batch_id))
    kind = F.when(F.col("status") == F.lit(R.NOT_FOUND_STATUS), F.lit("tombstone")).otherwise(F.lit("patent"))
    return rows.select(KEY, kind.alias("kind"))


def ingest_current(
    keyed: DataFrame,
    captures: DataFrame,
    store: PatentStore,
    batch_id: int | None = None,
    source_db: str = CURRENT_DB,
    max_attempts: int = 3,
    not_found_marker: str = P.NOT_FOUND_MARKER,
) -> DataFrame:
    """Current ingest of the keyed seed list; returns the keys written with
    their kind (``patent`` or ``tombstone``). A page is not found when its
    document title holds ``not_found_marker`` (older runs used ``404``)."""
    store.ensure()
    batch_id = batch_id or store.next_batch()
    patents = store.table("patent_datas", exclude_batch=batch_id)
    pending = R.pending_lines(keyed, patents).select(KEY).distinct()
    located = _located(captures, pending, not_found_marker)
    resolved = P.resolve_attempts(located, max_attempts)
    new = materialize(R.new_rows_only(resolved, patents), "new-keys")
    _write_batch(store, batch_id, source_db, located, resolved, new, C.original_numbers(keyed))
    return _written_keys(store, batch_id)


def ingest_parallel(
    keyed: DataFrame, captures: DataFrame, store: PatentStore, workers: int = 4, **options
) -> DataFrame:
    """The current ingest by several workers that write to one store at the same time.

    The pending lines are listed and dealt out once, before any worker writes.
    A key that stands on lines of several workers belongs to the first of them,
    so each key is stored once and all workers together store what a single
    ingest does. ``options`` are those of ``ingest_current``.

    Returns the keys written with their ``kind``, the ``worker`` and the batch.
    """
    store.ensure()
    lines = R.worklist(keyed, store.table("patent_datas"), "", workers)
    owners = materialize(lines.groupBy(KEY).agg(F.min("shard").alias("worker")), "owners")

    def work(worker: int) -> DataFrame:
        mine = keyed.join(owners.where(F.col("worker") == worker), KEY, "left_semi")
        own = PatentStore(store.spark, store.root, store.base)
        batch_id = own.next_batch()
        written = ingest_current(mine, captures, own, batch_id, **options)
        return written.withColumn("worker", F.lit(worker)).withColumn("batch_id", F.lit(batch_id))

    with ThreadPoolExecutor(workers) as pool:
        return reduce(DataFrame.unionByName, pool.map(work, range(workers)))


def ingest_listed(
    seeds: DataFrame,
    captures: DataFrame,
    store: PatentStore,
    source_db: str,
    batch_id: int | None = None,
    max_attempts: int = 3,
    not_found_marker: str = P.NOT_FOUND_MARKER,
) -> DataFrame:
    """Ingest of a positioned number list: keys with any stored row are
    skipped, found pages are added, not-found keys get no tombstone.

    Returns ``pos, publication_number, original_number`` of the keys written,
    taken from the smallest position of each key.
    """
    store.ensure()
    batch_id = batch_id or store.next_batch()
    patents = store.table("patent_datas", exclude_batch=batch_id)
    first = F.min(F.struct("pos", "original_number")).alias("_first")
    keys = R.skip_existing(seeds, patents).groupBy(KEY).agg(first).select("_first.pos", KEY, "_first.original_number")
    located = _located(captures, keys.select(KEY), not_found_marker)
    resolved = P.resolve_attempts(located, max_attempts)
    new = materialize(
        R.new_rows_only(resolved, patents).where(F.col("kind") == F.lit("patent")), "new-keys"
    )
    originals = materialize(keys.join(new.select(KEY), KEY, "left_semi"), "new-seeds")
    _write_batch(
        store, batch_id, source_db, located, resolved, new, originals.select(KEY, "original_number"), tombstones=False
    )
    return originals.select("pos", KEY, "original_number")


def ingest_legacy_range(
    us: DataFrame, captures: DataFrame, store: PatentStore, lo: int = 130, hi: int = 140, **options
) -> DataFrame:
    """Legacy US range ingest: positions ``[lo, hi)`` of the cleaned,
    year-sorted list, found pages written to the range's own store.
    ``options`` are those of ``ingest_listed``."""
    ranged = PatentStore(store.spark, f"{store.root}/range_from={lo}/range_to={hi}", store.base)
    share = S.slice_seeds(S.clean_us(us), lo, hi)
    return ingest_listed(share, captures, ranged, range_db(lo, hi), **options).select("pos", KEY)


def ingest_nl(nl: DataFrame, captures: DataFrame, store: PatentStore, **options) -> DataFrame:
    """Dutch ingest of the whole cleaned list; ``options`` are those of ``ingest_listed``."""
    return ingest_listed(S.clean_nl(nl), captures, store, NL_DB, **options).select(KEY, "original_number")


def ingest_lists(
    lists: dict[str, tuple[DataFrame, DataFrame]],
    store: PatentStore,
    lo: int = 0,
    hi: int | None = None,
    **options,
) -> DataFrame:
    """Older ingest of whole number lists, or of positions ``[lo, hi)`` of each.

    ``lists`` gives the seed list and the captures of each country. US numbers
    keep their text, so design numbers stay; Dutch ones are parsed. Each
    country is a batch of its own; ``options`` are those of ``ingest_listed``.
    """
    kinds = {"US": (S.clean_us_basic, US_LIST_DB), "NL": (S.clean_nl, NL_DB)}
    unknown = set(lists) - set(kinds)
    if unknown or not lists:
        raise ValueError(f"unsupported countries {sorted(unknown)}" if unknown else "no countries given")
    written = []
    for name, (seeds, captures) in lists.items():
        clean, source_db = kinds[name]
        share = S.slice_seeds(clean(seeds), lo, sys.maxsize if hi is None else hi)
        written.append(ingest_listed(share, captures, store, source_db, **options))
    return reduce(DataFrame.unionByName, written).select(KEY, "original_number", "pos")


def merge_new(
    captures: DataFrame,
    store: PatentStore,
    batch_id: int | None = None,
    source_db: str = CURRENT_DB,
    max_attempts: int = 3,
) -> DataFrame:
    """Upsert resolved pages: found pages are added for keys without a found
    row (replacing tombstones on read), new not-found keys get a tombstone.

    Returns one row per key after the merge with its ``kind`` and whether
    it was already ``stored`` or is ``new``.
    """
    store.ensure()
    batch_id = batch_id or store.next_batch()
    before = store.table("patent_datas", exclude_batch=batch_id)
    # Keys with a found row stay as stored, so their pages are not parsed.
    unstored = captures.join(R.done_key_set(before), KEY, "left_anti")
    located = materialize(P.with_outcome(P.locate_pages(unstored)), "located")
    resolved = P.resolve_attempts(located, max_attempts)
    new = materialize(R.new_rows_only(resolved, before), "new-keys")
    stored = before.groupBy(KEY).agg(F.min(F.struct("id", "original_number")).alias("_o"))
    # A key the store has never held is numbered without its country prefix.
    originals = (
        new.select(KEY)
        .join(stored, KEY, "left")
        .select(
            KEY, F.coalesce("_o.original_number", F.expr("substring(publication_number, 3)")).alias("original_number")
        )
    )
    _write_batch(store, batch_id, source_db, located, resolved, new, originals)
    return merged_view(store.table("patent_datas"), store.table("patent_datas", exclude_batch=batch_id))


def merged_view(after: DataFrame, before: DataFrame) -> DataFrame:
    """Current kind of every stored key and whether its deciding row predates the merge."""
    is_404 = F.col("status") == F.lit(R.NOT_FOUND_STATUS)
    old = before.groupBy(KEY).agg(
        F.max(~is_404).alias("old_good"), F.max(is_404).alias("old_tomb")
    )
    now = after.groupBy(KEY).agg(F.max(~is_404).alias("good"))
    joined = now.join(old, KEY, "left")
    kind = F.when(F.col("good"), F.lit("patent")).otherwise(F.lit("tombstone"))
    origin = (
        F.when(F.col("good") & F.coalesce(F.col("old_good"), F.lit(False)), F.lit("stored"))
        .when(~F.col("good") & F.coalesce(F.col("old_tomb"), F.lit(False)), F.lit("stored"))
        .otherwise(F.lit("new"))
    )
    return joined.select(KEY, kind.alias("kind"), origin.alias("origin"))


# Jobs over an input folder: each writes into a new store under the work root
# that reads the folder's stored tables as its base.


def _store(spark: SparkSession, folder: str) -> PatentStore:
    return PatentStore(spark, scratch_path(spark, "store"), base=folder)


def ingest_current_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Current ingest into a new store over the folder's tables; keys written with their kind."""
    return ingest_current(
        read_table(spark, folder, "keyed_numbers"), read_table(spark, folder, "captures"), _store(spark, folder)
    )


def batch_report(store: PatentStore, batch_id: int) -> DataFrame:
    """What one committed batch did: rows written per stored table,
    captures quarantined, and captures and keys per outcome."""
    spark = store.spark

    def rows_of(name):
        return (
            store.read_written(name)
            .where(F.col("batch_id") == F.lit(batch_id))
            .agg(F.count(F.lit(1)).alias("value"))
            .select(F.lit(name).alias("item"), F.lit("rows").alias("measure"), "value")
        )

    parts = [rows_of(n) for n in ("patent_datas", "patent_citations", "data_cited_by", "non_patent_citations", QUARANTINE)]
    summary = store.read_written(SUMMARY).where(F.col("batch_id") == F.lit(batch_id))
    parts.append(summary.select(F.col("outcome").alias("item"), F.lit("captures").alias("measure"), F.col("captures").alias("value")))
    parts.append(summary.select(F.col("outcome").alias("item"), F.lit("keys").alias("measure"), F.col("keys").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_parallel_workers(spark: SparkSession, folder: str, workers: int = 4) -> DataFrame:
    """Current ingest by several workers at once: each stored key with its worker and its new rows per table."""
    store = PatentStore(spark, scratch_path(spark, "parallel-ingest"), base=folder)
    keyed, captures = (read_table(spark, folder, name) for name in ("keyed_numbers", "captures"))
    written = ingest_parallel(keyed, captures, store, workers)
    names = {
        "patent_datas": "patent_rows",
        "patent_citations": "backward_rows",
        "data_cited_by": "forward_rows",
        "non_patent_citations": "literature_rows",
    }
    rows = [
        store.read_written(name).join(store.committed(), "batch_id", "left_semi").select(KEY, F.lit(name).alias("table"))
        for name in names
    ]
    counts = [F.count(F.when(F.col("table") == name, 1)).alias(column) for name, column in names.items()]
    counted = reduce(DataFrame.unionByName, rows).groupBy(KEY).agg(*counts)
    return written.drop("batch_id").join(counted, KEY).select(KEY, "kind", "worker", *names.values())


def ingest_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the current ingest into a new store and report what the batch did."""
    store = _store(spark, folder)
    ingest_current(read_table(spark, folder, "keyed_numbers"), read_table(spark, folder, "captures"), store)
    return batch_report(store, 1)


def ingest_legacy_us_range(spark: SparkSession, folder: str, lo: int = 130, hi: int = 140) -> DataFrame:
    """Legacy US range ingest of positions [lo, hi); keys written with their position."""
    return ingest_legacy_range(
        read_table(spark, folder, "us_numbers"), read_table(spark, folder, "captures"), _store(spark, folder), lo, hi
    )


def ingest_nl_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Dutch ingest; found keys written with their number."""
    return ingest_nl(
        read_table(spark, folder, "nl_numbers"), read_table(spark, folder, "captures"), _store(spark, folder)
    )


def ingest_legacy_lists(
    spark: SparkSession, folder: str, countries: Sequence[str] = ("US", "NL"), lo: int = 0, hi: int | None = None
) -> DataFrame:
    """Older ingest of the US and Dutch number lists; found keys written with their number and position."""
    tables = {"US": ("us_numbers", "us_captures"), "NL": ("nl_numbers", "captures")}
    unknown = set(countries) - set(tables)
    if unknown:
        raise ValueError(f"unsupported countries {sorted(unknown)}")
    lists = {c: tuple(read_table(spark, folder, name) for name in tables[c]) for c in countries}
    return ingest_lists(lists, _store(spark, folder), lo, hi)


def merge_new_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert resolved pages into a store; every key with its kind and origin."""
    return merge_new(read_table(spark, folder, "captures"), _store(spark, folder))
