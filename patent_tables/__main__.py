"""Command line: run the main jobs over a folder of input tables.

    python -m patent_tables worklist --tables DIR --out DIR [--shards 4]
    python -m patent_tables ingest   --tables DIR --store DIR [--seeds keyed] [--batch 1]
    python -m patent_tables repair   --tables DIR --store DIR
    python -m patent_tables export   --tables DIR --out DIR
    python -m patent_tables verify   --tables DIR --export DIR
    python -m patent_tables summary  --tables DIR

``--tables`` holds ``<table>.parquet`` inputs. Output folders should be on
storage every executor can reach. ``--seeds`` names the list to ingest:
``keyed`` (the current one), ``us-range`` (positions of the year-sorted US
list), ``nl``, or ``lists`` (the US list as it stands and the Dutch one); all
but ``keyed`` take positions with ``--lo`` and ``--hi``. The session is taken from the Spark
installation (``spark-submit`` settings apply); without one a local session
is started.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from .session import build_session

    return build_session("local[*]")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    from .plans import ingest
    from .sources.store import PatentStore
    from .sources.tables import read_table

    def read(name):
        return read_table(spark, args.tables, name)

    store = PatentStore(spark, args.store, base=args.tables)
    if args.seeds == "keyed":
        written = ingest.ingest_current(read("keyed_numbers"), read("captures"), store, batch_id=args.batch)
        written.groupBy("kind").count().show()
        return
    if args.seeds == "us-range":
        if args.hi is None:
            raise SystemExit("--seeds us-range needs --hi")
        written = ingest.ingest_legacy_range(
            read("us_numbers"), read("captures"), store, args.lo, args.hi, batch_id=args.batch
        )
    else:
        lists = {"NL": (read("nl_numbers"), read("captures"))}
        if args.seeds == "lists":
            if args.batch:
                raise SystemExit("--seeds lists writes a batch for each list and replaces none")
            lists = {"US": (read("us_numbers"), read("us_captures"))} | lists
        written = ingest.ingest_lists(lists, store, args.lo, args.hi, batch_id=args.batch)
    print(f"{written.count()} patents added")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="patent_tables")
    sub = parser.add_subparsers(dest="command", required=True)
    w = sub.add_parser("worklist", help="write the pending pages for an outside fetcher")
    w.add_argument("--tables", required=True)
    w.add_argument("--out", required=True)
    w.add_argument("--shards", type=int, default=4)
    w.add_argument("--base-url", default=None)
    i = sub.add_parser("ingest", help="append newly found patents to a store")
    i.add_argument("--tables", required=True)
    i.add_argument("--store", required=True)
    i.add_argument("--seeds", choices=("keyed", "us-range", "nl", "lists"), default="keyed")
    i.add_argument("--lo", type=int, default=0, help="first position of the list")
    i.add_argument("--hi", type=int, help="position to stop before")
    i.add_argument("--batch", type=int, help="replace this earlier batch instead of adding one")
    r = sub.add_parser("repair", help="refill citation sections that stored patents lack")
    r.add_argument("--tables", required=True)
    r.add_argument("--store", required=True)
    v = sub.add_parser("verify", help="compare an existing CSV export with the stored tables")
    v.add_argument("--tables", required=True)
    v.add_argument("--export", required=True)
    e = sub.add_parser("export", help="export the stored tables to CSV and reconcile counts")
    e.add_argument("--tables", required=True)
    e.add_argument("--out", required=True)
    s = sub.add_parser("summary", help="captures and keys per page outcome")
    s.add_argument("--tables", required=True)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "worklist":
        from .plans.store import DEFAULT_BASE_URL, fetch_worklist

        work = fetch_worklist(spark, args.tables, args.base_url or DEFAULT_BASE_URL, args.shards)
        work.write.mode("overwrite").partitionBy("shard").parquet(args.out)
    elif args.command == "ingest":
        _ingest(spark, args)
    elif args.command == "repair":
        from .plans.upkeep import repair_citations
        from .sources.store import PatentStore
        from .sources.tables import read_table

        store = PatentStore(spark, args.store, base=args.tables)
        added = repair_citations(read_table(spark, args.tables, "captures"), store)
        added.groupBy("table_name").agg({"*": "count", "rows_added": "sum"}).show(truncate=False)
    elif args.command == "verify":
        from .sources import export as X
        from .sources.tables import STORED_TABLES, read_table

        tables = {n: read_table(spark, args.tables, n) for n in STORED_TABLES}
        X.reconcile(tables, spark, args.export).show(truncate=False)
    elif args.command == "export":
        from .sources import export as X
        from .sources.tables import STORED_TABLES, read_table

        tables = {n: read_table(spark, args.tables, n) for n in STORED_TABLES}
        X.export_tables(spark, tables, args.out)
        X.reconcile(tables, spark, args.out).show(truncate=False)
    elif args.command == "summary":
        from .plans.pages import run_summary

        run_summary(spark, args.tables).show()


if __name__ == "__main__":
    main()
