"""Plan shape and robustness: one Python step, no global windows, bad pages."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from patent_tables.operators import pages as P
from patent_tables.plans import pages, store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_python_step_and_no_window_in_resolution(spark, sf_dir):
    plan = _plan(pages.resolve_attempts(spark, sf_dir))
    assert plan.count("MapInArrow") == 1
    assert "Window" not in plan


def test_extraction_reads_the_parse_once(spark, sf_dir):
    plan = _plan(pages.backward_citations(spark, sf_dir))
    # The parse was written once; the job only reads its result.
    assert "MapInArrow" not in plan


def test_no_window_over_all_seed_rows(spark, sf_dir):
    plan = _plan(store.fetch_worklist(spark, sf_dir))
    for window in re.findall(r"Window \[[^\n]*", plan):
        # The only window is over per-partition sizes (one row per partition).
        assert "_rows" in window


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(store.pending_seeds(spark, sf_dir))
    assert "gvkey" not in plan and "patent_title" not in plan


def test_generic_pages_are_all_rejected(spark):
    import os

    root = os.environ["TEST_DATA_DIR"].rstrip("/")
    raw = spark.read.parquet(f"{root}/sf0.01/pages.parquet")
    caps = raw.select(
        F.col("page_id").cast("bigint").alias("capture_id"),
        F.concat(F.lit("US"), F.col("page_id").cast("string")).alias("publication_number"),
        F.lit(1).alias("attempt"),
        F.current_timestamp().alias("fetched_at"),
        F.col("html"),
        F.lit(None).cast("string").alias("error"),
    )
    outcomes = P.classify_captures(P.locate_pages(caps))
    counts = dict(outcomes.groupBy("outcome").count().collect())
    assert sum(counts.values()) == raw.count()
    assert "ok" not in counts


def test_results_do_not_depend_on_partition_count(spark, sf_dir):
    jobs = [store.fetch_worklist, store.clean_seeds_us, store.export_ids, pages.resolve_attempts]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [sorted(tuple(r) for r in job(spark, sf_dir).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["7"]


def test_jobs_run_on_empty_tables(spark, sf_dir, tmp_path):
    import os

    import pyarrow.parquet as pq

    from patent_tables.plans import exports, ingest, streams

    for name in os.listdir(sf_dir):
        if name.endswith(".parquet"):
            pq.write_table(pq.read_table(f"{sf_dir}/{name}").slice(0, 0), str(tmp_path / name))
    empty = str(tmp_path)
    assert ingest.ingest_current_batch(spark, empty).count() == 0
    assert streams.ingest_captures_stream(spark, empty).count() == 0
    assert streams.stream_run_summary(spark, empty).count() == 0
    assert exports.partition_store_by_range(spark, empty).count() == 0
    quantiles = store.approx_citations_per_patent_quantiles(spark, empty).collect()
    assert sorted(r["q"] for r in quantiles) == [0.5, 0.9, 0.99]
    assert all(r["citations"] is None for r in quantiles)
    counts = store.frontier_counts(spark, empty).collect()
    assert len(counts) == 5 and all(r["pending"] == 0 and r["all_lines"] == 0 for r in counts)
    report = {(r["item"], r["measure"]): r["value"] for r in ingest.ingest_batch_report(spark, empty).collect()}
    assert report[("patent_datas", "rows")] == 0
    states = {r["state"] for r in exports.export_and_reconcile(spark, empty).collect()}
    assert states == {"match"}


def test_command_line(spark, sf_dir, tmp_path, capsys):
    from patent_tables.__main__ import main

    main(["summary", "--tables", sf_dir])
    assert "outcome" in capsys.readouterr().out
    out = str(tmp_path / "work")
    main(["worklist", "--tables", sf_dir, "--out", out, "--shards", "3"])
    work = spark.read.parquet(out)
    assert sorted(r["shard"] for r in work.select("shard").distinct().collect()) == [0, 1, 2]
    assert work.count() == store.pending_seeds(spark, sf_dir).count()
    main(["ingest", "--tables", sf_dir, "--store", str(tmp_path / "store")])
    assert "patent" in capsys.readouterr().out
    main(["export", "--tables", sf_dir, "--out", str(tmp_path / "csv")])
    assert "match" in capsys.readouterr().out


def test_shard_progress_adds_up(spark, sf_dir):
    rows = store.shard_progress(spark, sf_dir).collect()
    work = store.fetch_worklist(spark, sf_dir)
    assert sum(r["lines"] for r in rows) == work.count()
    for r in rows:
        assert r["found"] + r["not_found"] + r["pending"] == r["lines"]
        assert r["captured"] <= r["lines"]
    resolved = {r["publication_number"]: r["outcome"] for r in pages.resolve_attempts(spark, sf_dir).collect()}
    found = sum(1 for w in work.collect() if resolved.get(w["publication_number"]) == "ok")
    assert sum(r["found"] for r in rows) == found


def test_title_job_reads_no_description_text(spark, sf_dir):
    plan = _plan(pages.patent_titles(spark, sf_dir))
    assert "us_description" not in plan and "backward_rows" not in plan
    plan = _plan(pages.backward_citations(spark, sf_dir))
    assert "us_description" not in plan and "h1_title" not in plan
