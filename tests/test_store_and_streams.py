"""Writes: ingest reruns, streams against batch results, exports round trips."""

from __future__ import annotations

import datetime
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patent_tables.plans import ingest, pages
from patent_tables.session import scratch_path
from patent_tables.sources import export as X
from patent_tables.sources.store import PatentStore
from patent_tables.sources.tables import read_table
from patent_tables.streaming import captures as S


def _keys(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_twice_adds_nothing(spark, sf_dir):
    store = PatentStore(spark, scratch_path(spark, "store"), base=sf_dir)
    keyed = read_table(spark, sf_dir, "keyed_numbers")
    caps = read_table(spark, sf_dir, "captures")
    first = _keys(ingest.ingest_current(keyed, caps, store, batch_id=1))
    assert first and first == _keys(ingest.ingest_current_batch(spark, sf_dir))
    rows_after_first = store.table("patent_datas").count()
    cites_after_first = store.table("patent_citations").count()
    # A replay of the same batch replaces its own rows.
    assert _keys(ingest.ingest_current(keyed, caps, store, batch_id=1)) == first
    assert store.table("patent_datas").count() == rows_after_first
    # A new batch over the same inputs finds everything stored.
    assert _keys(ingest.ingest_current(keyed, caps, store, batch_id=2)) == []
    assert store.table("patent_datas").count() == rows_after_first
    assert store.table("patent_citations").count() == cites_after_first


def test_ingest_ids_continue_the_counter(spark, sf_dir):
    store = PatentStore(spark, scratch_path(spark, "store"), base=sf_dir)
    ingest.ingest_current(read_table(spark, sf_dir, "keyed_numbers"), read_table(spark, sf_dir, "captures"), store)
    base_max = spark.read.parquet(f"{sf_dir}/patent_datas.parquet").agg({"id": "max"}).first()[0]
    ids = sorted(r["id"] for r in store.table("patent_datas").where(f"id > {base_max}").collect())
    assert ids == list(range(base_max + 1, base_max + 1 + len(ids)))
    assert store.table("patent_datas").select("id").distinct().count() == store.table("patent_datas").count()


def _split_captures(folder: str, parts: int) -> tuple[str, list[str]]:
    """Captures split into files in fetch order, with repeated deliveries
    moved to a later file than their first copy."""
    source = pq.read_table(f"{folder}/captures.parquet")
    table = source.to_pandas()
    first = table.drop_duplicates("capture_id")
    copies = table[table.duplicated("capture_id", keep="first")]
    chunks = [first.iloc[i::parts] for i in range(parts)]
    chunks[-1] = pd.concat([chunks[-1], copies, first.head(3)])
    out = tempfile.mkdtemp(prefix="captures-")
    names = []
    for i, c in enumerate(chunks):
        name = f"{out}/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(c.reset_index(drop=True), schema=source.schema, preserve_index=False), name)
        names.append(name)
    return out, names


def _stage(names, upto):
    staged = tempfile.mkdtemp(prefix="landing-")
    for name in names[:upto]:
        os.link(name, f"{staged}/{os.path.basename(name)}")
    return staged


def _add(staged, names, upto):
    for name in names[:upto]:
        target = f"{staged}/{os.path.basename(name)}"
        if not os.path.exists(target):
            os.link(name, target)


def test_stream_ingest_equals_batch_across_restarts(spark, sf_dir):
    _, names = _split_captures(sf_dir, 4)
    landing = _stage(names, 2)
    run = scratch_path(spark, "stream")
    store = PatentStore(spark, f"{run}/store", base=sf_dir)
    keyed = read_table(spark, sf_dir, "keyed_numbers")
    S.ingest_stream(spark, landing, keyed, store, f"{run}/ck", files_per_trigger=1)
    _add(landing, names, 4)
    got = S.ingest_stream(spark, landing, keyed, store, f"{run}/ck", files_per_trigger=1)
    assert _keys(got) == _keys(ingest.ingest_current_batch(spark, sf_dir))
    # The stream never stores a found key twice.
    stored = spark.read.parquet(store.path("patent_datas")).where("status <> '404'")
    assert stored.count() == stored.select("publication_number").distinct().count()


def test_stream_dedupe_and_summary_equal_batch(spark, sf_dir):
    _, names = _split_captures(sf_dir, 3)
    landing = _stage(names, 1)
    run = scratch_path(spark, "stream")
    S.dedupe_stream(spark, landing, f"{run}/d", f"{run}/dck", files_per_trigger=1)
    S.summary_stream(spark, landing, f"{run}/s", f"{run}/sck", files_per_trigger=1)
    _add(landing, names, 3)
    deduped = S.dedupe_stream(spark, landing, f"{run}/d", f"{run}/dck", files_per_trigger=1)
    summary = S.summary_stream(spark, landing, f"{run}/s", f"{run}/sck", files_per_trigger=1)
    batch = pages.dedupe_captures(spark, sf_dir)
    assert deduped.count() == batch.count() == deduped.select("capture_id").distinct().count()
    assert _keys(summary) == _keys(pages.run_summary(spark, sf_dir))


def test_export_round_trip_keeps_awkward_text(spark):
    # Made-up values covering CSV edge cases.
    long = "x" * 200_000
    rows = [
        (1, "US1", "a,b", 'say "hi"', "back\\slash", "line\nbreak", "  edges  ", "", "0", "0", "0", "é ü ø", "db"),
        (2, "US2", None, long, "ok", "ok", "ok", "ok", "1", "2", "3", "404", "db"),
    ]
    schema = (
        "id BIGINT, publication_number STRING, original_number STRING, patent_title STRING, abstract STRING, "
        "description STRING, claims STRING, total_number_of_claims STRING, total_cited_by STRING, "
        "total_patent_citations STRING, status STRING, source_db STRING, extra STRING"
    )
    df = spark.createDataFrame(rows, schema).drop("extra")
    out = scratch_path(spark, "export")
    X.export_csv(df, f"{out}/patent_datas")
    back = X.read_export_typed(spark, f"{out}/patent_datas", df)
    got = {r["id"]: r.asDict() for r in back.collect()}
    want = {r["id"]: {k: ("" if v is None else v) for k, v in r.asDict().items()} for r in df.collect()}
    assert got == want
    recon = X.reconcile({"patent_datas": df}, spark, out).first()
    assert (recon["table_rows"], recon["csv_records"], recon["state"]) == (2, 2, "match")


def test_reconcile_flags_short_and_missing_exports(spark):
    df = spark.range(5).selectExpr("id", "cast(id as string) as publication_number")
    out = scratch_path(spark, "export")
    X.export_csv(df.limit(3), f"{out}/short")
    X.export_csv(df, f"{out}/full")
    states = {r["table_name"]: r["state"] for r in X.reconcile({"short": df, "full": df, "gone": df}, spark, out).collect()}
    assert states == {"short": "mismatch", "full": "match", "gone": "missing"}


def test_export_tables_carries_on_past_a_missing_table(spark, sf_dir):
    tables = {"patent_datas": read_table(spark, sf_dir, "patent_datas"), "nope": None}
    rows = {r["table_name"]: (r["status"], r["rows"]) for r in X.export_tables(spark, tables, scratch_path(spark, "export")).collect()}
    assert rows["nope"] == ("failed", None) and rows["patent_datas"][0] == "written"


def test_split_chunks_sizes(spark):
    df = spark.range(12_001).selectExpr("id + 2 as line_no", "cast(id as string) as v")
    out = scratch_path(spark, "chunks")
    manifest = sorted(tuple(r) for r in X.split_chunks(df, out, 5000).collect())
    assert manifest == [(1, 2, 5001, 5000), (2, 5002, 10001, 5000), (3, 10002, 12002, 2001)]
    files = sorted(d for d in os.listdir(out.removeprefix("file:")) if d.startswith("chunk="))
    assert files == ["chunk=1", "chunk=2", "chunk=3"]
    back = X.read_export(spark, f"{out}/chunk=3")
    assert back.count() == 2001 and back.columns == ["line_no", "v"]


def test_create_store_keeps_rows(spark, sf_dir):
    store = PatentStore(spark, scratch_path(spark, "store"), base=sf_dir)
    before = store.table("patent_datas").count()
    layout = store.create().collect()
    again = store.create().collect()
    assert sorted(layout) == sorted(again)
    assert store.table("patent_datas").count() == before
    assert len([r for r in layout if r["table_name"] == "patent_datas"]) == 11


def test_seed_csv_reader_numbers_lines(spark):
    from patent_tables.operators import seeds as SD
    from patent_tables.sources.tables import read_seeds_us

    # Made-up seed file with a blank number, a design number and NA.
    folder = tempfile.mkdtemp(prefix="seeds-")
    with open(f"{folder}/us.csv", "w") as f:
        f.write("patent_num,year\n300,2001\n100,2010\n300,2020\n,2015\nD400,2012\n0100,1999\n200.0,\nNA,2003\n")
    us = read_seeds_us(spark, f"{folder}/us.csv")
    assert [r["line_no"] for r in us.orderBy("line_no").collect()] == list(range(2, 10))
    basic = [r["publication_number"] for r in SD.clean_us_basic(us).orderBy("pos").collect()]
    assert basic == ["US300", "US100", "USD400", "US0100", "US200.0"]
    cleaned = [(r["publication_number"]) for r in SD.clean_us(us).orderBy("pos").collect()]
    assert cleaned == ["US100", "US300", "US100", "US200"]
    sliced = [r["publication_number"] for r in SD.slice_seeds(SD.clean_us(us), 1, 3).orderBy("pos").collect()]
    assert sliced == ["US300", "US100"]


def test_capture_files_reader(spark):
    from patent_tables.sources.tables import read_capture_files

    from .pages_fixture import US

    folder = tempfile.mkdtemp(prefix="pages-")
    with open(f"{folder}/US1000404_1.html", "w") as f:
        f.write(US)
    caps = read_capture_files(spark, folder)
    row = caps.first()
    assert (row["publication_number"], row["attempt"]) == ("US1000404", 1)
    assert pages.P.classify_captures(pages.P.locate_pages(caps)).first()["outcome"] == "ok"


def test_recovered_tombstones_are_superseded_by_ingest(spark, sf_dir):
    from patent_tables.plans import store as ST

    recovered = {r["publication_number"] for r in ST.recovered_tombstones(spark, sf_dir).collect()}
    tombstoned = {r["publication_number"] for r in ST.not_found_keys(spark, sf_dir).collect() if not r["recovered"]}
    new = {r["publication_number"] for r in ST.new_rows_only(spark, sf_dir).collect() if r["kind"] == "patent"}
    assert recovered <= tombstoned
    assert recovered == tombstoned & new


def test_merge_hides_superseded_tombstones(spark, sf_dir):
    store = PatentStore(spark, scratch_path(spark, "store"), base=sf_dir)
    merged = {r["publication_number"]: r["kind"] for r in ingest.merge_new(read_table(spark, sf_dir, "captures"), store).collect()}
    current = store.current_patents()
    found = {r["publication_number"] for r in current.where("status <> '404'").select("publication_number").distinct().collect()}
    tombs = {r["publication_number"] for r in current.where("status = '404'").select("publication_number").distinct().collect()}
    assert not (found & tombs)
    assert {k for k, v in merged.items() if v == "patent"} == found
    assert {k for k, v in merged.items() if v == "tombstone"} == tombs


def test_range_export_rerun_skips_finished_ranges(spark, sf_dir):
    from patent_tables.plans import exports

    out = scratch_path(spark, "range-export")
    first = exports.export_pending_ranges(spark, sf_dir, out).collect()
    assert first
    local = out.removeprefix("file:")
    written = sorted(d for d in os.listdir(f"{local}/patent_datas") if d.startswith("range_from="))
    assert written
    again = exports.export_pending_ranges(spark, sf_dir, out).collect()
    assert again == []


def test_legacy_range_ingest_writes_range_store(spark, sf_dir):
    from pyspark.sql import functions as F

    from patent_tables.operators import seeds as SD

    us = read_table(spark, sf_dir, "us_numbers")
    share = SD.slice_seeds(SD.clean_us(us), 0, 10).select("pos", "publication_number").collect()
    keys = sorted({r["publication_number"] for r in share})
    # Pages of current keys relabelled to legacy keys: made-up input for the test.
    caps = read_table(spark, sf_dir, "captures").where(F.col("publication_number").startswith("US3000"))
    donors = [r["publication_number"] for r in caps.select("publication_number").distinct().orderBy("publication_number").limit(len(keys)).collect()]
    mapping = spark.createDataFrame(list(zip(donors, keys)), "publication_number STRING, legacy STRING")
    relabelled = caps.join(mapping, "publication_number").drop("publication_number").withColumnRenamed("legacy", "publication_number")
    store = PatentStore(spark, scratch_path(spark, "store"), base=sf_dir)
    got = ingest.ingest_legacy_range(us, relabelled, store, 0, 10)
    rows = {r["publication_number"]: r["pos"] for r in got.collect()}
    stored = {r["publication_number"] for r in spark.read.parquet(sf_dir + "/patent_datas.parquet").select("publication_number").collect()}
    resolved = {r["publication_number"]: r["outcome"] for r in pages.P.resolve_attempts(pages.P.with_outcome(pages.P.locate_pages(relabelled))).collect()}
    expected = {k for k in keys if resolved.get(k) == "ok" and k not in stored}
    assert set(rows) == expected and expected
    ranged = spark.read.parquet(f"{store.root}/range_from=0/range_to=10/patent_datas".replace("file:", ""))
    assert {r["source_db"] for r in ranged.where("batch_id > 0").collect()} == {"patent_data_US_0_10.db"}
    assert all(rows[k] == min(r["pos"] for r in share if r["publication_number"] == k) for k in rows)


def test_batch_report_matches_written_rows(spark, sf_dir):
    report = {(r["item"], r["measure"]): r["value"] for r in ingest.ingest_batch_report(spark, sf_dir).collect()}
    written = ingest.ingest_current_batch(spark, sf_dir).count()
    assert report[("patent_datas", "rows")] == written
    summary = {r["outcome"]: r for r in pages.run_summary(spark, sf_dir).collect()}
    rejected = sum(report.get((o, "captures"), 0) for o in ("fetch_error", "not_ready", "parse_error"))
    assert report[("quarantine", "rows")] == rejected
    assert set(o for o, m in report if m == "captures") <= set(summary)


def test_dutch_seed_csv_reader(spark):
    from patent_tables.operators import seeds as SD
    from patent_tables.sources.tables import read_seeds_nl

    # Made-up Dutch seed file: separator inside quotes, NL prefix, letter O, exponent.
    folder = tempfile.mkdtemp(prefix="seeds-")
    with open(f"{folder}/nl.csv", "w") as f:
        f.write('appln_id;appln_nr_original;applicant\n1;2000001;"Lid; Hinge BV"\n2;NL2000002;x\n3;2OOO003;x\n'
                "4;1e6;x\n5;2000001;x\n6; 2000005.0 ;x\n")
    nl = read_seeds_nl(spark, f"{folder}/nl.csv")
    rows = {r["line_no"]: r["applicant"] for r in nl.collect()}
    assert rows[2] == "Lid; Hinge BV" and sorted(rows) == [2, 3, 4, 5, 6, 7]
    keys = [r["publication_number"] for r in SD.clean_nl(nl).orderBy("pos").collect()]
    assert keys == ["NL2000001", "NL1000000", "NL2000005"]


def test_ingests_into_one_store_keep_each_others_rows(spark, sf_dir):
    tables = {n: read_table(spark, sf_dir, n) for n in ("keyed_numbers", "nl_numbers", "captures")}
    store = PatentStore(spark, scratch_path(spark, "two-ingests"))
    us = {r[0] for r in ingest.ingest_current(tables["keyed_numbers"], tables["captures"], store).select("publication_number").collect()}
    nl = {r[0] for r in ingest.ingest_nl(tables["nl_numbers"], tables["captures"], store).select("publication_number").collect()}
    rows = store.table("patent_datas").select("publication_number", "id").collect()
    assert us and nl and {r[0] for r in rows} == us | nl
    assert sorted(r["id"] for r in rows) == list(range(1, len(rows) + 1))
    # A named replay that finds nothing leaves nothing behind.
    none = tables["captures"].limit(0)
    assert ingest.ingest_nl(tables["nl_numbers"], none, store, batch_id=2).count() == 0
    assert {r[0] for r in store.table("patent_datas").select("publication_number").collect()} == us


def test_stream_takes_back_a_tombstone_as_the_batch_does(spark):
    # Made-up captures: not found on the third try, then a new run begins and fails once.
    page = "<html><head><title>Error 404</title></head></html>"
    day = lambda n: datetime.datetime(2025, 6, n, tzinfo=datetime.timezone.utc)
    rows = [(1, "US1", 3, day(1), page, None), (2, "US2", 3, day(1), page, None), (3, "US1", 1, day(2), page, None)]
    schema = "capture_id BIGINT, publication_number STRING, attempt INT, fetched_at TIMESTAMP, html STRING, error STRING"
    keyed = spark.createDataFrame([(2, "US1", "1"), (3, "US2", "2")], "line_no BIGINT, publication_number STRING, patent_num STRING")
    run = scratch_path(spark, "retract")
    streamed, batch = (PatentStore(spark, f"{run}/{name}") for name in ("streamed", "batch"))
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        got = S.ingest_stream(spark, f"{run}/landing", keyed, streamed, f"{run}/ck")
    ingest.ingest_current(keyed, spark.createDataFrame(rows, schema), batch)
    columns = [c for c in batch.table("patent_datas").columns if c != "id"]
    assert _keys(got) == [("US2", "tombstone")]
    assert _keys(streamed.table("patent_datas").select(columns)) == _keys(batch.table("patent_datas").select(columns))
