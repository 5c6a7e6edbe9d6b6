"""Several runs that write to one store at the same time."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from patent_tables.operators.store_views import STORE_LAYOUT
from patent_tables.plans import ingest, store
from patent_tables.session import scratch_path
from patent_tables.sources.store import PatentStore
from patent_tables.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_workers_together_equal_one_ingest(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = ingest.ingest_parallel_workers(spark, path).collect()
    single = PatentStore(spark, scratch_path(spark, "single"), base=path)
    keyed, captures = (read_table(spark, path, name) for name in ("keyed_numbers", "captures"))
    one = ingest.ingest_current(keyed, captures, single)
    assert sorted((r.publication_number, r.kind) for r in got) == rows(one)
    assert {r.patent_rows for r in got} == {1} and len({r.worker for r in got}) > 1
    for name, column in (("patent_citations", "backward_rows"), ("non_patent_citations", "literature_rows")):
        expected = dict(single.read_written(name).groupBy("publication_number").count().collect())
        assert {r.publication_number: r[column] for r in got if r[column]} == expected


def test_parallel_batches_keep_all_rows_and_unique_ids(spark, sf_dir):
    target = PatentStore(spark, scratch_path(spark, "parallel"), base=sf_dir)
    keyed, captures = (read_table(spark, sf_dir, name) for name in ("keyed_numbers", "captures"))
    before = {name: target.base_table(name) for name in STORE_LAYOUT}
    written = ingest.ingest_parallel(keyed, captures, target, workers=3)
    assert written.select("batch_id").distinct().count() == 3
    for name in STORE_LAYOUT:
        after = target.table(name)
        assert after.count() == after.select("id").distinct().count() > before[name].count()
        assert before[name].exceptAll(after).count() == 0


def test_each_claim_and_id_is_given_out_once(spark):
    root = scratch_path(spark, "claims")
    with ThreadPoolExecutor(8) as pool:
        numbers = list(pool.map(lambda _: PatentStore(spark, root).next_batch(), range(24)))
        assert sorted(numbers) == list(range(1, 25))
        sizes = {name: 5 for name in STORE_LAYOUT}
        starts = list(pool.map(lambda n: PatentStore(spark, root).reserve_ids(sizes, n), numbers))
    assert sorted(s["patent_datas"] for s in starts) == list(range(1, 121, 5))
    # A replay right after its own reservation takes the same ids.
    last = max(starts, key=lambda s: s["patent_datas"])
    assert PatentStore(spark, root).reserve_ids(sizes, numbers[starts.index(last)]) == last
