"""Citation-graph analyses and estimates against brute-force computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from patent_tables.functions.text import PY_WHITESPACE
from patent_tables.plans import store

MARKS = "*†‡"


def _cited(s: str) -> str:
    return s.translate({ord(c): None for c in MARKS + PY_WHITESPACE})


def _edges(folder: str, table: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/{table}.parquet", columns=["publication_number", "patent_citation", "source_db"])
    df = df[df.patent_citation.notna() & (df.patent_citation != "0")]
    return df.assign(cited=df.patent_citation.map(_cited))


def exact_pagerank(edges: pd.DataFrame, d: float = 0.85) -> dict:
    nodes = sorted(set(edges.publication_number) | set(edges.cited))
    idx = {n: i for i, n in enumerate(nodes)}
    e = edges[edges.publication_number != edges.cited][["publication_number", "cited"]].drop_duplicates()
    n = len(nodes)
    src = e.publication_number.map(idx).to_numpy()
    dst = e.cited.map(idx).to_numpy()
    outdeg = np.bincount(src, minlength=n)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.bincount(dst, weights=r[src] / outdeg[src], minlength=n)
        dangling = r[outdeg == 0].sum()
        new = (1 - d) / n + d * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    return dict(zip(nodes, r))


def union_find_components(pairs) -> dict:
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_pagerank_within_one_percent(spark, sf_dir):
    exact = exact_pagerank(_edges(sf_dir, "patent_citations"))
    got = {r["node"]: r["pagerank"] for r in store.citation_pagerank(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    worst = max(abs(got[k] - v) / v for k, v in exact.items())
    assert worst < 0.01
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_components_match_union_find(spark, sf_dir):
    edges = pd.concat([_edges(sf_dir, "patent_citations"), _edges(sf_dir, "data_cited_by")])
    expected = union_find_components(zip(edges.publication_number, edges.cited))
    got = {r["node"]: r["component"] for r in store.citation_components(spark, sf_dir).collect()}
    assert got == expected


def test_components_long_chain(spark):
    from patent_tables.operators.analytics import connected_components

    # A made-up chain of 200 nodes plus a separate pair; labels sort as text.
    names = [f"N{i:04d}" for i in range(200)]
    pairs = list(zip(names[1:], names[:-1])) + [("X2", "X1")]
    df = spark.createDataFrame(pairs, "a STRING, b STRING")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find_components(pairs)


def test_distinct_cited_within_five_percent(spark, sf_dir):
    edges = _edges(sf_dir, "patent_citations")
    exact = edges.groupby("source_db").cited.nunique().to_dict()
    got = {r["source_db"]: r["distinct_cited"] for r in store.approx_distinct_cited(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_rank_error(spark, sf_dir):
    df = pd.read_parquet(f"{sf_dir}/patent_citations.parquet", columns=["publication_number", "patent_citation"])
    real = df.patent_citation.isna() | (df.patent_citation != "0")
    c = real.groupby(df.publication_number).sum().sort_values().to_numpy()
    n = len(c)
    got = {r["q"]: r["citations"] for r in store.approx_citations_per_patent_quantiles(spark, sf_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        lo = np.searchsorted(c, v, side="left")
        hi = np.searchsorted(c, v, side="right")
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("parts", [1, 3])
def test_positions_do_not_depend_on_partitioning(spark, sf_dir, parts):
    from patent_tables.operators.positions import with_position

    keyed = spark.read.parquet(f"{sf_dir}/keyed_numbers.parquet").repartition(parts)
    got = with_position(keyed, ["line_no"], "pos", partitions=parts + 2).select("line_no", "pos").toPandas()
    got = got.sort_values("line_no").reset_index(drop=True)
    assert list(got.pos) == list(range(len(got)))
