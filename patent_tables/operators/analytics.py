"""Analyses of the stored citation graph.

Rows equal in every column but ``id`` are one citation stored twice, so the
counts here deduplicate them first. The cited number of a row is the stored
number with its origin marker and all white space removed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import PLACEHOLDER, cited_number, digits_int, py_strip
from ..session import materialize
from .frontier import KEY, NOT_FOUND_STATUS
from .store_views import iso_date, non_placeholder


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per stored citation, ignoring the insertion id."""
    return df.drop("id").distinct()


def cited_edges(citations: DataFrame) -> DataFrame:
    """(publication_number, cited) of non-placeholder rows with a number."""
    rows = citations.where(
        F.col("patent_citation").isNotNull() & (F.col("patent_citation") != F.lit(PLACEHOLDER))
    )
    return rows.select(KEY, cited_number("patent_citation").alias("cited"))


def most_cited(citations: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` cited numbers by distinct citing patents (ties by number)."""
    counts = (
        cited_edges(citations)
        .distinct()
        .groupBy("cited")
        .agg(F.count(F.lit(1)).alias("citing_patents"))
    )
    best = counts.orderBy(F.col("citing_patents").desc(), F.col("cited").asc()).limit(top)
    # The window runs over at most ``top`` rows.
    rank = F.row_number().over(Window.orderBy(F.col("citing_patents").desc(), F.col("cited").asc()))
    return best.select(
        rank.cast("int").alias("rank"), F.col("cited").alias("cited_number"), "citing_patents"
    )


def origin_share(citations: DataFrame) -> DataFrame:
    """Backward citations per patent by origin, and the examiner share."""
    rows = distinct_rows(citations.where(
        F.col("patent_citation").isNull() | (F.col("patent_citation") != F.lit(PLACEHOLDER))
    ))
    origin = F.col("cited_by")
    agg = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("citations"),
        F.count(F.when(origin == F.lit("examiner"), F.lit(1))).alias("examiner"),
        F.count(F.when(origin == F.lit("third_party"), F.lit(1))).alias("third_party"),
        F.count(F.when(origin == F.lit("family_to_family"), F.lit(1))).alias("family_to_family"),
        F.count(
            F.when(
                ~F.coalesce(origin.isin("examiner", "third_party", "family_to_family"), F.lit(False)),
                F.lit(1),
            )
        ).alias("unmarked"),
    )
    return agg.withColumn("examiner_share", F.col("examiner") / F.col("citations"))


def assignee_counts(backward: DataFrame, forward: DataFrame) -> DataFrame:
    """Backward and forward rows per assignee (edge white space removed), and
    distinct citing patents over both tables."""

    def named(df, side):
        a = py_strip("assignee")
        return (
            distinct_rows(df)
            .select(KEY, a.alias("assignee"))
            .where(F.col("assignee").isNotNull() & ~F.col("assignee").isin("", PLACEHOLDER))
            .withColumn("side", F.lit(side))
        )

    both = named(backward, "backward").unionByName(named(forward, "forward"))
    return both.groupBy("assignee").agg(
        F.count(F.when(F.col("side") == F.lit("backward"), F.lit(1))).alias("backward_rows"),
        F.count(F.when(F.col("side") == F.lit("forward"), F.lit(1))).alias("forward_rows"),
        F.count_distinct(KEY).alias("patents"),
    )


def count_consistency(patents: DataFrame, backward: DataFrame, forward: DataFrame) -> DataFrame:
    """Announced totals of each found patent against its stored citation rows."""
    good = patents.where(F.col("status") != F.lit(NOT_FOUND_STATUS))
    first = good.groupBy(KEY).agg(
        F.min(F.struct("id", "total_patent_citations", "total_cited_by")).alias("r")
    )

    def stored(df, name):
        return (
            distinct_rows(non_placeholder(df))
            .groupBy(KEY)
            .agg(F.count(F.lit(1)).alias(name))
        )

    return (
        first.join(stored(backward, "stored_backward"), KEY, "left")
        .join(stored(forward, "stored_forward"), KEY, "left")
        .select(
            KEY,
            digits_int(F.col("r.total_patent_citations")).alias("claimed_backward"),
            F.coalesce(F.col("stored_backward"), F.lit(0)).cast("bigint").alias("stored_backward"),
            digits_int(F.col("r.total_cited_by")).alias("claimed_forward"),
            F.coalesce(F.col("stored_forward"), F.lit(0)).cast("bigint").alias("stored_forward"),
        )
    )


def approx_distinct_cited(citations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct cited numbers per source database."""
    rows = citations.where(
        F.col("patent_citation").isNotNull() & (F.col("patent_citation") != F.lit(PLACEHOLDER))
    )
    return rows.groupBy("source_db").agg(
        F.approx_count_distinct(cited_number("patent_citation"), rsd)
        .cast("double")
        .alias("distinct_cited")
    )


def citations_per_patent_quantiles(
    citations: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of backward citations per key (rank error about
    1/accuracy); a key with only a placeholder row counts 0."""
    real = F.col("patent_citation").isNull() | (F.col("patent_citation") != F.lit(PLACEHOLDER))
    per_key = citations.groupBy(KEY).agg(F.count(F.when(real, F.lit(1))).alias("c"))
    est = per_key.agg(F.percentile_approx("c", list(qs), accuracy).alias("v"))
    rows = F.array(
        *[
            F.struct(F.lit(float(q)).alias("q"), F.get(F.col("v"), i).cast("double").alias("citations"))
            for i, q in enumerate(qs)
        ]
    )
    return est.select(F.explode(rows).alias("z")).select("z.q", "z.citations")


def pagerank(
    citations: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-5,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank of the citation graph (edges citing -> cited, distinct, no
    self-loops; nodes without out-edges spread their rank evenly).

    Each iteration is one join of the edge list with the ranks and one
    aggregate by target, so a much-cited node is combined map-side. Ranks are
    written to the work folder every few iterations to cut the lineage. The
    loop stops when no rank moves by more than ``tol`` of its value, which
    leaves each rank well within 1% of the fixed point. Each round shrinks the
    changes by ``damping`` at least, so it always gets there.
    """
    edges_all = cited_edges(citations).select(F.col(KEY).alias("src"), F.col("cited").alias("dst"))
    nodes = (
        edges_all.select(F.col("src").alias("node"))
        .unionByName(edges_all.select(F.col("dst").alias("node")))
        .distinct()
    )
    edges = edges_all.where(F.col("src") != F.col("dst")).distinct()
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = materialize(
        edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")),
        "pagerank-edges",
    )
    has_out = out_deg.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = materialize(
        nodes.join(has_out, "node", "left").select(
            "node", F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out")
        ),
        "pagerank-nodes",
    )
    stats = nodes.agg(F.count(F.lit(1)), F.count(F.when(~F.col("has_out"), F.lit(1)))).first()
    n = stats[0]
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("pagerank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("r"))
    dangling = stats[1] / n
    cached = None
    for i in count():
        contrib = (
            weighted.join(ranks.select(F.col("node").alias("src"), "r"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("r") * F.col("w")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node",
            "has_out",
            F.col("r").alias("old"),
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("r"),
        )
        if (i + 1) % checkpoint_every == 0:
            new = materialize(new, "pagerank-ranks")
        else:
            new = new.cache()
        step = new.agg(
            F.max(F.abs(F.col("r") - F.col("old")) / F.col("r")),
            F.sum(F.when(~F.col("has_out"), F.col("r"))),
        ).first()
        if cached is not None:
            cached.unpersist()
        cached = new if new.is_cached else None
        ranks = new.drop("old")
        dangling = step[1] or 0.0
        if step[0] < tol:
            break
    return ranks.select("node", F.col("r").alias("pagerank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's connected component (edges undirected).

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which converge in
    O(log^2 n) rounds; each step is one aggregate and one join, and each
    round is written to the work folder. ``edges`` has columns ``a``, ``b``.
    """
    given = materialize(
        edges.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct(), "component-edges"
    )
    nodes = given.select(F.col("u").alias("node")).unionByName(given.select(F.col("v").alias("node"))).distinct()
    cur = given.where("u != v")

    def large_star(e):
        both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return (
            both.join(m, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        )

    def small_star(e):
        directed = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        m = directed.groupBy("u").agg(F.min("v").alias("m"))
        to_min = directed.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return to_min.unionByName(m.select("u", F.col("m").alias("v")))

    def normal(e):
        return (
            e.where(F.col("u") != F.col("v"))
            .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .distinct()
        )

    def fingerprint(e):
        # Edge count and two independent hash sums of the (deduplicated) edge
        # set: equal fingerprints mean the round changed nothing.
        return tuple(
            e.agg(
                F.count(F.lit(1)),
                F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                F.sum(F.hash("v", "u").cast("decimal(38,0)")),
            ).first()
        )

    seen = fingerprint(cur)
    while True:
        nxt = materialize(normal(small_star(normal(large_star(cur)))), "components")
        now = fingerprint(nxt)
        # Fingerprints decide cheaply; an exact comparison confirms the end.
        done = now == seen and nxt.exceptAll(cur).limit(1).count() == 0
        cur, seen = nxt, now
        if done:
            break
    # Converged: every component is a star around its smallest node.
    label = cur.groupBy("v").agg(F.min("u").alias("component")).withColumnRenamed("v", "node")
    roots = cur.select(F.col("u").alias("node"), F.col("u").alias("component"))
    labels = label.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def citation_graph_edges(backward: DataFrame, forward: DataFrame) -> DataFrame:
    """Undirected links from both citation tables: key and cited number."""
    parts = [cited_edges(df) for df in (backward, forward)]
    both = parts[0].unionByName(parts[1])
    return both.select(F.col(KEY).alias("a"), F.col("cited").alias("b"))


def citation_date_span(backward: DataFrame, forward: DataFrame) -> DataFrame:
    """Earliest and latest valid citation date of each patent, per direction.

    Only ``YYYY-MM-DD`` texts naming a real day count; placeholder rows and
    unparseable dates are left out, so a side without dates is NULL.
    """

    def span(df, side):
        dated = non_placeholder(df).select(KEY, iso_date("publication_date").alias("d"))
        return dated.groupBy(KEY).agg(
            F.min("d").alias(f"{side}_first"), F.max("d").alias(f"{side}_last")
        )

    return span(backward, "backward").join(span(forward, "forward"), KEY, "full_outer")
