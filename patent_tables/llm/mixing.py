"""Mixing a collection to target weights by iterative proportional fitting.

The tokens of every combination of source, language and topic are summed
first; from then on only these sums are handled. Raking scales them in turn to
the target of each source, of each language and of each topic, until all three
agree. A text's ratio of new to old weight is how often it is in the mix on
average: below one it is sampled, above one it is repeated.
Only DataFrame functions are used, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .columns import unused_prefix

# What a topic's texts mention, by regular expression.
TOPICS = {
    "legal": r"(?i)licen[cs]e|copyright|rights reserved",
    "technical": r"://| = |[{}]",
    "tabular": r" \| ",
}
OTHER = "general"


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The topic whose expression matches most often; on a tie the last by name, without matches ``general``."""
    counts = [
        F.struct(F.coalesce(F.regexp_count(text, F.lit(p)), F.lit(0)).alias("n"), F.lit(name).alias("name"))
        for name, p in topics.items()
    ]
    return F.greatest(*counts, F.struct(F.lit(0).alias("n"), F.lit("￿").alias("name")))["name"]


def token_estimate(text: Column, bytes_per_token: float = 4.0) -> Column:
    """Tokens of a text as its UTF-8 bytes over the usual bytes per token; null texts have none."""
    return F.coalesce(F.ceil(F.octet_length(text) / F.lit(bytes_per_token)), F.lit(0)).cast("long")


def tempered_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """``margin, target``: shares flattened by ``power`` (1 keeps them, 0 makes them equal), as tokens."""
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    flat = F.pow(F.col("tokens"), F.lit(power))
    total, scale = sums.agg(F.sum("tokens"), F.sum(flat)).first()
    return sums.select(margin, (flat * F.lit(float(total or 0)) / F.lit(float(scale or 1))).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3) -> DataFrame:
    """``cells`` with the ``weight`` that meets all targets within the relative ``tolerance``.

    ``targets`` has a table of ``margin, target`` for each margin; the targets
    of all margins have the same sum. Cells without tokens stay at weight 0.
    Targets that no weights can meet together, as when a language has a single
    source and the two ask for different totals, are met as closely as the
    rounds bring them: raking ends once a round is no better than the last.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    worst = None
    while True:
        cells = cells.withColumn("change", F.lit(0.0))
        for margin, target in targets.items():
            ratio = (
                cells.groupBy(margin)
                .agg(F.sum("weight").alias("sum"))
                .where("sum > 0")
                .join(target, margin)
                .select(margin, (F.col("target") / F.col("sum")).alias("ratio"))
            )
            by = F.coalesce("ratio", F.lit(1.0))
            cells = cells.join(ratio, margin, "left").select(
                *(c for c in cells.columns if c not in ("weight", "change")),
                (F.col("weight") * by).alias("weight"),
                F.greatest("change", F.abs(by - 1)).alias("change"),
            )
        cells = materialize(cells, "raked")
        now = cells.agg(F.max("change")).first()[0] or 0.0
        if now <= tolerance or (worst is not None and now > 0.99 * worst):
            return cells.drop("change")
        worst = now


def mix(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    lang: str = "lang",
    power: float = 0.8,
    seed: int = 42,
    topics: dict[str, str] = TOPICS,
) -> DataFrame:
    """``docs`` with ``topic``, ``tokens``, ``probability``, ``weight``, ``sampled`` and ``copies``.

    The targets are the shares of each source, language and topic, tempered by
    ``power``: large ones shrink, small ones grow. ``copies`` says how often a
    text is in the mix: the whole part of its ratio of new to old weight, and
    once more with the rest as probability. The draw is a hash of id and text,
    so that a rerun gives the same mix. ``sampled`` texts have a copy at least;
    ``probability`` is the chance of that, and ``weight`` the average number of
    copies of a sampled text. Null and empty labels count as one. Columns of
    the same names are replaced.
    """
    own = unused_prefix(docs)
    labels = {
        f"{own}source": F.coalesce(F.col(source).cast("string"), F.lit("")),
        f"{own}lang": F.coalesce(F.col(lang).cast("string"), F.lit("")),
        f"{own}topic": F.regexp_replace(topic_of(F.col(text), topics), "￿", OTHER),
    }
    rows = docs.withColumns(labels | {f"{own}tokens": token_estimate(F.col(text))})
    cells = materialize(rows.groupBy(*labels).agg(F.sum(f"{own}tokens").alias("tokens")), "cells")
    raked = rake(cells, {margin: tempered_shares(cells, margin, power) for margin in labels})
    ratio = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0)
    factors = raked.select(*labels, ratio.alias(f"{own}ratio"))
    chance = F.least(f"{own}ratio", F.lit(1.0))
    draw = F.pmod(F.xxhash64(F.col(id), F.col(text), F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    whole = F.floor(f"{own}ratio")
    copies = whole + (draw < F.col(f"{own}ratio") - whole).cast("long")
    new = {
        "topic": F.col(f"{own}topic"),
        "tokens": F.col(f"{own}tokens"),
        "probability": chance,
        "weight": F.col(f"{own}ratio") / chance,
        "sampled": copies > 0,
        "copies": copies,
    }
    return rows.join(factors, list(labels)).select(
        *(c for c in docs.columns if c not in new), *(value.alias(name) for name, value in new.items())
    )
