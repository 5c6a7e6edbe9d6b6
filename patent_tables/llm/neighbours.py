"""Rows paired with the row that follows them in descending id order.

Used to compare documents with their neighbours without a global window: the
ids are cut into ranges at existing ids, each range is sorted in one task, and
the row that follows a range's last row travels with it as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranges_with_next(rows: DataFrame, id: str, tie: str) -> DataFrame:
    """``rows`` in sorted partitions, with columns ``_range`` and ``_extra``.

    Within a range, rows come in descending order of ``id``, then of ``tie``,
    and the last one, marked ``_extra``, is the row that follows the range: the
    first of the next range or, after the smallest id, the largest. A null id
    is smaller than all others. An empty table gives no rows.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Several ranges to a partition, so that hashing deals them out evenly.
    ranges = 4 * partitions
    key = F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63)))
    found = rows.agg(
        F.max(key), F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 10 * ranges)
    ).first()
    cuts = sorted(set(found[1] or ()) - {found[0]})
    bounds = F.lit(cuts) if cuts else F.array().cast("array<bigint>")
    # Range r holds the ids above r cuts, so the last cut below it is the next id.
    own = F.size(F.filter(bounds, lambda c: c < key))
    after = F.when(key == found[0], F.lit(0)).when(F.array_contains(bounds, key), own + 1)
    place = lambda r, extra: F.struct(r.alias("range"), F.lit(extra).alias("extra"))
    places = F.filter(F.array(place(own, False), place(after, True)), lambda x: x["range"].isNotNull())
    dealt = rows.select("*", F.explode(places).alias("_to"))
    return (
        dealt.select(*rows.columns, F.col("_to.range").alias("_range"), F.col("_to.extra").alias("_extra"))
        .repartition(partitions, "_range")
        .sortWithinPartitions("_range", "_extra", F.col(id).desc_nulls_last(), F.col(tie).desc_nulls_last())
    )
