"""Resume logic: which keys are stored, done or pending, and what to fetch next.

Membership tests are anti- and semi-joins against distinct key sets (never
``NOT IN``, which one NULL would empty). Key sets are built with aggregates
that combine map-side, so a key stored many times does not skew them; the
join strategy (broadcast or sort-merge) is left to the optimizer, which
measures the key set at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .positions import assign_shards, with_position
from .seeds import page_urls

NOT_FOUND_STATUS = "404"
KEY = "publication_number"


def stored_keys(patents: DataFrame) -> DataFrame:
    """Every key with any stored row."""
    return patents.select(KEY).distinct()


def done_keys(patents: DataFrame) -> DataFrame:
    """Keys with at least one stored row that is not a tombstone; ``good_rows``
    counts those rows."""
    return (
        patents.where(F.col("status") != F.lit(NOT_FOUND_STATUS))
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("good_rows"))
    )


def not_found_keys(patents: DataFrame) -> DataFrame:
    """Keys with a tombstone; ``recovered`` if they also have another row."""
    is_404 = F.col("status") == F.lit(NOT_FOUND_STATUS)
    return (
        patents.groupBy(KEY)
        .agg(
            F.count(F.when(is_404, F.lit(1))).alias("tombstones"),
            F.max(F.coalesce(~is_404, F.lit(True))).alias("recovered"),
        )
        .where(F.col("tombstones") > 0)
    )


def done_key_set(patents: DataFrame, strict: bool = False) -> DataFrame:
    """Keys that need no new fetch.

    Default: any non-tombstone row means done. ``strict``: stored keys minus
    keys with any tombstone, so a recovered key stays pending.
    """
    if not strict:
        return patents.where(F.col("status") != F.lit(NOT_FOUND_STATUS)).select(KEY).distinct()
    has_404 = F.max(F.coalesce(F.col("status") == F.lit(NOT_FOUND_STATUS), F.lit(False)))
    return patents.groupBy(KEY).agg(has_404.alias("_t")).where(~F.col("_t")).select(KEY)


def pending_lines(keyed: DataFrame, patents: DataFrame, strict: bool = False) -> DataFrame:
    """Seed lines still to fetch: non-NULL keys that are not done (exact match)."""
    return (
        keyed.where(F.col(KEY).isNotNull())
        .join(done_key_set(patents, strict), KEY, "left_anti")
    )


def skip_existing(cleaned: DataFrame, patents: DataFrame) -> DataFrame:
    """Legacy resume: drop seeds with any stored row, tombstones included."""
    return cleaned.join(stored_keys(patents), KEY, "left_anti")


def worklist(
    keyed: DataFrame, patents: DataFrame, base: str, shards: int = 4
) -> DataFrame:
    """Pending lines with a gap-free position in file order, shard and address.

    One snapshot of the pending set is numbered and sharded once, so every
    pending line lands in exactly one shard.
    """
    pending = pending_lines(keyed, patents).select("line_no", KEY)
    positioned = with_position(pending, ["line_no"], "pos")
    sharded = assign_shards(positioned, shards)
    return page_urls(sharded, base).select("line_no", KEY, "pos", "shard", "url")


def frontier_counts(keyed: DataFrame, worklist_df: DataFrame, shards: int = 4) -> DataFrame:
    """Pending lines per shard (every shard listed), a NULL-shard total row,
    and the count of all seed lines on every row; one aggregate, no join."""
    lines = keyed.select(F.lit(True).alias("_line"), F.lit(None).cast("int").alias("shard"))
    pend = worklist_df.select(F.lit(False).alias("_line"), F.col("shard").cast("int"))
    both = lines.unionByName(pend)
    is_pending = ~F.col("_line")
    counts = both.agg(
        F.count(F.when(F.col("_line"), F.lit(1))).alias("all_lines"),
        F.array(
            *[
                F.struct(
                    F.lit(i).cast("int").alias("shard"),
                    F.count(F.when(is_pending & (F.col("shard") == F.lit(i)), F.lit(1))).alias("pending"),
                )
                for i in range(shards)
            ],
            F.struct(
                F.lit(None).cast("int").alias("shard"),
                F.count(F.when(is_pending, F.lit(1))).alias("pending"),
            ),
        ).alias("_rows"),
    )
    return counts.select(F.explode("_rows").alias("r"), "all_lines").select(
        "r.shard", "r.pending", "all_lines"
    )


def attach_pages(pending: DataFrame, captures: DataFrame) -> DataFrame:
    """Each pending line with each distinct capture of its key; a line with
    no capture keeps one row with NULL capture.

    Written as an inner join plus the lines without captures rather than a
    left outer join: a key with a great many captures is then on a side the
    adaptive skew handling may split.
    """
    caps = captures.select(KEY, "capture_id", "attempt").dropDuplicates(["capture_id"])
    lines = pending.select("line_no", KEY)
    paired = lines.join(caps, KEY, "inner")
    alone = lines.join(caps.select(KEY), KEY, "left_anti").select(
        "line_no", KEY, F.lit(None).cast("bigint").alias("capture_id"), F.lit(None).cast("int").alias("attempt")
    )
    return paired.select("line_no", KEY, "capture_id", "attempt").unionByName(alone)


def new_rows_only(resolved: DataFrame, patents: DataFrame) -> DataFrame:
    """Resolved keys the store does not yet hold.

    ``patent``: resolved ok and no stored non-tombstone row. ``tombstone``:
    resolved not found, no stored non-tombstone row and no stored tombstone.
    """
    done = done_key_set(patents)
    tombs = patents.where(F.col("status") == F.lit(NOT_FOUND_STATUS)).select(KEY).distinct()
    fresh = resolved.where(F.col("outcome").isin("ok", "not_found")).join(done, KEY, "left_anti")
    found = fresh.where(F.col("outcome") == F.lit("ok")).select(KEY, F.lit("patent").alias("kind"))
    missing = (
        fresh.where(F.col("outcome") == F.lit("not_found"))
        .join(tombs, KEY, "left_anti")
        .select(KEY, F.lit("tombstone").alias("kind"))
    )
    return found.unionByName(missing)
