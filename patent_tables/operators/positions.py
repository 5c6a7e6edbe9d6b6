"""Row positions, worker shards, export ids and fixed-size chunks.

Numbering rows 0..n-1 in a total order is done without a window over the
whole table (which Spark would run in one task):

1. range-partition on the order and sort inside each partition;
2. ``monotonically_increasing_id`` then holds the partition number in its
   upper bits and the row's rank inside the partition in its lower bits;
3. that is written once to the work folder, so the numbering is fixed even
   if a task is retried or the partitioning would be re-planned;
4. per-partition row counts (one row per partition, so bounded by the
   partition count) give each partition its starting offset, which is
   broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_LOW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _as_cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(
    df: DataFrame, order: list, name: str = "pos", start: int = 0, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the row's position in ``order``, from ``start`` without gaps.

    ``order`` must be total (break ties explicitly), otherwise positions of
    tied rows are arbitrary. Columns may be names or sort expressions such as
    ``F.col('year').desc_nulls_last()``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _as_cols(order)
    ranked = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    fixed = materialize(ranked, "positions")
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOW_BITS)
    fixed = fixed.withColumn("_part", part).withColumn("_local", local)
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a window over it runs on a table of at most n rows.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        fixed.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(start))
        .drop("_mid", "_part", "_local", "_offset")
    )


def number_in_place(df: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name``: each row's number within its ``group``, from 0 without gaps.

    Rows keep their place, so wide rows are never shuffled or sorted. In every
    partition the rows of one group must follow each other, as they do in a
    union of one part per group.
    """
    fixed = materialize(df.withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    fixed = fixed.withColumn("_part", F.shiftright("_mid", _LOW_BITS))
    sizes = fixed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset")
    )
    return (
        fixed.join(F.broadcast(offsets), [group, "_part"])
        .withColumn(name, F.col("_mid") + F.col("_offset"))
        .drop("_mid", "_part", "_offset")
    )


def assign_shards(df: DataFrame, n: int = 4, pos: str = "pos", name: str = "shard") -> DataFrame:
    """Label each positioned row with the worker shard ``pos mod n``."""
    if n < 1:
        raise ValueError("shard count must be positive")
    return df.withColumn(name, F.pmod(F.col(pos), F.lit(n)).cast("int"))


def with_ids(df: DataFrame, order: list, start: int = 1, name: str = "export_id") -> DataFrame:
    """Gap-free ids from ``start`` in ``order``, as an autoincrement counter gives."""
    return with_position(df, order, name=name, start=start)


def with_chunks(df: DataFrame, rows: int = 5000, pos: str = "pos", name: str = "chunk") -> DataFrame:
    """Chunk number ``pos div rows + 1`` of each positioned row."""
    if rows < 1:
        raise ValueError("chunk size must be positive")
    return df.withColumn(name, (F.floor(F.col(pos) / F.lit(rows)) + 1).cast("int"))


def slice_positions(df: DataFrame, lo: int, hi: int, pos: str = "pos") -> DataFrame:
    """Rows whose position lies in ``[lo, hi)``."""
    if lo < 0 or hi < 0 or hi < lo:
        raise ValueError(f"bad slice [{lo}, {hi})")
    return df.where((F.col(pos) >= F.lit(lo)) & (F.col(pos) < F.lit(hi)))
