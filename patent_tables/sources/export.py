"""CSV export of stored tables, reading exports back, and reconciliation.

Exports are comma CSV with a header, ``id`` first and the stored column
order. Fields holding a comma, quote or line break are quoted with inner
quotes doubled; backslashes and edge spaces are written as they are; NULL is
an empty field. Fields may span lines, so exports are read back as
multi-line CSV, and every field comes back as text with empty fields as ''.
A table is written as many part files so that the write stays parallel;
multi-line and compressed files cannot be split on read, so many parts also
keep the read parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import with_chunks, with_position
from ..operators.store_views import STORE_LAYOUT, range_bounds

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def export_columns(name: str, df: DataFrame) -> list[str]:
    """Stored column order with ``id`` first, then any other columns of ``df``."""
    stored = list(STORE_LAYOUT.get(name, []))
    return stored + [c for c in df.columns if c not in stored]


def export_csv(df: DataFrame, path: str, compression: str | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV at ``path`` (a folder of part files)."""
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back: every column text, empty fields as ''."""
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return raw.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])


def read_export_typed(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an export back with the column types of the table it came from."""
    back = read_export(spark, path)
    return back.select(
        *[
            (F.col(f.name) if f.dataType.simpleString() == "string" else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in like.schema.fields
        ]
    )


def export_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame | None],
    out: str,
    compression: str | None = None,
) -> DataFrame:
    """Export each named table to ``<out>/<name>``, overwriting earlier exports.

    A table that is missing (``None``) or fails to write is reported
    ``failed`` and the others carry on. Returns one row per name with its
    status and, when written, the table's row count.
    """
    parts, failed = [], []
    for name, df in tables.items():
        if df is not None:
            try:
                export_csv(df.select(*export_columns(name, df)), f"{out}/{name}", compression)
            except Exception:  # one failing table must not stop the others
                df = None
        if df is None:
            failed.append(name)
            continue
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit("written").alias("status"), "rows"
            )
        )
    if failed:
        parts.append(
            spark.createDataFrame([(n,) for n in failed], "table_name STRING").select(
                "table_name",
                F.lit("failed").alias("status"),
                F.lit(None).cast("bigint").alias("rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def export_counts(spark: SparkSession, out: str, names: list[str]) -> DataFrame:
    """Records read back from each export, header excluded."""
    parts = [
        read_export(spark, f"{out}/{name}")
        .agg(F.count(F.lit(1)).alias("csv_records"))
        .select(F.lit(name).alias("table_name"), "csv_records")
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def reconcile(tables: dict[str, DataFrame], spark: SparkSession, out: str) -> DataFrame:
    """Table rows against export records: ``match``, ``mismatch`` or ``missing``."""
    rows = reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(n).alias("table_name"), "table_rows")
            for n, df in tables.items()
        ],
    )
    jvm = spark.sparkContext._jvm
    present = []
    for n in tables:
        p = jvm.org.apache.hadoop.fs.Path(f"{out}/{n}")
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(p):
            present.append(n)
    if present:
        counts = export_counts(spark, out, present)
        joined = rows.join(counts, "table_name", "left")
    else:
        joined = rows.withColumn("csv_records", F.lit(None).cast("bigint"))
    state = (
        F.when(F.col("csv_records").isNull(), F.lit("missing"))
        .when(F.col("csv_records") == F.col("table_rows"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select("table_name", "table_rows", "csv_records", state.alias("state"))


def pending_ranges(tables: dict[str, DataFrame], exports: DataFrame) -> DataFrame:
    """Legacy ranges present in the tables without a finished export of all
    four tables; one row per range and table with its row count."""
    lo, hi = range_bounds()
    counts = reduce(
        DataFrame.unionByName,
        [
            df.select(lo.alias("range_from"), hi.alias("range_to"), "source_db")
            .where(F.col("range_from").isNotNull())
            .groupBy("range_from", "range_to", "source_db")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(name))
            for name, df in tables.items()
        ],
    )
    ranges = counts.select("range_from", "range_to", "source_db").distinct()
    finished = (
        exports.where(F.col("status") == F.lit("done"))
        .where(F.col("table_name").isin(*tables.keys()))
        .groupBy("source_db")
        .agg(F.count_distinct("table_name").alias("_done"))
        .where(F.col("_done") == F.lit(len(tables)))
        .select("source_db")
    )
    todo = ranges.join(finished, "source_db", "left_anti")
    names = F.array(*[F.lit(n) for n in tables])
    grid = todo.select("range_from", "range_to", "source_db", F.explode(names).alias("table_name"))
    return grid.join(
        counts.select("range_from", "range_to", "table_name", "rows"),
        ["range_from", "range_to", "table_name"],
        "left",
    ).select(
        "range_from", "range_to", "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "source_db"
    )


def write_range_exports(
    tables: dict[str, DataFrame], todo: DataFrame, out: str, compression: str = "gzip"
) -> None:
    """Write one compressed CSV set per unfinished range and table, under
    ``<out>/<table>/range_from=<lo>/range_to=<hi>``; finished ranges are not touched."""
    lo, hi = range_bounds()
    for name, df in tables.items():
        wanted = todo.where(F.col("table_name") == F.lit(name)).select("range_from", "range_to")
        rows = df.withColumn("range_from", lo).withColumn("range_to", hi).join(
            wanted, ["range_from", "range_to"], "left_semi"
        )
        cols = export_columns(name, df.drop("range_from", "range_to"))
        (
            rows.select(*cols, "range_from", "range_to")
            .repartition("range_from", "range_to")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**CSV_WRITE_OPTIONS)
            .option("compression", compression)
            .partitionBy("range_from", "range_to")
            .csv(f"{out}/{name}")
        )


def chunk_manifest(df: DataFrame, rows: int = 5000, order: str = "line_no") -> DataFrame:
    """``ceil(n / rows)`` consecutive chunks in ``order``: first and last
    value and size of each, without writing anything."""
    positioned = with_chunks(with_position(df.select(order), [order], "_pos"), rows, "_pos", "chunk")
    return _manifest(positioned, order)


def _manifest(positioned: DataFrame, order: str) -> DataFrame:
    return positioned.groupBy("chunk").agg(
        F.min(order).alias("first_line_no"),
        F.max(order).alias("last_line_no"),
        F.count(F.lit(1)).alias("lines"),
    )


def split_chunks(df: DataFrame, out: str, rows: int = 5000, order: str = "line_no") -> DataFrame:
    """Split ``df`` in ``order`` into consecutive CSV files of ``rows`` lines,
    numbered from 1, each with a header; returns the chunk manifest.

    A chunk is at most ``rows`` lines, so gathering one into a single task to
    write it as one file is bounded.
    """
    positioned = with_chunks(with_position(df, [order], "_pos"), rows, "_pos", "chunk")
    (
        positioned.repartition("chunk")
        .sortWithinPartitions("chunk", "_pos")
        .select(*df.columns, "chunk")
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("chunk")
        .csv(out)
    )
    return _manifest(positioned, order)
