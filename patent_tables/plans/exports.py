"""Jobs that write: store declaration, range layout, CSV exports, seed chunks.

Output goes to a new folder under the session's work root for each run; the
returned DataFrames are read back from what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.store_views import range_bounds
from ..session import materialize, scratch_path
from ..sources import export as X
from ..sources.store import PatentStore
from ..sources.tables import STORED_TABLES, read_table


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _stored(spark: SparkSession, folder: str, names=STORED_TABLES) -> dict[str, DataFrame | None]:
    out = {}
    for n in names:
        path = f"{folder.rstrip('/')}/{n}.parquet"
        try:
            out[n] = spark.read.parquet(path) if _exists(spark, path) else None
        except AnalysisException:  # there, but no table
            out[n] = None
    return out


def create_store(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the four tables in a new store over the given tables; the
    given rows are read through the store and never rewritten."""
    store = PatentStore(spark, scratch_path(spark, "store"), base=folder)
    return store.create()


def partition_store_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite legacy range rows of the four tables partitioned by
    ``range_from``/``range_to``; rows per table and range, read back."""
    out = scratch_path(spark, "ranges")
    lo, hi = range_bounds()
    parts = []
    for name, df in _stored(spark, folder).items():
        ranged = df.withColumn("range_from", lo).withColumn("range_to", hi).where(
            F.col("range_from").isNotNull()
        )
        (
            ranged.hint("rebalance", "range_from", "range_to")  # a large range may take several tasks
            .write.mode("overwrite")
            .partitionBy("range_from", "range_to")
            .parquet(f"{out}/{name}")
        )
        back = spark.read.schema(ranged.schema).parquet(f"{out}/{name}")
        parts.append(
            back.groupBy("range_from", "range_to")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(name).alias("table_name"),
                F.col("range_from").cast("bigint"),
                F.col("range_to").cast("bigint"),
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def export_csv(spark: SparkSession, folder: str, compression: str | None = None) -> DataFrame:
    """Export the patent table and return the export read back."""
    table = read_table(spark, folder, "patent_datas")
    out = scratch_path(spark, "export")
    X.export_csv(table.select(*X.export_columns("patent_datas", table)), f"{out}/patent_datas", compression)
    return X.read_export_typed(spark, f"{out}/patent_datas", table.select(*X.export_columns("patent_datas", table)))


def export_tables(spark: SparkSession, folder: str, names=STORED_TABLES) -> DataFrame:
    """Export the stored tables to CSV; a missing table is reported and skipped."""
    out = scratch_path(spark, "export")
    return X.export_tables(spark, _stored(spark, folder, names), out)


def export_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records in each table's CSV export, header excluded."""
    out = scratch_path(spark, "export")
    tables = _stored(spark, folder)
    X.export_tables(spark, tables, out)
    return X.export_counts(spark, out, [n for n, df in tables.items() if df is not None])


def export_and_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Table rows against export records per table: match, mismatch or missing."""
    out = scratch_path(spark, "export")
    tables = {n: df for n, df in _stored(spark, folder).items() if df is not None}
    X.export_tables(spark, tables, out)
    return X.reconcile(tables, spark, out)


def export_pending_ranges(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export unfinished legacy ranges as gzip CSV, one set per range and
    table, then record them as finished in ``<out>/_export_log`` so that a
    rerun over the same output skips them."""
    out = out or scratch_path(spark, "range-export")
    tables = {n: df for n, df in _stored(spark, folder).items() if df is not None}
    log = read_table(spark, folder, "export_log").select("source_db", "table_name", "status")
    log_path = f"{out}/_export_log"
    if _exists(spark, log_path):
        log = log.unionByName(spark.read.parquet(log_path).select("source_db", "table_name", "status"))
    # Written once, so the answer does not change after the log below is appended.
    todo = materialize(X.pending_ranges(tables, log), "pending-ranges")
    X.write_range_exports(tables, todo, out)
    result = todo.select("range_from", "range_to", "table_name", "rows")
    done = todo.select("source_db", "table_name", F.lit("done").alias("status"))
    done.write.mode("append").parquet(log_path)
    return result


def split_seed_file(spark: SparkSession, folder: str, rows: int = 5000) -> DataFrame:
    """Split the keyed seed list into 5,000-line CSV files; returns the manifest."""
    keyed = read_table(spark, folder, "keyed_numbers")
    return X.split_chunks(keyed, scratch_path(spark, "chunks"), rows)


# Expected results stated in SQL (DuckDB, tables registered as views under their names) --------

_STORED_COUNTS = """
SELECT 'patent_datas' AS table_name, count(*) AS n FROM patent_datas
UNION ALL SELECT 'patent_citations', count(*) FROM patent_citations
UNION ALL SELECT 'non_patent_citations', count(*) FROM non_patent_citations
UNION ALL SELECT 'data_cited_by', count(*) FROM data_cited_by
"""

EXPORT_TABLES_SQL = "SELECT table_name, 'written' AS status, n AS rows FROM (" + _STORED_COUNTS + ")"
EXPORT_COUNTS_SQL = "SELECT table_name, n AS csv_records FROM (" + _STORED_COUNTS + ")"
EXPORT_AND_RECONCILE_SQL = (
    "SELECT table_name, n AS table_rows, n AS csv_records, 'match' AS state FROM (" + _STORED_COUNTS + ")"
)

EXPORT_CSV_SQL = """
SELECT id, coalesce(publication_number, '') AS publication_number,
  coalesce(original_number, '') AS original_number, coalesce(patent_title, '') AS patent_title,
  coalesce(abstract, '') AS abstract, coalesce(description, '') AS description,
  coalesce(claims, '') AS claims, coalesce(total_number_of_claims, '') AS total_number_of_claims,
  coalesce(total_cited_by, '') AS total_cited_by, coalesce(total_patent_citations, '') AS total_patent_citations,
  coalesce(status, '') AS status, coalesce(source_db, '') AS source_db
FROM patent_datas
"""

_RANGE = "regexp_extract(source_db, '^patent_data_US_([0-9]+)_([0-9]+)\\.db$', {g})"

PARTITION_STORE_BY_RANGE_SQL = """
WITH rows AS (
  SELECT 'patent_datas' AS table_name, source_db FROM patent_datas
  UNION ALL SELECT 'patent_citations', source_db FROM patent_citations
  UNION ALL SELECT 'non_patent_citations', source_db FROM non_patent_citations
  UNION ALL SELECT 'data_cited_by', source_db FROM data_cited_by)
SELECT table_name, CAST(""" + _RANGE.format(g=1) + """ AS BIGINT) AS range_from,
       CAST(""" + _RANGE.format(g=2) + """ AS BIGINT) AS range_to, count(*) AS rows
FROM rows WHERE regexp_full_match(source_db, 'patent_data_US_[0-9]+_[0-9]+\\.db')
GROUP BY ALL
"""

EXPORT_PENDING_RANGES_SQL = """
WITH rows AS (
  SELECT 'patent_datas' AS table_name, source_db FROM patent_datas
  UNION ALL SELECT 'patent_citations', source_db FROM patent_citations
  UNION ALL SELECT 'non_patent_citations', source_db FROM non_patent_citations
  UNION ALL SELECT 'data_cited_by', source_db FROM data_cited_by),
ranged AS (SELECT * FROM rows WHERE regexp_full_match(source_db, 'patent_data_US_[0-9]+_[0-9]+\\.db')),
finished AS (
  SELECT source_db FROM export_log
  WHERE status = 'done' AND table_name IN ('patent_datas', 'patent_citations', 'non_patent_citations', 'data_cited_by')
  GROUP BY source_db HAVING count(DISTINCT table_name) = 4),
todo AS (SELECT DISTINCT source_db FROM ranged WHERE source_db NOT IN (SELECT source_db FROM finished)),
names AS (SELECT unnest(['patent_datas', 'patent_citations', 'non_patent_citations', 'data_cited_by']) AS table_name)
SELECT CAST(""" + _RANGE.format(g=1) + """ AS BIGINT) AS range_from,
       CAST(""" + _RANGE.format(g=2) + """ AS BIGINT) AS range_to, n.table_name,
       (SELECT count(*) FROM ranged r WHERE r.source_db = t.source_db AND r.table_name = n.table_name) AS rows
FROM todo t CROSS JOIN names n
"""

SPLIT_SEED_FILE_SQL = """
WITH p AS (SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS pos FROM keyed_numbers)
SELECT CAST(pos // 5000 + 1 AS INTEGER) AS chunk, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, count(*) AS lines
FROM p GROUP BY 1
"""
