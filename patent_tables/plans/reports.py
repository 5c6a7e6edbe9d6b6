"""Reports over the store, its exports and the seed list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import cited_number, digits_int
from ..operators.store_views import current_patents
from ..sources.tables import STORED_TABLES, read_table

KEY = "publication_number"
PAIR = ["source_db", "table_name"]


def _stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every stored database in each of the four tables, 0 included."""
    counts = reduce(
        DataFrame.unionByName,
        (
            read_table(spark, folder, name).groupBy("source_db").agg(F.count(F.lit(1)).alias("n")).withColumn("t", F.lit(name))
            for name in STORED_TABLES
        ),
    )
    per_table = [F.struct(F.lit(t).alias("t"), F.coalesce(F.sum(F.when(F.col("t") == t, F.col("n"))), F.lit(0)).alias("n")) for t in STORED_TABLES]
    rows = counts.groupBy("source_db").agg(F.array(*per_table).alias("all"))
    return rows.select("source_db", F.explode("all").alias("x")).select(
        "source_db", F.col("x.t").alias("table_name"), F.col("x.n").alias("stored_rows")
    )


def _latest_finished(spark: SparkSession, folder: str) -> DataFrame:
    """The last finished export of each database and table; later failures do not count."""
    last = F.max(F.struct("finished_at", "run_id", "records"))
    runs = read_table(spark, folder, "export_runs").where(F.col("status") == "done").groupBy(*PAIR).agg(last.alias("last"))
    return runs.select(*PAIR, F.col("last.run_id").alias("run_id"), F.col("last.records").alias("exported_rows"))


def export_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Exports gone stale: rows stored now against rows that the latest finished export recorded."""
    state = (
        F.when(F.col("run_id").isNull(), "missing")
        .when(F.col("exported_rows") == F.col("stored_rows"), "current")
        .otherwise("stale")
    )
    return (
        _stored_rows(spark, folder)
        .join(_latest_finished(spark, folder), PAIR, "left")
        .select(*PAIR, "stored_rows", "run_id", "exported_rows", state.alias("state"))
    )


def csv_records(content: Column) -> Column:
    """Records of a CSV text without its header; line breaks inside quotes do not count."""
    bare = F.regexp_replace(content, '"[^"]*+"', "")
    breaks = F.length(bare) - F.length(F.replace(bare, F.lit("\n"), F.lit("")))
    return (breaks + F.when(F.endswith(content, F.lit("\n")), 0).otherwise(1) - 1).cast("long")


def verify_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Check the files of the latest finished exports as they lie there: do their records match the store?"""
    files = read_table(spark, folder, "export_files").where(F.length("content") > 0)
    found = files.select("run_id", csv_records(F.col("content")).alias("n")).groupBy("run_id").agg(F.sum("n").alias("csv_records"))
    state = (
        F.when(F.col("csv_records").isNull(), "missing")
        .when(F.col("csv_records") == F.col("stored_rows"), "match")
        .otherwise("mismatch")
    )
    return (
        _stored_rows(spark, folder)
        .join(_latest_finished(spark, folder), PAIR, "left")
        .join(found, "run_id", "left")
        .select(*PAIR, F.col("stored_rows").alias("table_rows"), "csv_records", state.alias("state"))
    )


def citation_network(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct citation between two patents, and which of the two citation tables name it."""

    def number(name: str) -> Column:
        return F.regexp_replace(cited_number(name), r"(?<=[0-9])[A-Z][0-9]?\z", "")

    def edges(table: str, citing: str, cited: str, backward: bool) -> DataFrame:
        return read_table(spark, folder, table).select(
            number(citing).alias("citing"), number(cited).alias("cited"), F.lit(backward).alias("backward")
        )

    both = edges("patent_citations", KEY, "patent_citation", True).unionByName(
        edges("data_cited_by", "patent_citation", KEY, False)
    )
    real = ~F.col("citing").isin("", "0") & ~F.col("cited").isin("", "0")
    return (
        both.where(real)
        .groupBy("citing", "cited")
        .agg(F.max("backward").alias("in_backward"), F.max(~F.col("backward")).alias("in_forward"))
    )


def firm_year_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Patents of each firm and year of the seed list: found, not found or unstored, and their citations."""
    patents = read_table(spark, folder, "patent_datas")
    counts = patents.select("id", *(F.coalesce(digits_int(c), F.lit(0)).alias(c) for c in ("total_cited_by", "total_patent_citations")))
    current = current_patents(patents).select(KEY, "id", "is_tombstone").join(counts, "id")
    listed = read_table(spark, folder, "keyed_numbers").where(F.col(KEY).isNotNull()).select("gvkey", "fyear", KEY).distinct()
    found = F.coalesce(~F.col("is_tombstone"), F.lit(False))
    of_found = lambda c: F.coalesce(F.sum(F.when(found, F.col(c))), F.lit(0))
    return (
        listed.join(current, KEY, "left")
        .groupBy("gvkey", "fyear")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.count_if(found).alias("found"),
            F.count_if(F.coalesce("is_tombstone", F.lit(False))).alias("not_found"),
            F.count_if(F.col("is_tombstone").isNull()).alias("unstored"),
            of_found("total_cited_by").alias("cited_by"),
            of_found("total_patent_citations").alias("cites"),
        )
    )


CITATION_NETWORK_SQL = r"""
WITH raw AS (
  SELECT publication_number AS a, patent_citation AS b, true AS back FROM patent_citations
  UNION ALL SELECT patent_citation, publication_number, false FROM data_cited_by
), clean AS (
  SELECT regexp_replace(regexp_replace(a, '[*†‡\s]', '', 'g'), '([0-9])[A-Z][0-9]?$', '\1') AS citing,
         regexp_replace(regexp_replace(b, '[*†‡\s]', '', 'g'), '([0-9])[A-Z][0-9]?$', '\1') AS cited, back FROM raw
)
SELECT citing, cited, bool_or(back) AS in_backward, bool_or(NOT back) AS in_forward
FROM clean WHERE citing NOT IN ('', '0') AND cited NOT IN ('', '0') GROUP BY ALL
"""

EXPORT_COVERAGE_SQL = """
WITH stored AS (
  SELECT source_db, 'patent_datas' AS table_name FROM patent_datas
  UNION ALL SELECT source_db, 'patent_citations' FROM patent_citations
  UNION ALL SELECT source_db, 'data_cited_by' FROM data_cited_by
  UNION ALL SELECT source_db, 'non_patent_citations' FROM non_patent_citations
), pairs AS (
  SELECT d.source_db, t.table_name,
         (SELECT count(*) FROM stored s WHERE s.source_db = d.source_db AND s.table_name = t.table_name) AS stored_rows
  FROM (SELECT DISTINCT source_db FROM stored) d,
       (VALUES ('patent_datas'), ('patent_citations'), ('data_cited_by'), ('non_patent_citations')) t(table_name)
), runs AS (
  SELECT * FROM export_runs WHERE status = 'done'
  QUALIFY row_number() OVER (PARTITION BY source_db, table_name ORDER BY finished_at DESC, run_id DESC) = 1
)
SELECT p.*, r.run_id, r.records AS exported_rows,
       CASE WHEN r.run_id IS NULL THEN 'missing' WHEN r.records = p.stored_rows THEN 'current' ELSE 'stale' END AS state
FROM pairs p LEFT JOIN runs r USING (source_db, table_name)
"""

FIRM_YEAR_PATENTS_SQL = """
WITH kept AS (
  SELECT * FROM patent_datas
  QUALIFY row_number() OVER (PARTITION BY publication_number ORDER BY status = '404', id) = 1
), listed AS (
  SELECT DISTINCT gvkey, fyear, publication_number FROM keyed_numbers WHERE publication_number IS NOT NULL
)
SELECT gvkey, fyear, count(*) AS listed, count(*) FILTER (status <> '404') AS found,
       count(*) FILTER (status = '404') AS not_found, count(*) FILTER (status IS NULL) AS unstored,
       CAST(coalesce(sum(TRY_CAST(total_cited_by AS INT)) FILTER (status <> '404'), 0) AS BIGINT) AS cited_by,
       CAST(coalesce(sum(TRY_CAST(total_patent_citations AS INT)) FILTER (status <> '404'), 0) AS BIGINT) AS cites
FROM listed LEFT JOIN kept USING (publication_number) GROUP BY ALL
"""
