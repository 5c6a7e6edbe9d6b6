"""Readers for the input tables: seed lists, captured pages and stored tables.

Input tables live as ``<folder>/<name>.parquet``. Seed lists may also come as
the original CSV files; those are read with every column as text and a
``line_no`` that reproduces the file line (header is line 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import with_position

STORED_TABLES = ("patent_datas", "patent_citations", "non_patent_citations", "data_cited_by")
CITATION_TABLES = ("patent_citations", "non_patent_citations", "data_cited_by")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captured pages: one row per delivery of a fetched page."""
    return read_table(spark, folder, "captures")


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Captured pages saved as loose files named ``<key>_<attempt>.html``.

    Each file becomes one capture: the key and attempt come from the file
    name, ``fetched_at`` from the file's modification time, ``capture_id``
    from a hash of the path. Files are read whole, one row per file.
    """
    raw = spark.read.text(path, wholetext=True, pathGlobFilter="*.html")
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.+)_([0-9]+)\.html$", 0)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("capture_id"),
        F.regexp_extract(name, r"^(.+)_([0-9]+)\.html$", 1).alias("publication_number"),
        F.regexp_extract(name, r"^(.+)_([0-9]+)\.html$", 2).try_cast("int").alias("attempt"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("html"),
        F.lit(None).cast("string").alias("error"),
    ).where(F.col("publication_number") != F.lit(""))


def read_seed_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a seed CSV with a header, all columns as text, plus ``line_no``.

    Quoted fields may span lines, so the file is read as multi-line CSV and
    each record gets its position; ``line_no`` is that position plus 2 (the
    header is line 1), which equals the file line for one-line records.
    """
    raw = spark.read.csv(
        path,
        sep=sep,
        header=True,
        escape='"',
        multiLine=True,
        inferSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    ordered = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_scan_order"),
        *[F.col(f"`{c}`") for c in raw.columns],
    )
    numbered = with_position(ordered, ["_file", "_scan_order"], "_pos")
    return numbered.select(
        (F.col("_pos") + 2).alias("line_no"), *[F.col(f"`{c}`") for c in raw.columns]
    )


def read_seeds_nl(spark: SparkSession, path: str) -> DataFrame:
    """Dutch seed list: ';'-separated, key column ``appln_nr_original``."""
    return read_seed_csv(spark, path, sep=";")


def read_seeds_us(spark: SparkSession, path: str) -> DataFrame:
    """Legacy US seed list: comma-separated, ``patent_num`` and ``year``."""
    return read_seed_csv(spark, path, sep=",")


def read_seeds_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Current seed list holding ``publication_number`` and ``patent_num``."""
    return read_seed_csv(spark, path, sep=",")
