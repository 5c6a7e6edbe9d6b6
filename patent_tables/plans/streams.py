"""Streaming jobs over the captures table of an input folder.

Each job reads the captures as a file stream until everything present is
processed (``availableNow``), with its checkpoint and output in a new folder
under the work root, and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources.store import PatentStore
from ..sources.tables import read_table
from ..streaming import captures as S


def _captures(folder: str) -> str:
    return f"{folder.rstrip('/')}/captures.parquet"


def stream_dedupe_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures read as a stream with repeated deliveries removed."""
    run = scratch_path(spark, "stream-dedupe")
    return S.dedupe_stream(spark, _captures(folder), f"{run}/out", f"{run}/checkpoint")


def stream_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts kept over the captures stream."""
    run = scratch_path(spark, "stream-summary")
    return S.summary_stream(spark, _captures(folder), f"{run}/out", f"{run}/checkpoint")


def ingest_captures_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest; the keys the stream stored, with their kind."""
    run = scratch_path(spark, "stream-ingest")
    store = PatentStore(spark, f"{run}/store", base=folder)
    keyed = read_table(spark, folder, "keyed_numbers")
    return S.ingest_stream(spark, _captures(folder), keyed, store, f"{run}/checkpoint")
