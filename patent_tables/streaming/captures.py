"""Structured Streaming over arriving captures.

Captures land as Parquet files in a folder. Every stream here keeps a
checkpoint, so a stop and restart neither loses nor repeats a micro-batch:

* ``dedupe_stream`` drops repeated deliveries with a state-store
  deduplication on ``capture_id`` and writes to the file sink, which commits
  each micro-batch exactly once. No watermark is set because a capture may
  arrive weeks late; the state holds one id per capture (use the RocksDB
  state store provider on a cluster).
* ``summary_stream`` and ``ingest_stream`` run batch jobs per micro-batch
  (``foreachBatch``) and write its output as partition ``batch_id`` of their
  tables with dynamic overwrite, so a replayed micro-batch replaces its own
  rows instead of adding more.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators import frontier as R
from ..operators import pages as P
from ..operators import records as C
from ..plans.ingest import append_new_rows
from ..plans.pages import rejected, summarize_outcomes
from ..sources.store import QUARANTINE, RETRACTED, SUMMARY, PatentStore
from . import decisions

KEY = R.KEY
CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("publication_number", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

DECISION_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType()), T.StructField("kind", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in decisions.PAGE]
)
# The function runs on executors that may lack this package.
cloudpickle.register_pickle_by_value(decisions)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file source accepts: a folder as is, one file as a glob
    that matches only that file."""
    path = path.rstrip("/")
    if _is_dir(spark, path):
        return path
    head, _, name = path.rpartition("/")
    return f"{head}/{name[:-1]}[{name[-1]}]"


def read_capture_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, source))


def _run(writer, once: bool = True) -> None:
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def dedupe_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Pass captures on with repeated deliveries removed; returns the sink."""
    deduped = read_capture_stream(spark, source, files_per_trigger).dropDuplicates(["capture_id"])
    _run(
        deduped.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return spark.read.schema(CAPTURE_SCHEMA).parquet(out)


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by ``_overwrite_batch``, read with their known schema so a
    folder whose micro-batches wrote no rows reads as empty."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not _is_dir(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def summary_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Running outcome counts; returns captures and keys per outcome."""
    outcomes_path = f"{out}/outcomes"

    schema = T.StructType(
        [
            T.StructField("capture_id", T.LongType()),
            T.StructField(KEY, T.StringType()),
            T.StructField("outcome", T.StringType()),
        ]
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        outcomes = P.classify_captures(P.locate_pages(batch)).select(
            "capture_id", KEY, "outcome"
        )
        _overwrite_batch(outcomes, outcomes_path, batch_id)

    deduped = read_capture_stream(spark, source, files_per_trigger).dropDuplicates(["capture_id"])
    _run(deduped.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))
    return summarize_outcomes(_read_batches(spark, outcomes_path, schema))


def ingest_stream(
    spark: SparkSession,
    source: str,
    keyed: DataFrame,
    store: PatentStore,
    checkpoint: str,
    files_per_trigger: int | None = None,
    max_attempts: int = 3,
) -> DataFrame:
    """Keep the store current as captures arrive.

    A first stream parses the captures of pending keys into the ``extracted``
    table. A second one reads only the outcomes in it and keeps, in the state
    store, what decides each key (attempts of one key may arrive in different
    micro-batches, late ones included). It emits the keys whose stored form
    changes: ``patent`` (with its rows), ``tombstone``, or ``retract`` for a
    tombstone that later captures turned back into pending. A found key stays
    found. Neither stream reads rows of earlier micro-batches. The store's
    base rows decide what is already held, exactly as in the batch ingest.

    Returns the keys the stream has stored, with their current kind.
    """
    store.ensure()
    patents = store.base_table("patent_datas")
    extracted_path = store.path("extracted")
    pending = R.pending_lines(keyed, patents).select(KEY).distinct()

    def parse(batch: DataFrame, epoch: int) -> None:
        # Only captures of pending keys are parsed; the filter must come first.
        located = P.with_outcome(P.locate_pages(batch.join(pending, KEY, "left_semi")))
        _overwrite_batch(located, extracted_path, epoch)

    deduped = read_capture_stream(spark, source, files_per_trigger).dropDuplicates(["capture_id"])
    _run(deduped.writeStream.foreachBatch(parse).option("checkpointLocation", f"{checkpoint}/parse"))
    if not _is_dir(spark, extracted_path):
        return stream_keys(store)
    parsed_schema = P.with_outcome(P.locate_pages(spark.createDataFrame([], CAPTURE_SCHEMA))).schema

    def write(changes: DataFrame, epoch: int) -> None:
        batch_id = epoch + 1
        _overwrite_batch(changes, store.path("decisions"), batch_id)
        decided = _read_batches(spark, store.path("decisions"), DECISION_SCHEMA)
        decided = decided.where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")
        first, last = decided.agg(F.min("first_batch"), F.max("last_batch")).first()
        if first is None:
            return
        parsed = _read_batches(spark, extracted_path, parsed_schema).where(F.col("batch_id").between(first, last))
        found = decided.where(F.col("kind") == F.lit("patent"))
        # Tombstones of the base store are neither repeated nor taken back.
        missing = decided.where(F.col("kind") != F.lit("patent")).join(R.not_found_keys(patents), KEY, "left_anti")
        new = found.select(KEY, "kind").unionByName(
            missing.where(F.col("kind") == F.lit("tombstone")).select(KEY, "kind")
        )
        originals = C.original_numbers(keyed)
        chosen = found.select("capture_id", "row_id", F.col("parsed_in").alias("batch_id"), F.lit("ok").alias("outcome"))
        pages = P.chosen_pages(parsed, chosen, "ok")
        rows = C.patent_rows(pages, new, originals).unionByName(C.tombstone_rows(new, originals))
        append_new_rows(store, batch_id, "patent_data.db", rows, P.compat_citation_rows(pages))
        store.write_batch(QUARANTINE, rejected(parsed), batch_id)
        store.write_batch(SUMMARY, summarize_outcomes(parsed), batch_id)
        store.write_batch(RETRACTED, missing.where(F.col("kind") == F.lit("retract")).select(KEY), batch_id)
        store.commit(batch_id)

    outcomes = (
        spark.readStream.schema(T.StructType(parsed_schema.fields + [T.StructField("batch_id", T.LongType())]))
        .parquet(extracted_path)
        .select(
            KEY,
            # Missing values come first in every order, and keep the columns whole numbers.
            F.coalesce(F.unix_micros("fetched_at"), F.lit(decisions.LEAST)).alias("fetched_at"),
            F.coalesce("capture_id", F.lit(decisions.LEAST)).alias("capture_id"),
            F.coalesce(F.col("attempt").cast("long"), F.lit(decisions.LEAST)).alias("attempt"),
            "outcome",
            "batch_id",
            "row_id",
        )
    )
    changes = outcomes.groupBy(KEY).applyInPandasWithState(
        functools.partial(decisions.decide, max_attempts=max_attempts),
        DECISION_SCHEMA,
        "fetched_at BIGINT, capture_id BIGINT, attempt BIGINT, outcome STRING, stored STRING",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    _run(
        changes.writeStream.foreachBatch(write)
        .outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/decide")
    )
    return stream_keys(store)


def stream_keys(store: PatentStore) -> DataFrame:
    """Current kind of each key in the store's own batches."""
    own = store.read_written("patent_datas").join(store.committed(), "batch_id", "left_semi")
    found = F.max(F.col("status") != F.lit(R.NOT_FOUND_STATUS))
    return store.visible(own).groupBy(KEY).agg(F.when(found, "patent").otherwise("tombstone").alias("kind"))
