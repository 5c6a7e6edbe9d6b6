"""Session settings and the shared work folder for written intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; a cluster's own values take
# precedence where it already sets them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Captured pages run to hundreds of KB; keep Arrow batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    # Deduplication state holds one id per capture ever seen; keep it off heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A local session with the recommended settings, for tests and tools."""
    builder = SparkSession.builder.master(master).appName("patent_tables")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only where neither is set and the master is local, a fresh temporary
    folder is created and registered as the checkpoint folder; a cluster
    without one is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on storage every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="patent-tables-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run's output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once to the work root and read it back.

    Cuts the lineage so that an expensive step (the page parse) runs once even
    when several branches of a plan read its result, and so that a lost
    executor does not force that step to run again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
