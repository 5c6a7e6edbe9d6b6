"""The patent store: four text tables kept as Parquet, appended in batches.

Layout under the store root::

    <table>/batch_id=<n>/part-*.parquet   rows appended by batch n
    _claims/<n>                           batch n is taken by a run
    _ids/<k>                              ids given out by the k-th reservation
    _commits/batch_id=<n>/...             one row per committed batch

Batch 0 holds the empty declaration of a table, so a declared table has a
schema before it has rows. A new run takes the next free batch number. Writing
a batch replaces that batch's folder of each table, so a named replay replaces
its own rows instead of adding more, also when it finds none, and a batch
becomes visible to readers only once its commit row exists; a run that
stops between tables leaves nothing half-visible, and the replay completes
it.

Several runs may write at the same time. Each claims its batch number and its
ids by creating a file that must not exist yet, and tries the next one if
another run was faster, so none overwrites another and no id is given out
twice. A run that stops leaves its ids unused. This needs storage whose rename
fails on an existing file, as local disks (through a link) and HDFS have.

A store may also sit on top of an earlier store kept as flat files
(``<base>/<table>.parquet``), which it reads and never writes.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.positions import number_in_place
from ..operators.store_views import STORE_LAYOUT

QUARANTINE = "quarantine"
SUMMARY = "run_summary"
RETRACTED = "retracted"  # keys whose tombstone no longer holds

# Tables the store writes besides the four stored tables.
WRITTEN_SCHEMAS = {
    QUARANTINE: T.StructType(
        [
            T.StructField("capture_id", T.LongType()),
            T.StructField("publication_number", T.StringType()),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("outcome", T.StringType()),
        ]
    ),
    RETRACTED: T.StructType([T.StructField("publication_number", T.StringType())]),
    SUMMARY: T.StructType(
        [
            T.StructField("outcome", T.StringType()),
            T.StructField("captures", T.LongType()),
            T.StructField("keys", T.LongType()),
        ]
    ),
}


def table_schema(name: str) -> T.StructType:
    """Declared columns of a stored table: ``id`` BIGINT, the rest text, plus
    the database the row belongs to."""
    fields = [
        T.StructField(c, T.LongType() if c == "id" else T.StringType(), True)
        for c in STORE_LAYOUT[name]
    ]
    fields.append(T.StructField("source_db", T.StringType(), True))
    return T.StructType(fields)


def layout_rows(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per table and declared column, read from the tables' schemas."""
    rows = []
    for name, schema in schemas.items():
        for i, f in enumerate([f for f in schema.fields if f.name in STORE_LAYOUT[name]], start=1):
            dtype = "BIGINT" if isinstance(f.dataType, T.LongType) else "STRING"
            rows.append((name, i, f.name, dtype))
    return spark.createDataFrame(
        rows, "table_name STRING, position INT, column_name STRING, data_type STRING"
    )


class PatentStore:
    """Batch-appended patent tables under ``root``, optionally over a base store."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _file(self, path: str):
        """The file system of a path, and the path in it."""
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), found

    def _exists(self, path: str) -> bool:
        fs, found = self._file(path)
        return fs.exists(found)

    def _publish(self, path: str, text: str) -> bool:
        """Create a file with ``text`` in one step; False if there is one already."""
        fs, target = self._file(path)
        _, draft = self._file(f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        if fs.getScheme() == "file":
            try:
                os.link(draft.toUri().getPath(), target.toUri().getPath())
                done = True
            except FileExistsError:
                done = False
            fs.delete(draft, False)
            return done
        if not fs.exists(target) and fs.rename(draft, target):
            return True
        fs.delete(draft, False)
        return False

    def _last(self, folder: str) -> int:
        """The largest number that names a file of ``folder``, else 0."""
        if not self._exists(self.path(folder)):
            return 0
        fs, found = self._file(self.path(folder))
        names = (status.getPath().getName() for status in fs.listStatus(found))
        return max((int(name) for name in names if name.isdigit()), default=0)

    def declared(self, name: str) -> bool:
        return self._exists(self.path(name))

    def ensure(self) -> None:
        """Declare any of the four tables that is absent; touch nothing else."""
        for name in STORE_LAYOUT:
            if not self.declared(name):
                self._declare(name)

    def _declare(self, name: str) -> None:
        """Write the empty batch of a table, unless another run is doing so."""
        if self._publish(self.path(f"_claims/{name}"), ""):
            self.write_batch(name, self.spark.createDataFrame([], table_schema(name)), 0)

    def create(self) -> DataFrame:
        """Declare the four tables where absent; existing rows stay untouched.

        Returns the declared layout, read from each existing table's schema,
        whether it lies in this store or in the store below it.
        """
        schemas = {}
        for name in STORE_LAYOUT:
            below = f"{self.base}/{name}.parquet"
            if self.declared(name):
                schemas[name] = self.spark.read.parquet(self.path(name)).schema
            elif self.base and self._exists(below):
                schemas[name] = self.spark.read.parquet(below).schema
            else:
                self._declare(name)
                schemas[name] = table_schema(name)
        return layout_rows(self.spark, schemas)

    def committed(self) -> DataFrame:
        if not self._exists(self.path("_commits")):
            return self.spark.createDataFrame([], "batch_id INT")
        schema = "committed_at TIMESTAMP, batch_id INT"
        return self.spark.read.schema(schema).parquet(self.path("_commits")).select("batch_id").distinct()

    def next_batch(self) -> int:
        """Claim the number after the last batch; the first is 1."""
        last = self.committed().agg(F.max("batch_id")).first()[0] or 0
        batch_id = max(last, self._last("_claims")) + 1
        while not self._publish(self.path(f"_claims/{batch_id}"), ""):
            batch_id += 1
        return batch_id

    def visible(self, patents: DataFrame) -> DataFrame:
        """Own patent rows (with ``batch_id``) without tombstones that a later batch took back."""
        if not self._exists(self.path(RETRACTED)):
            return patents
        taken_back = (
            self.read_written(RETRACTED)
            .join(self.committed(), "batch_id", "left_semi")
            .groupBy("publication_number")
            .agg(F.max("batch_id").alias("_retracted"))
        )
        stale = (F.col("status") == F.lit("404")) & (F.col("batch_id") < F.col("_retracted"))
        return (
            patents.join(taken_back, "publication_number", "left")
            .where(~F.coalesce(stale, F.lit(False)))
            .drop("_retracted")
        )

    def table(self, name: str, exclude_batch: int | None = None) -> DataFrame:
        """Rows of a table: the base store's plus every committed batch's."""
        cols = [f.name for f in table_schema(name).fields] if name in STORE_LAYOUT else None
        parts = []
        if self.base and name in STORE_LAYOUT and self._exists(f"{self.base}/{name}.parquet"):
            parts.append(self.spark.read.parquet(f"{self.base}/{name}.parquet").select(*cols))
        if self.declared(name):
            own = self.read_written(name)
            own = own.join(self.committed(), "batch_id", "left_semi")
            if exclude_batch is not None:
                own = own.where(F.col("batch_id") != F.lit(exclude_batch))
            if name == "patent_datas":
                own = self.visible(own)
            parts.append(own.select(*cols) if cols else own.drop("batch_id"))
        if not parts:
            if cols is None:
                raise FileNotFoundError(f"no table {name} in {self.root}")
            return self.spark.createDataFrame([], table_schema(name))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current_patents(self) -> DataFrame:
        """Patent rows as readers should see them: a tombstone is hidden once
        its key has a found row; repeated rows are kept as stored."""
        rows = self.table("patent_datas")
        is_404 = F.col("status") == F.lit("404")
        found = rows.where(~is_404).select("publication_number").distinct()
        live_tombs = rows.where(is_404).join(found, "publication_number", "left_anti")
        return rows.where(~is_404).unionByName(live_tombs)

    def read_written(self, name: str) -> DataFrame:
        """A table of this store with its batch column, read with its known
        schema, so a table whose batches wrote no rows reads as empty."""
        schema = WRITTEN_SCHEMAS.get(name) or table_schema(name)
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.IntegerType())])
        if not self._exists(self.path(name)):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path(name))

    def base_table(self, name: str) -> DataFrame:
        """Rows of the base store only (empty without one)."""
        cols = [f.name for f in table_schema(name).fields]
        if self.base and self._exists(f"{self.base}/{name}.parquet"):
            return self.spark.read.parquet(f"{self.base}/{name}.parquet").select(*cols)
        return self.spark.createDataFrame([], table_schema(name))

    def _base_tops(self) -> dict[str, int]:
        """The largest id of each table of the base store, read once per store object."""
        if not hasattr(self, "_tops"):
            tops = [self.base_table(n).agg(F.max("id").alias("top")).select(F.lit(n).alias("name"), "top") for n in STORE_LAYOUT]
            self._tops = {name: top or 0 for name, top in reduce(DataFrame.unionByName, tops).collect()}
        return self._tops

    def reserve_ids(self, sizes: dict[str, int], batch_id: int) -> dict[str, int]:
        """The first id of each table for ``sizes`` new rows, which no other run gets.

        The last reservation tells the largest id of every table before and
        after it. A replay right after its own reservation takes its place.
        """
        while True:
            last = self._last("_ids")
            tops = self._base_tops()
            if last:
                fs, path = self._file(self.path(f"_ids/{last}"))
                stream = fs.open(path)
                kept = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                stream.close()
                tops = kept["before" if kept["batch_id"] == batch_id else "after"]
            after = {name: top + sizes.get(name, 0) for name, top in tops.items()}
            entry = json.dumps({"batch_id": batch_id, "before": tops, "after": after})
            if self._publish(self.path(f"_ids/{last + 1}"), entry):
                return {name: tops[name] + 1 for name in sizes}

    def write_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Replace batch ``batch_id`` of a table with ``df``, also if that has no rows."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .parquet(f"{self.path(name)}/batch_id={batch_id}")
        )

    def append_batch(self, tables: dict[str, DataFrame], batch_id: int, source_db: str | None = None) -> None:
        """Append rows to several tables as batch ``batch_id``.

        Ids continue each table's counter. Rows are numbered where they lie,
        since nothing depends on the order of ids and the texts are large.
        Without ``source_db``, the rows name their databases themselves.
        """
        database = F.col("source_db") if source_db is None else F.lit(source_db)
        names = list(tables)
        tagged = None
        for name in names:
            part = tables[name].withColumn("_table", F.lit(name))
            tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
        numbered = number_in_place(tagged, "_table", "_number")
        sizes = dict.fromkeys(names, 0) | dict(numbered.groupBy("_table").count().collect())
        starts = self.reserve_ids(sizes, batch_id)
        for name in names:
            columns = [c for c in STORE_LAYOUT[name] if c != "id"]
            rows = numbered.where(F.col("_table") == F.lit(name)).select(
                (F.col("_number") + F.lit(starts[name])).alias("id"), *columns, database.alias("source_db")
            )
            self.write_batch(name, rows, batch_id)

    def commit(self, batch_id: int) -> None:
        """Make a batch visible to readers."""
        marker = self.spark.range(1).select(F.current_timestamp().alias("committed_at"))
        self.write_batch("_commits", marker, batch_id)
