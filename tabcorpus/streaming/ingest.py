"""Structured Streaming ingest of catalog rows, packed rows and listing rows.

Each stream reads a Parquet source with ``readStream`` and keeps its offsets and
results in a state folder.  Running it again on that folder takes up only files
that have arrived since.  Results are idempotent under replay: a batch written
twice after a restart only repeats rows or versions, and every reader takes the
latest, so the final state is the same as after one uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators import packed as P

KEY = C.KEY


FILES_PER_BATCH = 1000


def run_stream(source: DataFrame, handler: Callable[[DataFrame, int], None], state: str, mode: str = "append") -> None:
    """Drive a stream to the end of its available input; its offsets stay in the ``state`` folder."""
    writer = source.writeStream.outputMode(mode).foreachBatch(handler)
    writer.option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def file_stream(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream the Parquet files of a folder, or the one file a path names (its
    folder is listed with a name filter, so later files of that name arrive
    too)."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


class Versions:
    """Versions of a table, one per batch, each in a new folder that counts once it is complete.

    The ledger has a row for each complete version.  A batch that is repeated
    after a restart writes another folder, so no earlier file is changed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.ledger = spark, folder, f"{folder}/ledger"

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version, or the newest of a batch before ``before``."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.ledger)
        if not p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            return None
        done = self.spark.read.schema("batch_id bigint, name string").parquet(self.ledger)
        if before is not None:
            done = done.filter(F.col("batch_id") < before)
        last = done.agg(F.max(F.struct("batch_id", "name")).alias("v")).first()["v"]
        return self.spark.read.parquet(f"{self.folder}/{last['name']}") if last else None

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        name = f"v-{batch_id}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(f"{self.folder}/{name}")
        (self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(name).alias("name"))
             .write.mode("append").parquet(self.ledger))
        return self.spark.read.parquet(f"{self.folder}/{name}")


# Catalog ingest ---------------------------------------------------------------------

def latest_records(changes: DataFrame) -> DataFrame:
    """Latest good record per dataset key: latest written_at, then greatest
    record_json.  A grouped ``max`` over a struct keeps it map-side."""
    order = F.struct("written_at", "record_json", "digest")
    return (changes.groupBy(*KEY).agg(F.max(order).alias("_m"))
                   .select(*KEY, "_m.record_json", "_m.digest", "_m.written_at"))


class CatalogIngest:
    """Stream catalog rows into a keyed catalog table.

    Folders under ``state``: ``keyed`` (versions of the catalog: the one before,
    upserted with the batch's latest valid row per key), ``quarantine`` (rows
    that are not JSON objects, with their status) and ``checkpoint`` (stream
    offsets).  A later run on the same state reads only files that are new.

    ``on_batch(batch_id, rows)`` gets the current rows of the keys that a batch
    brought, before the batch counts as done.
    """

    def __init__(self, spark: SparkSession, source_path: str, state: str, files_per_batch: int = FILES_PER_BATCH,
                 on_batch: Callable[[int, DataFrame], None] | None = None):
        self.spark, self.source_path, self.state = spark, source_path, state.rstrip("/")
        self.files_per_batch, self.on_batch = files_per_batch, on_batch
        self.keyed = Versions(spark, f"{self.state}/keyed")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        scanned = C.scan(batch).drop("v")
        good = latest_records(scanned.filter(F.col("status") == "ok"))
        previous = self.keyed.latest(before=batch_id)
        current = self.keyed.add(batch_id, good if previous is None else latest_records(previous.unionByName(good)))
        (scanned.filter(F.col("status") != "ok").select(*C.CATALOG_COLUMNS, "status")
                .write.mode("append").parquet(f"{self.state}/quarantine"))
        if self.on_batch is not None:
            self.on_batch(batch_id, current.join(good.select(*KEY), KEY, "left_semi"))

    def run(self) -> None:
        source = file_stream(self.spark, self.source_path, self.files_per_batch).select(*C.CATALOG_COLUMNS)
        run_stream(source, self._handle, self.state)

    def current(self) -> DataFrame:
        """The keyed catalog table: one latest valid record per key."""
        rows = self.keyed.latest()
        if rows is None:
            raise ValueError("the catalog stream has no complete version")
        return rows

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state}/quarantine").distinct()


# Packed-row quality -------------------------------------------------------------------

class PackedQualityStream:
    """Running missing-value status per dataset while packed rows arrive.

    The stream aggregates row counts and bad flags per dataset in Spark's
    state store (update mode); each batch appends the updated keys with the
    batch id.  The latest update per key is the current status.
    """

    def __init__(self, spark: SparkSession, source_path: str, state: str, files_per_batch: int = FILES_PER_BATCH):
        self.spark, self.source_path, self.state = spark, source_path, state.rstrip("/")
        self.files_per_batch = files_per_batch

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{self.state}/updates")

    def run(self) -> None:
        rows = file_stream(self.spark, self.source_path, self.files_per_batch)
        agg = (rows.groupBy(*KEY)
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.max(P.x_has_bad(F.col("x")).cast("int")).alias("_xb"),
                    F.max(F.col("y").isNull().cast("int")).alias("_yb")))
        run_stream(agg, self._handle, self.state, "update")

    def current(self) -> DataFrame:
        up = self.spark.read.parquet(f"{self.state}/updates")
        latest = (up.groupBy(*KEY).agg(F.max(F.struct("batch_id", "rows", "_xb", "_yb")).alias("_m"))
                    .select(*KEY, "_m.rows", (F.col("_m._xb") == 1).alias("x_bad"), (F.col("_m._yb") == 1).alias("y_bad")))
        return latest.withColumn("status", F.when(F.col("x_bad") | F.col("y_bad"), "contains_nan_or_inf")
                                 .otherwise("clean"))


# Listing screen ------------------------------------------------------------------------

class ListingStream:
    """Keep the latest listing row per task id as rows arrive.

    State (latest row per task) lives in the stream's state store; each batch
    appends updated tasks.  Screening and de-duplication run over the current
    latest rows, so a late row can replace an earlier winner.
    """

    def __init__(self, spark: SparkSession, source_path: str, state: str, files_per_batch: int = FILES_PER_BATCH):
        self.spark, self.source_path, self.state = spark, source_path, state.rstrip("/")
        self.files_per_batch = files_per_batch

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.state}/latest")

    def run(self) -> None:
        rows = file_stream(self.spark, self.source_path, self.files_per_batch)
        tid = F.coalesce(F.col("tid"), F.col("task_id"))
        order = F.struct(F.col("listed_at").alias("_o1"), F.col("NumberOfInstances").alias("_o2"),
                         *[F.col(c) for c in rows.columns])
        agg = rows.filter(tid.isNotNull()).groupBy(tid.alias("_tid")).agg(F.max(order).alias("_row"))
        run_stream(agg, self._handle, self.state, "update")

    def current_listing(self) -> DataFrame:
        latest = self.spark.read.parquet(f"{self.state}/latest")
        fields = [f.name for f in latest.schema["_row"].dataType.fields if not f.name.startswith("_o")]
        best = latest.groupBy("_tid").agg(F.max("_row").alias("_row"))
        return best.select(*[F.col("_row")[c].alias(c) for c in fields])
