"""Jobs that write: catalogs, packed shards, manifests with their contract,
loading a stored manifest, and materializing a bundle (with resume).

Every job takes its output folder as an argument.  The registered query
functions write into a new folder under the session's checkpoint folder and
return what they read back.  Nothing here deletes a folder it did not create
in the same run; an existing output is refused.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import paths
from ..functions.text import slug
from ..operators import bundles as B
from ..operators import catalog as C
from ..operators import manifest as M
from ..operators import packed as P
from ..operators import preparation as PR
from ..operators.selection import latest_listing, normalize
from ..session import materialize, scratch_folder, writer_tasks
from ..sources import corpus as K
from ..sources.tables import BUNDLE_FILES, CATALOG_RECORDS, PACKED_ROWS, RAW_CELLS, TASK_LISTING, read_table
from .preparation_queries import Preparation
from .selection_queries import global_rank

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# Catalog write ------------------------------------------------------------------

def canonical_catalog(ok_rows: DataFrame) -> DataFrame:
    """Canonical record text, its SHA-256 and the derived columns."""
    resolved = C.resolve(ok_rows)
    return (resolved.withColumn("record_json", K.canonical_json(F.col("record_json")))
                    .withColumn("record_sha256", F.sha2(F.col("record_json"), 256))
                    .select(*C.KEY, "record_json", "record_sha256", "written_at",
                            F.col("task").alias("resolved_task"), F.col("n_train").alias("resolved_n_train"),
                            F.col("n_test").alias("resolved_n_test"),
                            F.col("n_features").alias("resolved_n_features"),
                            F.col("n_classes").alias("resolved_n_classes"),
                            F.col("teacher_available").alias("teacher_conditionals_available")))


def write_catalogs(rows: DataFrame, out: str) -> None:
    """One zstd Parquet catalog per (root, shard), partitioned by both.

    Each task writes neighbouring shards, so most root folders are moved into place whole.
    """
    (rows.repartitionByRange(writer_tasks(rows.sparkSession), "root", "shard_relpath")
         .sortWithinPartitions("root", "shard_relpath", "dataset_index")
         .write.mode("errorifexists").partitionBy("root", "shard_relpath").option("compression", "zstd")
         .parquet(out))


def catalog_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite every valid catalog record canonically, write per-shard
    catalogs, and return them as read back."""
    out = out or scratch_folder(spark, "catalogs")
    rows = canonical_catalog(C.scan_ok(read_table(spark, folder, CATALOG_RECORDS)))
    write_catalogs(rows, out)
    back = (spark.read.option("basePath", out).parquet(out))
    return back.select("root", "shard_relpath", "dataset_index", "record_json", "record_sha256", "resolved_task",
                       "resolved_n_train", "resolved_n_test", "resolved_n_features", "resolved_n_classes",
                       "teacher_conditionals_available")


# Packed write ---------------------------------------------------------------------

def shard_names(tasks: DataFrame) -> DataFrame:
    """'shard_' + five-digit 1-based order by task_id + '_' + slug of the name."""
    ranked = global_rank(tasks, [F.col("task_id")], F.floor(F.col("task_id") / F.lit(1 << 16)), "_order")
    return ranked.withColumn("shard", F.format_string("shard_%05d_%s", F.col("_order"), slug(F.col("dataset_name"))))


def listing_names(listing: DataFrame, task_type: str = "classification") -> DataFrame:
    """Trimmed dataset name of each listed task, whatever its other figures say."""
    return (normalize(latest_listing(listing), task_type).filter(F.col("task_id") >= 0)
            .groupBy("task_id").agg(F.max("name").alias("dataset_name")))


def packed_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write prepared, held-out rows as one shard per task and read them back."""
    out = out or scratch_folder(spark, "packed")
    listing = read_table(spark, folder, TASK_LISTING)
    prep = Preparation.of(spark, folder)
    prepared = prep.prepared("classification")
    held = PR.holdout(prepared)
    tasks = held.select("task_id").distinct().join(listing_names(listing), "task_id", "left")
    named = shard_names(tasks.withColumn("dataset_name", F.coalesce("dataset_name", F.lit(""))))
    rows = (held.join(named.select("task_id", "shard"), "task_id", "inner")
                .withColumn("dataset_index", F.lit(0).cast("bigint")))
    K.write_packed(rows, out)
    back = K.read_packed(spark, out)
    return back.select(F.col("shard_relpath").alias("shard"), "part", "dataset_index", "row_index", "x", "y")


# Manifest store and load --------------------------------------------------------

def store_manifest(manifest_located: DataFrame, manifest_dir: str, summary: DataFrame | None = None,
                   by: str | None = None) -> None:
    """Write the manifest in manifest order with locators relative to its
    folder, then the one-row contract side table last.

    With a ``batch`` column the locators lead to the folders that
    :mod:`tabcorpus.sources.corpus` writes, else to three files in each shard's folder.
    A ``teacher_file`` column becomes a further locator, null where there are no teacher rows.
    ``by`` names a column of both tables that tells several manifests apart; each then has a
    folder ``<by>=<value>`` of its own."""
    base = manifest_dir.rstrip("/")
    if "batch" in manifest_located.columns:
        at = F.concat(F.lit("/batch="), "batch", F.lit("/shard_dir="), K.shard_folder(F.col("shard_relpath")))
        packed = F.concat("root", F.lit(f"/{K.PACKED_DIR}"), at)
        files = (F.concat(packed, F.lit("/part=train")), F.concat(packed, F.lit("/part=test")),
                 F.concat("root", F.lit(f"/{K.CATALOG_DIR}"), at))
    else:
        files = tuple(F.concat("root", F.lit("/"), "shard_relpath", F.lit(f"/{name}.parquet"))
                      for name in ("train", "test", "dataset_catalog"))
    names = ("train_path", "test_path", "catalog_path")
    if "teacher_file" in manifest_located.columns:
        names, files = (*names, "teacher_path"), (*files, F.col("teacher_file"))
    out = (manifest_located
           .withColumns({name: paths.relative_to(file, base) for name, file in zip(names, files, strict=True)})
           .withColumn("catalog_dataset_index", F.col("dataset_index"))
           .drop("root", "shard_relpath", "batch", "teacher_file"))
    own = [by] if by else []
    out.orderBy(*own, *M.MANIFEST_ORDER).write.mode("errorifexists").option("compression", "zstd") \
       .partitionBy(*own).parquet(f"{base}/{K.MANIFEST_DIR}")
    spark = manifest_located.sparkSession
    summary_json = (summary.select(*own, F.to_json(F.struct(*(c for c in summary.columns if c != by)))
                                   .alias("summary_json")) if summary is not None
                    else spark.range(1).select(F.lit(None).cast("string").alias("summary_json")))
    summary_json.select(*own, F.lit(M.CONTRACT_VERSION).alias("contract_version"), "summary_json") \
        .coalesce(1).write.mode("errorifexists").partitionBy(*own).parquet(f"{base}/{K.CONTRACT_DIR}")


#: Corpus folder and batch in the locator of rows that this library wrote.
WRITTEN = rf"^(.*)/{K.PACKED_DIR}/batch=([^/]*)/shard_dir=[^/]*/part=train$"


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """A stored manifest with absolute train, test and catalog files, and teacher files if it has them.

    Refuses a manifest whose contract side table is missing or not version 3.
    """
    base = manifest_dir.rstrip("/")
    if not path_exists(spark, f"{base}/{K.CONTRACT_DIR}"):
        raise ValueError(f"manifest has no contract: {base}")
    versions = spark.read.parquet(f"{base}/{K.CONTRACT_DIR}").select("contract_version").distinct().collect()
    if [r[0] for r in versions] != [M.CONTRACT_VERSION]:
        raise ValueError(f"manifest contract must be version {M.CONTRACT_VERSION}: {base}")
    man = spark.read.parquet(f"{base}/{K.MANIFEST_DIR}").withColumn("contract_version", F.lit(versions[0][0]))
    if "teacher_path" in man.columns:
        man = man.withColumn("teacher_file", paths.resolve(base, F.col("teacher_path")))
    return (man.withColumn("train_file", paths.resolve(base, F.col("train_path")))
               .withColumn("test_file", paths.resolve(base, F.col("test_path")))
               .withColumn("catalog_file", paths.resolve(base, F.col("catalog_path")))
               .withColumn("shard_dir", F.regexp_extract("train_file", r"^(.*)/train\.parquet$", 1))
               .withColumn("root", F.when(F.col("shard_dir") == "", F.regexp_extract("train_file", WRITTEN, 1)).otherwise(
                   F.expr("substring(shard_dir, 1, length(shard_dir) - length(source_shard_relpath) - 1)")))
               .withColumn("shard_relpath", F.col("source_shard_relpath"))
               .drop("shard_dir"))


def _located(records: DataFrame, packed: DataFrame | None = None, **params) -> DataFrame:
    idx = M.index_records(records, packed, **params)
    return idx.filter(F.col("kept")).select(*M.MANIFEST_COLUMNS, "root", "shard_relpath")


def manifest_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the manifest with its contract, read it back and resolve locators."""
    out = out or scratch_folder(spark, "manifest")
    records = read_table(spark, folder, CATALOG_RECORDS)
    idx = M.index_records(records)
    store_manifest(idx.filter(F.col("kept")).select(*M.MANIFEST_COLUMNS, "root", "shard_relpath"), out,
                   M.summary(idx, "include_all", "allow_any"))
    back = read_manifest(spark, out)
    return back.select("dataset_identity_key", "dataset_index", "train_file", "test_file", "catalog_file",
                       F.col("contract_version").cast("int"))


def load_corpus(manifest: DataFrame, records: DataFrame, packed: DataFrame, *,
                allow_missing_values: bool = False,
                expected_task: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows, refused, tasks) of a located manifest.

    rows: dataset_name, task, position, x, y of every dataset that passes the
    catalog lookup, both part scans, the missing-value rule, the expected task
    and has a unique name.  refused: one row per refused dataset and reason.
    tasks: one record per loaded dataset with its name, kind, split, row
    count, vector width and class count, from the part scans' aggregates.
    """
    key = C.KEY
    look = M.catalog_lookup(manifest, records).select(*key, "dataset_identity_key", "status")
    distinct = records.select(*C.CATALOG_COLUMNS).dropDuplicates()
    one = distinct.groupBy(*key).agg(F.max("record_json").alias("record_json"))
    named = M.resolve_names(manifest.join(one, key, "left")).drop("collides")
    scans = (P.packed_scan(manifest.select(*key).distinct(), packed)
             .groupBy(*key).agg(F.bool_and(F.col("status") == "ok").alias("_scan_ok"),
                                 F.sum("rows").cast("bigint").alias("_rows"),
                                 F.max("max_width").cast("bigint").alias("_width")))
    nonfinite = P.nonfinite_status(packed.select(*key, "x", "y")).select(*key, F.col("status").alias("_nf"))
    j = (named.join(look.select(*key, F.col("status").alias("_lookup")), key, "left")
              .join(scans, key, "left").join(nonfinite, key, "left"))
    reason = (F.when(F.col("_lookup") != "ok", F.concat(F.lit("catalog_"), F.col("_lookup")))
               .when(~F.coalesce(F.col("_scan_ok"), F.lit(False)), "packed_scan")
               .when(F.lit(not allow_missing_values) & (F.col("_nf") == "contains_nan_or_inf"), "non_finite")
               .when(F.lit(expected_task is not None) & (F.col("task") != F.lit(expected_task or "")),
                     "unexpected_task"))
    # One row per dataset; stored once so the refusals, the task records and
    # the rows all reuse one pass over the packed table.  Names collide only
    # among datasets that the catalog and the packed rows both confirm.
    sound = (F.col("_lookup") == "ok") & F.coalesce(F.col("_scan_ok"), F.lit(False))
    judged = materialize(j.withColumns({"reason": reason, "_sound": sound}), "load-judged")
    repeated = (judged.filter("_sound").groupBy("name").agg(F.count("*").alias("_uses"))
                .filter("_uses > 1").select(F.col("name").alias("_repeated")))
    judged = (judged.join(repeated, F.col("name") == F.col("_repeated"), "left")
              .withColumn("reason", F.coalesce("reason", F.when(F.col("_repeated").isNotNull(), "repeated_name"))))
    refused = judged.filter(F.col("reason").isNotNull()).select("dataset_identity_key", *key, "name", "reason")
    good = judged.filter(F.col("reason").isNull()).select(*key, F.col("name").alias("dataset_name"), "task")
    tasks = judged.filter(F.col("reason").isNull()).select(
        F.col("name").alias("dataset_name"), "task", "dataset_identity_key", "split",
        F.col("_rows").alias("n_rows"), F.col("_width").alias("n_features"), "n_classes", *key)
    rows = P.split_recombine(packed.select(*key, "part", "row_index", "x", "y"), good)
    out = (rows.join(good, key, "inner")
               .select("dataset_name", "task", "position", "x", "y", "row_index", *key))
    return out, refused, tasks


def load_written(spark: SparkSession, manifest_dir: str, **rules) -> tuple[DataFrame, DataFrame, DataFrame]:
    """:func:`load_corpus` for a materialized corpus, found through its manifest folder alone."""
    manifest = read_manifest(spark, manifest_dir)
    return load_corpus(manifest, *written_tables(manifest), **rules)


def written_tables(manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalog records and packed rows that a manifest's locators lead to.

    Only the names of corpus folders and batches are collected, one for each write."""
    spark = manifest.sparkSession
    written = manifest.select("root", F.regexp_extract("train_file", WRITTEN, 2).alias("batch")).where("batch <> ''")
    batches = written.groupBy("root").agg(F.sort_array(F.collect_set("batch"))).collect()
    if not batches:
        raise ValueError("the manifest lists no dataset of a materialized corpus")
    return tuple(reduce(DataFrame.unionByName, [read(spark, root, names) for root, names in batches])
                 for read in (K.read_catalog, K.read_packed))


def load_datasets(spark: SparkSession, folder: str, allow_missing_values: bool = False,
                  expected_task: str | None = None, out: str | None = None) -> DataFrame:
    """Build and store the manifest, verify its contract, and load every sound
    dataset's rows by name.

    Beside the manifest under ``out`` (by default a new folder under the
    checkpoint folder) it writes ``refused``, each refused dataset with its
    reason, and ``tasks``, one record per loaded dataset."""
    out = (out or scratch_folder(spark, "load")).rstrip("/")
    records = read_table(spark, folder, CATALOG_RECORDS)
    store_manifest(_located(records), out)
    man = read_manifest(spark, out)
    rows, refused, tasks = load_corpus(man, records, read_table(spark, folder, PACKED_ROWS),
                                       allow_missing_values=allow_missing_values, expected_task=expected_task)
    refused.write.mode("errorifexists").parquet(f"{out}/refused")
    tasks.write.mode("errorifexists").parquet(f"{out}/tasks")
    return rows.select("dataset_name", "task", "position", "x", F.col("y").cast("bigint").alias("y"))


# Materialization ------------------------------------------------------------------

def _valid_bundle(spark: SparkSession, bundles: DataFrame, bundle_path: str | None) -> DataFrame:
    """The audited row of one valid bundle; the first valid path by default.

    Raises before anything is written when the bundle is invalid."""
    audited = B.audit(bundles)
    if bundle_path is None:
        first = audited.filter(F.col("valid")).agg(F.min("path")).collect()[0][0]
        if first is None:
            raise ValueError("no valid bundle")
        bundle_path = first
    row = audited.filter(F.col("path") == bundle_path).select("valid", "violation").collect()
    if not row:
        raise ValueError(f"bundle not found: {bundle_path}")
    if not row[0]["valid"]:
        raise ValueError(f"bundle {bundle_path} is invalid: {row[0]['violation']}")
    return audited.filter(F.col("path") == bundle_path)


def catalog_records(summary: DataFrame, test_size: float, seed: int, written_at: datetime = EPOCH) -> DataFrame:
    """One canonical catalog record per materialized task (filter deferred/not_run).

    ``summary`` has the task's place (``shard``, ``dataset_index``), its figures and its bundle.
    The record keeps the bundle's name, version, selection, source path and missing-value
    stance, so the corpus explains itself without the bundle file."""
    cls = F.col("task") == "classification"
    record = F.struct(
        F.col("dataset_index").cast("bigint").alias("dataset_index"),
        F.col("task").alias("task"),
        F.col("n_train").alias("n_train"), F.col("n_test").alias("n_test"),
        F.col("n_features").cast("bigint").alias("n_features"),
        F.when(cls, F.col("n_classes")).alias("n_classes"),
        F.struct(
            F.struct(F.lit("deferred").alias("mode"), F.lit("not_run").alias("status")).alias("filter"),
            F.col("n_features").cast("bigint").alias("n_features"),
            F.when(cls, F.col("n_classes")).alias("n_classes"),
            F.lit("openml").alias("source_platform"),
            F.struct(F.col("bundle_name").alias("name"), F.col("bundle_version").alias("version"),
                     F.col("path").alias("source_path"), F.parse_json("selection_json").alias("selection"),
                     F.col("task_id").alias("task_id"), F.col("allow_missing_values").alias("allow_missing_values"))
             .alias("benchmark_bundle"),
            F.struct(F.col("task_id").alias("task_id"), F.col("dataset_name").alias("dataset_name")).alias("openml"),
            F.struct(F.col("dataset_name").alias("dataset_name")).alias("observed_task"),
            F.struct(F.col("mode").alias("mode"), F.lit(seed).alias("seed"),
                     F.lit(float(test_size)).alias("test_size")).alias("split_policy"),
        ).alias("metadata"),
    )
    text = K.canonical_json(F.to_json(record))
    return summary.select("shard", F.col("dataset_index").cast("bigint").alias("dataset_index"), text.alias("record_json"),
                          F.lit(written_at).cast("timestamp").alias("written_at"), "task_id") \
                  .withColumn("record_sha256", F.sha2(F.col("record_json"), 256))


def held_figures(held: DataFrame) -> DataFrame:
    """Rows of each part, width, classes and holdout mode of every prepared task."""
    per = (held.groupBy("task_id", "task")
           .agg(F.count_if(F.col("part") == "train").alias("n_train"), F.count_if(F.col("part") == "test").alias("n_test"),
                F.max(F.size("x")).cast("int").alias("n_features"), F.count_distinct("y").alias("_ny"),
                F.first("mode").alias("mode")))
    return per.withColumn("n_classes", F.when(F.col("task") == "classification", F.col("_ny"))).drop("_ny")


def latest_corpus(spark: SparkSession, out: str) -> int:
    """Number of the newest corpus under ``out``, 0 if there is none."""
    return next(n for n in count() if not path_exists(spark, f"{out}/corpus-{n + 1}"))


def _attempt(spark: SparkSession, path: str, mark: str = "") -> tuple[str, bool]:
    """The finished attempt at writing ``path``, or else a name for the next one, and whether it is finished.

    What a stopped attempt left stays where it is, and nothing reads it."""
    for n in count(1):
        if path_exists(spark, f"{path}-{n}{mark}/_SUCCESS"):
            return f"{path}-{n}", True
        if not path_exists(spark, f"{path}-{n}"):
            return f"{path}-{n}", False


class Materialization:
    """Prepare a bundle's tasks again, hold them out, and write packed shards,
    catalogs and a manifest into a corpus folder, ``<out>/corpus-<n>``.

    An existing output is refused, unless it is a stopped run with the same
    parameters, which is then finished: tables and batches that it completed are
    kept.  ``force`` starts the next corpus in the same output; earlier ones stay for
    their readers.  The manifest is written only after every batch is done.
    """

    def __init__(self, spark: SparkSession, folder: str, out: str, bundle_path: str | None = None,
                 test_size: float = 0.20, seed: int = 0, force: bool = False, batch_size: int = 64,
                 written_at: datetime = EPOCH):
        self.spark, self.folder, self.out = spark, folder, out.rstrip("/")
        self.test_size, self.seed, self.force = test_size, seed, force
        self.batch_size, self.written_at = batch_size, written_at
        self.bundle = _valid_bundle(spark, read_table(spark, folder, BUNDLE_FILES), bundle_path)
        self.bundle_path = self.bundle.select("path").first()[0]

    def _tasks(self) -> DataFrame:
        return B.pinned_tasks(self.bundle).select(
            "task_id", "dataset_name", "task_order", "task", "new_instances", "path", "bundle_name", "bundle_version",
            "selection_json", "allow_missing_values")

    def _parameters(self) -> str:
        """What the written rows depend on, as text."""
        tasks = [list(r) for r in self._tasks().orderBy("task_order").collect()]
        return json.dumps([self.folder, self.bundle_path, tasks, self.test_size, self.seed, self.batch_size,
                           self.written_at.isoformat()])

    def _open(self) -> None:
        """Choose the corpus folder, or refuse the output before anything is written."""
        latest = latest_corpus(self.spark, self.out)
        if not self.force and not latest and path_exists(self.spark, self.out):
            raise FileExistsError(f"output exists: {self.out}")
        self.corpus = f"{self.out}/corpus-{latest + 1 if self.force else max(latest, 1)}"
        if _attempt(self.spark, f"{self.corpus}/index", f"/{K.CONTRACT_DIR}")[1]:
            raise FileExistsError(f"output exists: {self.out}")
        parameters = self._parameters()
        stored = self._stored("parameters", lambda: self.spark.createDataFrame([(parameters,)], "value string"))
        if stored.first()[0] != parameters:
            raise FileExistsError(f"output holds a stopped run with other parameters: {self.out}")

    def _stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table of the corpus folder, built only if no earlier run finished it."""
        path, finished = _attempt(self.spark, f"{self.corpus}/{name}")
        if not finished:
            build().write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _held_out(self) -> DataFrame:
        """Prepared rows of the bundle's tasks with their part; the seed moves only the holdout."""
        meta = self.bundle.select("task", "new_instances").first()
        raw = read_table(self.spark, self.folder, RAW_CELLS).join(self._tasks().select("task_id"), "task_id", "left_semi")
        prep = Preparation(raw, read_table(self.spark, self.folder, TASK_LISTING), new_instances=int(meta["new_instances"]))
        return PR.holdout(prep.prepared(meta["task"]), self.test_size, self.seed)

    def _summary(self) -> DataFrame:
        """Per bundle task with prepared rows: shard, counts, width, classes, mode."""
        named = self._tasks().drop("task", "new_instances").withColumns({
            "shard": F.format_string("shard_%05d_%s", F.col("task_order"), slug(F.col("dataset_name"))),
            "dataset_index": F.lit(0)})
        return held_figures(self.held).join(named, "task_id", "inner")

    def _write_batch(self, summary: DataFrame, number: int) -> str:
        """Write a batch's shards, then its catalogs, which complete it, unless an earlier run did; its name."""
        name = f"{number:05d}"
        path, finished = _attempt(self.spark, f"{self.corpus}/{K.CATALOG_DIR}/batch={name}")
        if finished:
            return path.rpartition("=")[2]
        packed = f"{self.corpus}/{K.PACKED_DIR}/batch={name}"
        name = next(f"{name}-{n}" for n in count(1) if not path_exists(self.spark, f"{packed}-{n}")
                    and not path_exists(self.spark, f"{self.corpus}/{K.CATALOG_DIR}/batch={name}-{n}"))
        low = number * self.batch_size
        part = summary.filter((F.col("task_order") > low) & (F.col("task_order") <= low + self.batch_size))
        rows = (self.held.join(part.select("task_id", "shard"), "task_id", "inner")
                .withColumn("dataset_index", F.lit(0).cast("bigint")))
        K.write_packed(rows, self.corpus, name)
        K.write_catalog(catalog_records(part, self.test_size, self.seed, self.written_at), self.corpus, name)
        return name

    def run(self) -> DataFrame:
        """Write every unfinished table and batch, then the manifest; returns the summary.

        ``held`` then has the prepared rows and ``manifest`` the manifest's folder."""
        self._open()
        self.held = self._stored("held_out", self._held_out)
        summary = self._stored("summary", self._summary)
        self._stored("failed_tasks", lambda: self._tasks().join(summary.select("task_id"), "task_id", "left_anti").select(
            "task_id", "dataset_name", F.lit("no_prepared_rows").alias("reason")))
        numbers = summary.select(F.floor((F.col("task_order") - 1) / self.batch_size).cast("int")).distinct().collect()
        batches = {number: self._write_batch(summary, number) for number, in sorted(numbers)}
        self.manifest, _ = _attempt(self.spark, f"{self.corpus}/index", f"/{K.CONTRACT_DIR}")
        if batches:
            index = M.index_records(K.read_catalog(self.spark, self.corpus, batches.values()))
            places = self.spark.createDataFrame(list(batches.items()), "number int, batch string")
            places = summary.select(F.col("shard").alias("shard_relpath"), F.floor(
                (F.col("task_order") - 1) / self.batch_size).cast("int").alias("number")).join(places, "number").drop("number")
            store_manifest(index.filter("kept").select(*M.MANIFEST_COLUMNS, "root", "shard_relpath").join(
                places, "shard_relpath"), self.manifest, M.summary(index, "include_all", "allow_any"))
        return summary.select("task_id", "n_train", "n_test", "n_features", "n_classes", "mode")


def materialize_bundle(spark: SparkSession, folder: str, bundle_path: str | None = None, out: str | None = None,
                       **options) -> DataFrame:
    """Materialize one valid bundle; ``options`` are those of :class:`Materialization`."""
    return Materialization(spark, folder, out or scratch_folder(spark, "corpus"), bundle_path, **options).run()


def materialize_resume(spark: SparkSession, folder: str, bundle_path: str | None = None,
                       out: str | None = None, batch_size: int = 4) -> DataFrame:
    """Materialize in small batches, each kept if the run stops; a second call finishes a stopped one."""
    return materialize_bundle(spark, folder, bundle_path, out, batch_size=batch_size)


def materialize_load_roundtrip(spark: SparkSession, folder: str, bundle_path: str | None = None,
                               out: str | None = None) -> DataFrame:
    """Materialize a bundle, load it back through its manifest, and count the
    prepared rows that did not return unchanged."""
    job = Materialization(spark, folder, out or scratch_folder(spark, "roundtrip"), bundle_path)
    summary = job.run()
    if summary.isEmpty():
        return summary.select("task_id", *(F.lit(0).cast("bigint").alias(c) for c in
                                           ("rows_prepared", "rows_loaded", "mismatched")))
    rows, _, _ = load_written(spark, job.manifest, allow_missing_values=True)
    names = job._stored("summary", job._summary).select("task_id", "shard")
    loaded = (rows.join(names, rows["shard_relpath"] == names["shard"], "inner")
                  .select("task_id", "row_index", F.col("x").alias("x_l"), F.col("y").alias("y_l")))
    prepared = job.held.select("task_id", "row_index", F.col("x").alias("x_p"), F.col("y").cast("double").alias("y_p"))
    j = prepared.join(loaded, ["task_id", "row_index"], "full_outer")
    same = F.coalesce(F.to_json("x_p") == F.to_json("x_l"), F.lit(False)) & F.col("y_p").eqNullSafe(F.col("y_l"))
    per = (j.groupBy("task_id")
           .agg(F.count("x_p").alias("rows_prepared"), F.count("x_l").alias("rows_loaded"),
                F.count_if(~same).alias("mismatched")))
    return summary.select("task_id").join(per, "task_id", "left").select(
        "task_id", F.coalesce("rows_prepared", F.lit(0)).cast("bigint").alias("rows_prepared"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("mismatched", F.lit(0)).cast("bigint").alias("mismatched"))
