"""Catalog, manifest and packed-row queries over a folder of input tables.

Each function takes ``(spark, folder)`` plus keyword parameters and returns a
DataFrame with flat, documented columns.  None of them collects rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators import manifest as M
from ..operators import packed as P
from ..session import materialize, scratch_folder
from ..sources import corpus as K
from ..sources.tables import CATALOG_RECORDS, PACKED_ROWS, TEACHER_PROBS, read_table
from .storage_jobs import read_manifest, store_manifest

KEY = C.KEY


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG_RECORDS)


def _packed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PACKED_ROWS)


# Catalog ------------------------------------------------------------------

def catalog_scan(spark: SparkSession, folder: str, quarantine_out: str | None = None) -> DataFrame:
    """Distinct catalog rows with their JSON status and settled digest.

    Rows that are not 'ok' are written, whole and with their status as the
    reason, to a side table at ``quarantine_out`` (by default a new folder
    under the checkpoint folder)."""
    scanned = materialize(C.scan(_records(spark, folder)).drop("v"), "catalog-scan")
    out = quarantine_out or scratch_folder(spark, "catalog-quarantine")
    (scanned.filter(F.col("status") != "ok").withColumnRenamed("status", "reason")
            .write.mode("errorifexists").parquet(out))
    return scanned.select(*KEY, "status", "digest", "digest_source")


def catalog_checksum_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalog rows whose stored SHA-256 is absent, matches or not."""
    return C.checksum_verdict(_records(spark, folder)).select(*KEY, "verdict")


def catalog_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields derived from every valid catalog record."""
    return C.resolve(C.scan_ok(_records(spark, folder))).select(
        *KEY, "task", "n_train", "n_test", "n_features", "n_classes", "filter_mode", "filter_status",
        "filter_accepted", "teacher_available")


def curation_filter(spark: SparkSession, folder: str, filter_policy: str = "include_all") -> DataFrame:
    """Records kept by the filter policy, with curated roots' unlabelled
    records marked accepted."""
    resolved = C.resolve(C.scan_ok(_records(spark, folder)))
    return C.curation_filter(resolved, filter_policy).select(
        *KEY, "filter_mode", "filter_status", "filter_accepted")


def dataset_identity(spark: SparkSession, folder: str, id_prefix: str = C.DEFAULT_ID_PREFIX) -> DataFrame:
    """Dataset id and identity key of every valid record."""
    return C.identity(C.scan_ok(_records(spark, folder)), id_prefix).select(
        *KEY, "dataset_id", "identity_key", "source_root_id", "canonical")


def hash_split(spark: SparkSession, folder: str, train_ratio: float = C.DEFAULT_TRAIN_RATIO,
               val_ratio: float = C.DEFAULT_VAL_RATIO) -> DataFrame:
    """Bucket and split of every identity key."""
    ident = C.identity(C.scan_ok(_records(spark, folder)))
    return C.hash_split(ident, "identity_key", train_ratio, val_ratio).select(
        "identity_key", "bucket", "split")


def accepted_per_split(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted datasets per task kind and split (accepted_only policy)."""
    resolved = C.resolve(C.scan_ok(_records(spark, folder)))
    kept = C.curation_filter(resolved, "accepted_only")
    split = C.hash_split(C.identity(kept))
    return split.groupBy("task", "split").agg(F.count(F.lit(1)).alias("datasets"))


def manifest_changes(spark: SparkSession, folder: str, cutoff: datetime = datetime(2026, 4, 1, tzinfo=timezone.utc),
                     old: dict | None = None, new: dict | None = None) -> DataFrame:
    """Datasets added, removed or moved between the manifest of the catalog rows
    written before ``cutoff`` and that of all rows.

    ``old`` and ``new`` are the builds' parameters; by default the new build takes
    accepted datasets only and splits 80/10/10.  A dataset has moved when its
    split or its set of filter statuses differs.  No rows when either manifest
    would be empty.
    """
    records = _records(spark, folder)
    new = {"filter_policy": "accepted_only", "train_ratio": 0.80, "val_ratio": 0.10} if new is None else new

    def side(rows: DataFrame, name: str, params: dict) -> DataFrame:
        packed = _packed(spark, folder) if params.get("missing_value_policy") == "forbid_any" else None
        statuses = F.array_sort(F.collect_set(F.coalesce("filter_status", F.lit("missing"))))
        return materialize(M.manifest_rows(M.index_records(rows, packed, **params)).groupBy("dataset_identity_key").agg(
            F.min("split").alias(f"{name}_split"), statuses.alias(f"{name}_statuses")), f"{name}-manifest")

    left = side(records.filter(F.col("written_at") < F.lit(cutoff)), "old", old or {})
    right = side(records, "new", new)
    change = (F.when(F.col("old_split").isNull(), "added").when(F.col("new_split").isNull(), "removed")
               .when((F.col("old_split") != F.col("new_split")) | (F.col("old_statuses") != F.col("new_statuses")), "moved"))
    both = left.join(right, "dataset_identity_key", "full_outer").withColumn("change", change)
    if left.isEmpty() or right.isEmpty():
        both = both.limit(0)
    return both.filter(F.col("change").isNotNull()).select(
        "dataset_identity_key", "change", "old_split", "new_split", "old_statuses", "new_statuses")


def corpus_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of each manifest row that its stored rows contradict.

    One aggregation of the packed rows per dataset gives the counts of both
    parts and the ranges of widths and labels.  Figures that a record doesn't
    state are never contradicted.
    """
    width = F.when(F.col("x").isNull(), 0).otherwise(F.size("x"))
    stored = (_packed(spark, folder).filter(F.col("part").isin(*P.PARTS)).groupBy(*KEY)
              .agg(F.count_if(F.col("part") == "train").alias("rows_train"),
                   F.count_if(F.col("part") == "test").alias("rows_test"),
                   F.min(width).alias("_narrow"), F.max(width).alias("_wide"),
                   F.min("y").alias("_low"), F.max("y").alias("_high")))
    rows = _located_manifest(spark, folder).join(stored, KEY, "left").fillna(0, ["rows_train", "rows_test"])
    known = lambda name: F.col(name) != -1
    wrong = {
        "n_train": known("n_train") & (F.col("n_train") != F.col("rows_train")),
        "n_test": known("n_test") & (F.col("n_test") != F.col("rows_test")),
        "n_features": known("n_features") & ((F.col("_narrow") != F.col("n_features"))
                                             | (F.col("_wide") != F.col("n_features"))),
        "n_classes": (F.col("task") == "classification") & known("n_classes")
                     & ((F.col("_low") < 0) | (F.col("_high") >= F.col("n_classes"))),
    }
    return rows.select(*KEY, "dataset_identity_key", "rows_train", "rows_test", F.array_compact(
        F.array(*[F.when(test, F.lit(name)) for name, test in wrong.items()])).alias("mismatches"))


# Packed rows ---------------------------------------------------------------

def nonfinite_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per packed dataset: rows, whether x or y offends, and the status."""
    return P.nonfinite_status(_packed(spark, folder).select(*KEY, "x", "y")).select(
        *KEY, "rows", "x_bad", "y_bad", "status")


def missing_policy(spark: SparkSession, folder: str, policy: str = "allow_any") -> DataFrame:
    """Missing-value status of every curated record under a policy."""
    resolved = C.resolve(C.scan_ok(_records(spark, folder)))
    kept = C.curation_filter(resolved, "include_all")
    packed = _packed(spark, folder) if policy == "forbid_any" else None
    return P.missing_policy(kept, packed, policy).select(
        *KEY, "missing_value_status", F.col("missing_kept").alias("kept"))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per packed dataset, part and label with the label's share."""
    return P.class_balance(_packed(spark, folder).select(*KEY, "part", "y")).select(
        *KEY, "part", "y", "rows", "share")


def holdout_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows of each dataset that its training rows repeat, which makes any score on them too good."""
    return P.holdout_overlap(_packed(spark, folder).select(*KEY, "part", "x", "y"))


def baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of each dataset's best constant answer, the floor for a model trained on the corpus."""
    return P.baseline_scores(_located_manifest(spark, folder), _packed(spark, folder).select(*KEY, "part", "y"))


def orphan_packed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset keys present only in packed rows or only in the catalog."""
    return P.orphans(_packed(spark, folder).select(*KEY), _records(spark, folder).select(*KEY))


def feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and feature slot: counts, range, mean and deviation."""
    return P.feature_stats(_packed(spark, folder)).select(
        *KEY, "slot", "finite", "bad", "min", "max", "mean", "stddev")


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and median of every feature slot."""
    return P.feature_quantiles(_packed(spark, folder))


def _flag(c: str):
    return F.coalesce(F.col(c), F.lit(False))


def shard_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every shard found in catalogs or packed rows, with what it holds."""
    from ..functions.text import shard_number
    cat = (_records(spark, folder).select("root", "shard_relpath").distinct()
           .withColumn("has_catalog", F.lit(True)))
    parts = (_packed(spark, folder).groupBy("root", "shard_relpath")
             .agg(F.bool_or(F.col("part") == "train").alias("has_train"),
                  F.bool_or(F.col("part") == "test").alias("has_test")))
    j = cat.join(parts, on=["root", "shard_relpath"], how="full_outer")
    return (j.select("root", "shard_relpath",
                     shard_number("shard_relpath").alias("shard_id"),
                     _flag("has_catalog").alias("has_catalog"), _flag("has_train").alias("has_train"),
                     _flag("has_test").alias("has_test"))
             .withColumn("status", F.when(~F.col("has_catalog"), "missing_catalog")
                         .when(~F.col("has_train") | ~F.col("has_test"), "missing_split")
                         .otherwise("ok")))


# Manifest -------------------------------------------------------------------

def indexed(spark: SparkSession, folder: str, *, filter_policy: str = "include_all",
            missing_value_policy: str = "allow_any", id_prefix: str = C.DEFAULT_ID_PREFIX,
            train_ratio: float = C.DEFAULT_TRAIN_RATIO, val_ratio: float = C.DEFAULT_VAL_RATIO,
            curated_roots=None) -> DataFrame:
    """All discovered records with manifest fields and keep flags."""
    packed = _packed(spark, folder) if missing_value_policy == "forbid_any" else None
    return M.index_records(_records(spark, folder), packed, filter_policy=filter_policy,
                           missing_value_policy=missing_value_policy, id_prefix=id_prefix,
                           train_ratio=train_ratio, val_ratio=val_ratio, curated_roots=curated_roots)


def manifest_of(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Manifest rows of every selected dataset, not written."""
    return M.manifest_rows(indexed(spark, folder, **params))


def build_manifest(spark: SparkSession, folder: str, out: str | None = None,
                   filter_policy: str = "include_all", missing_value_policy: str = "allow_any",
                   **params) -> DataFrame:
    """The indexing job: catalogs (and packed rows under forbid_any) to a
    stored manifest.

    Under ``out`` (by default a new folder under the checkpoint folder) it
    writes ``quarantine``, the catalog rows that are not valid JSON objects
    with the reason; then, when something is discovered and selected, the
    manifest in manifest order with locators relative to ``out`` and, last,
    the one-row version-3 contract carrying the build summary.  Nothing
    discovered or nothing selected is an error: no manifest is written and
    no rows are returned.  Returns the manifest rows as read back.
    """
    out = (out or scratch_folder(spark, "manifest-build")).rstrip("/")
    records = _records(spark, folder)
    (C.scan(records).filter(F.col("status") != "ok").drop("v").withColumnRenamed("status", "reason")
         .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    return store_index(indexed(spark, folder, filter_policy=filter_policy, missing_value_policy=missing_value_policy,
                               **params), out, filter_policy, missing_value_policy)


def store_index(idx: DataFrame, out: str, filter_policy: str, missing_value_policy: str) -> DataFrame:
    """Store the selected records as a manifest with its summary, and read it
    back; nothing is written when none is selected."""
    spark = idx.sparkSession
    idx = materialize(idx, "manifest-index")
    summary = M.summary(idx, filter_policy, missing_value_policy)
    counts = summary.select("discovered", "selected").first()
    if counts is None or not counts["discovered"] or not counts["selected"]:
        return spark.createDataFrame([], idx.select(*M.MANIFEST_COLUMNS).schema)
    store_manifest(idx.filter(F.col("kept")).select(*M.MANIFEST_COLUMNS, "root", "shard_relpath"), out, summary)
    return read_manifest(spark, out).select(*M.MANIFEST_COLUMNS)


def build_summary(spark: SparkSession, folder: str, filter_policy: str = "include_all",
                  missing_value_policy: str = "allow_any", **params) -> DataFrame:
    """One-row summary of a manifest build."""
    idx = indexed(spark, folder, filter_policy=filter_policy,
                  missing_value_policy=missing_value_policy, **params)
    return M.summary(idx, filter_policy, missing_value_policy)


def manifest_inspect(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset counts of the manifest by six groupings."""
    return M.inspect(manifest_of(spark, folder))


def task_split_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per task kind: datasets, train and test coverage, feature range, roots, ids."""
    return M.task_split_coverage(manifest_of(spark, folder))


def class_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Classification datasets per class count."""
    return M.class_count_histogram(manifest_of(spark, folder))


def manifest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the manifest."""
    return M.profile(manifest_of(spark, folder))


def top_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The ten shard paths holding the most datasets."""
    return M.top_shards(manifest_of(spark, folder))


def split_row_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test rows per manifest split."""
    return M.split_row_totals(manifest_of(spark, folder))


def _located_manifest(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    idx = indexed(spark, folder)
    return idx.filter(F.col("kept")).select(*M.MANIFEST_COLUMNS, "root", "shard_relpath", *extra)


def catalog_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each manifest row's catalog record, verified."""
    man = _located_manifest(spark, folder)
    return M.catalog_lookup(man, _records(spark, folder)).select(
        "dataset_identity_key", *KEY, "matches", "status")


def packed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per manifest dataset and part: rows, widths and a status."""
    man = _located_manifest(spark, folder).select(*KEY)
    return P.packed_scan(man, _packed(spark, folder)).select(
        *KEY, "part", "rows", "min_width", "max_width", "status")


def _recombinable_keys(spark: SparkSession, folder: str) -> DataFrame:
    man = _located_manifest(spark, folder).select(*KEY)
    scanned = P.packed_scan(man, _packed(spark, folder))
    return (scanned.groupBy(*KEY).agg(F.bool_and(F.col("status") == "ok").alias("_ok"))
                   .filter(F.col("_ok")).select(*KEY))


def split_recombine(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test rows of each sound dataset in one ordered sequence."""
    out = P.split_recombine(_packed(spark, folder).select(*KEY, "part", "row_index", "y"),
                            _recombinable_keys(spark, folder))
    return out.select(*KEY, "position", "part", "row_index", "mode", "y")


def located_teachers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Teacher rows of the datasets whose record offers them, read through a stored manifest.

    Under ``out`` (by default a new folder under the checkpoint folder) it writes the
    teacher rows and a manifest whose ``teacher_path`` leads to them.  The locator is null
    where the record offers none or the shard has no teacher rows.
    """
    out = (out or scratch_folder(spark, "teacher-manifest")).rstrip("/")
    teacher = read_table(spark, folder, TEACHER_PROBS)
    K.write_teacher(teacher, out)
    stored = teacher.select("root", "shard_relpath").distinct().withColumn("_stored", F.lit(True))
    located = _located_manifest(spark, folder).join(stored, ["root", "shard_relpath"], "left")
    offered = F.col("teacher_available") & F.col("_stored")
    store_manifest(located.withColumn("teacher_file", F.when(offered, K.teacher_file(out))).drop("_stored"), out)
    return K.read_teacher(read_manifest(spark, out))


def teacher_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Teacher probabilities of datasets whose record offers them, in row order."""
    teacher = located_teachers(spark, folder)
    return P.teacher_positions(teacher, teacher).select(*KEY, "position", "row_index", "class_probs")


def teacher_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How well each dataset's teacher predicts its test labels, as a mark for models trained on the corpus."""
    resolved = C.resolve(C.scan_ok(_records(spark, folder)))
    return P.teacher_scores(located_teachers(spark, folder, out), latest_per_key(resolved), _packed(spark, folder))


def teacher_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every teacher probability row."""
    resolved = C.resolve(C.scan_ok(_records(spark, folder)))
    latest = latest_per_key(resolved).select(*KEY, "n_classes")
    teacher = read_table(spark, folder, TEACHER_PROBS)
    return P.teacher_validate(teacher, latest, _packed(spark, folder)).select(
        *KEY, "row_index", "status")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per dataset key: latest written_at, then greatest record_json."""
    from pyspark.sql import Window
    w = Window.partitionBy(*KEY).orderBy(F.desc("written_at"), F.desc("record_json"))
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dataset_name_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Display name of every manifest dataset and whether it collides."""
    man = _located_manifest(spark, folder, extra=("record_json",))
    return M.resolve_names(man).select("dataset_identity_key", "dataset_index", "name", "source", "collides")
