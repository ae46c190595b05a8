"""Manifest operators: index catalog records into manifest rows, summarize a
build, and profile or inspect a manifest.

A manifest has one row per selected dataset with a stable id, an identity key,
a hash split, counts, filter fields and a missing-value status.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonpath as J
from ..functions.text import is_blank, shard_number
from . import catalog as C
from . import packed as P

KEY = C.KEY

MANIFEST_COLUMNS = [
    "dataset_id", "dataset_identity_key", "source_root_id", "source_shard_relpath", "split", "task",
    "shard_id", "dataset_index", "catalog_record_sha256", "n_train", "n_test", "n_features",
    "n_classes", "filter_mode", "filter_status", "filter_accepted", "missing_value_policy",
    "missing_value_status", "teacher_available",
]
MANIFEST_ORDER = ["source_root_id", "source_shard_relpath", "dataset_index", "dataset_identity_key",
                  "dataset_id"]
CONTRACT_VERSION = 3


def index_records(records: DataFrame, packed: DataFrame | None = None, *,
                  filter_policy: str = "include_all", missing_value_policy: str = "allow_any",
                  id_prefix: str = C.DEFAULT_ID_PREFIX, train_ratio: float = C.DEFAULT_TRAIN_RATIO,
                  val_ratio: float = C.DEFAULT_VAL_RATIO,
                  curated_roots: Iterable[str] | None = None,
                  root_flags: DataFrame | None = None) -> DataFrame:
    """Every discovered ('ok') catalog row with its manifest fields and flags.

    Flags: ``filter_kept`` (kept by the filter policy), ``kept`` (also kept by
    the missing-value policy).  ``root_flags`` (root, curated), when given,
    limits indexing to its roots and decides curation per root.  Its other columns are
    kept, so a root can be listed for several manifests.  Rows not kept by the filter policy carry a null
    missing-value status.  Under allow_any no packed row is read.
    """
    C.check_ratios(train_ratio, val_ratio)
    resolved = C.resolve(C.scan_ok(records))
    curated_column = None
    if root_flags is not None:
        resolved = resolved.join(root_flags.withColumnRenamed("curated", "_curated"), "root", "inner")
        curated_column = "_curated"
    marked = C.mark_curated(resolved, curated_roots, curated_column).withColumn(
        "filter_kept", C.selected_by_policy(filter_policy))
    kept_by_filter = marked.filter(F.col("filter_kept"))
    dropped_by_filter = (marked.filter(~F.col("filter_kept"))
                         .withColumn("missing_value_status", F.lit(None).cast("string"))
                         .withColumn("missing_kept", F.lit(False)))
    checked = P.missing_policy(kept_by_filter, packed, missing_value_policy)
    both = checked.unionByName(dropped_by_filter)
    ident = C.hash_split(C.identity(both, id_prefix), "identity_key", train_ratio, val_ratio)
    return (ident
            .withColumn("kept", F.col("filter_kept") & F.col("missing_kept"))
            .withColumn("missing_value_policy", F.lit(missing_value_policy))
            .withColumn("shard_id", shard_number("shard_relpath"))
            .withColumnRenamed("identity_key", "dataset_identity_key")
            .withColumn("source_shard_relpath", F.col("shard_relpath"))
            .withColumn("catalog_record_sha256", F.col("digest")))


def manifest_rows(indexed: DataFrame, keep_location: bool = False) -> DataFrame:
    """The manifest columns of the kept rows of :func:`index_records`."""
    cols = MANIFEST_COLUMNS + (["root", "shard_relpath"] if keep_location else [])
    return indexed.filter(F.col("kept")).select(*cols)


def summary(indexed: DataFrame, filter_policy: str, missing_value_policy: str, by: str | None = None) -> DataFrame:
    """One-row build summary: counts, per-split counts, two status histograms
    and sorted warnings.  With ``by``, a row for each value of that column."""
    of = [by] if by else []
    on = of or ["_k"]
    keyed = (lambda table: table) if by else (lambda table: table.withColumn("_k", F.lit(1)))
    status_bucket = F.coalesce(F.col("filter_status"), F.lit("missing"))
    cells = (indexed.groupBy(*of, status_bucket.alias("fs"), "filter_kept", "missing_value_status", "kept",
                             "split")
             .agg(F.count(F.lit(1)).alias("n")))
    fs_counts = cells.groupBy(*of, "fs").agg(F.sum("n").alias("n"))
    ms_counts = (cells.filter(F.col("filter_kept")).groupBy(*of, "missing_value_status")
                 .agg(F.sum("n").alias("n")))
    totals = keyed(cells.groupBy(*of).agg(
        F.sum("n").alias("discovered"),
        F.sum(F.when(F.col("kept"), F.col("n")).otherwise(0)).alias("selected"),
        F.sum(F.when(F.col("kept") & (F.col("split") == "train"), F.col("n")).otherwise(0)).alias("n_train_split"),
        F.sum(F.when(F.col("kept") & (F.col("split") == "val"), F.col("n")).otherwise(0)).alias("n_val"),
        F.sum(F.when(F.col("kept") & (F.col("split") == "test"), F.col("n")).otherwise(0)).alias("n_test_split"),
        F.sum(F.when(~F.col("filter_kept"), F.col("n")).otherwise(0)).alias("_by_filter"),
        F.sum(F.when(F.col("filter_kept") & ~F.col("kept"), F.col("n")).otherwise(0)).alias("_by_missing"),
        F.sum(F.when(F.col("fs").isin("missing", "not_run", "rejected"), F.col("n")).otherwise(0))
         .alias("_unfiltered"),
    ))
    fs_map = keyed(fs_counts.groupBy(*of).agg(
        F.map_from_entries(F.collect_list(F.struct("fs", "n"))).alias("filter_status_counts")))
    ms_map = keyed(ms_counts.groupBy(*of).agg(
        F.map_from_entries(F.collect_list(F.struct("missing_value_status", "n"))).alias("missing_status_counts")))
    warnings = F.array_compact(F.array(
        F.when(F.lit(filter_policy == "include_all") & (F.col("_unfiltered") > 0), F.lit("unfiltered_records")),
        F.when(F.lit(filter_policy == "accepted_only") & (F.col("_by_filter") > 0), F.lit("excluded_by_filter")),
        F.when(F.lit(missing_value_policy == "forbid_any") & (F.col("_by_missing") > 0),
               F.lit("excluded_by_missing_values")),
    ))
    out = totals.join(fs_map, on, "left").join(ms_map, on, "left")
    return out.select(
        *of,
        F.coalesce(F.col("discovered"), F.lit(0)).cast("bigint").alias("discovered"),
        F.coalesce(F.col("selected"), F.lit(0)).cast("bigint").alias("selected"),
        (F.coalesce(F.col("discovered"), F.lit(0)) - F.coalesce(F.col("selected"), F.lit(0)))
        .cast("bigint").alias("excluded"),
        F.coalesce(F.col("n_train_split"), F.lit(0)).cast("bigint").alias("n_train_split"),
        F.coalesce(F.col("n_val"), F.lit(0)).cast("bigint").alias("n_val"),
        F.coalesce(F.col("n_test_split"), F.lit(0)).cast("bigint").alias("n_test_split"),
        F.col("filter_status_counts").cast("map<string,bigint>").alias("filter_status_counts"),
        F.coalesce(F.col("missing_status_counts"), F.create_map()).cast("map<string,bigint>").alias("missing_status_counts"),
        F.array_sort(warnings).alias("warnings"),
    )


def inspect(manifest: DataFrame) -> DataFrame:
    """Dataset counts by split, task, task and split, filter status, missing
    status, and task and missing status, in one aggregation."""
    null = F.lit(None).cast("string")
    fs = F.coalesce(F.col("filter_status"), F.lit("missing"))
    groups = F.array(
        F.struct(F.lit("split").alias("grouping"), F.col("split").alias("a"), null.alias("b")),
        F.struct(F.lit("task").alias("grouping"), F.col("task").alias("a"), null.alias("b")),
        F.struct(F.lit("task_split").alias("grouping"), F.col("task").alias("a"), F.col("split").alias("b")),
        F.struct(F.lit("filter_status").alias("grouping"), fs.alias("a"), null.alias("b")),
        F.struct(F.lit("missing_status").alias("grouping"), F.col("missing_value_status").alias("a"),
                 null.alias("b")),
        F.struct(F.lit("task_missing_status").alias("grouping"), F.col("task").alias("a"),
                 F.col("missing_value_status").alias("b")),
    )
    return (manifest.select(F.inline(groups))
                    .groupBy("grouping", "a", "b").agg(F.count(F.lit(1)).alias("datasets")))


def task_split_coverage(manifest: DataFrame) -> DataFrame:
    def nonblank(c: str):
        return F.when(~is_blank(c), F.col(c))
    return (manifest.groupBy("task")
            .agg(F.count(F.lit(1)).alias("datasets"),
                 F.count_if(F.col("n_train") > 0).alias("with_train"),
                 F.count_if(F.col("n_test") > 0).alias("with_test"),
                 F.min("n_features").alias("min_features"),
                 F.max("n_features").alias("max_features"),
                 F.count_distinct(nonblank("source_root_id")).alias("distinct_roots"),
                 F.count_distinct(nonblank("dataset_id")).alias("distinct_ids")))


def class_count_histogram(manifest: DataFrame) -> DataFrame:
    return (manifest.filter((F.col("task") == "classification") & F.col("n_classes").isNotNull())
                    .groupBy("n_classes").agg(F.count(F.lit(1)).alias("datasets")))


def profile(manifest: DataFrame) -> DataFrame:
    """One-row profile: row, feature and class statistics, the policy and a
    three-valued no-missing flag."""
    rows = F.col("n_train") + F.col("n_test")
    feat = F.when(F.col("n_features") >= 0, F.col("n_features"))
    cls = F.when((F.col("task") == "classification") & F.col("n_classes").isNotNull(), F.col("n_classes"))
    st = F.col("missing_value_status")
    return manifest.agg(
        F.count(F.lit(1)).alias("records"),
        F.min(rows).alias("rows_min"), F.max(rows).alias("rows_max"), F.avg(rows).alias("rows_mean"),
        F.count(feat).alias("features_count"), F.min(feat).alias("features_min"),
        F.max(feat).alias("features_max"), F.avg(feat).alias("features_mean"),
        F.count(cls).alias("classes_count"), F.min(cls).alias("classes_min"),
        F.max(cls).alias("classes_max"), F.avg(cls).alias("classes_mean"),
        F.when(F.count_distinct("missing_value_policy") == 1, F.max("missing_value_policy")).alias("policy"),
        F.when(F.bool_or(st == "contains_nan_or_inf"), F.lit(False))
         .when(F.count(F.lit(1)) > 0, F.when(F.bool_and(F.coalesce(st == "clean", F.lit(False))), F.lit(True)))
         .alias("all_records_no_missing"),
    )


def top_shards(manifest: DataFrame, limit: int = 10) -> DataFrame:
    """The shard paths holding most datasets; ties by first appearance in
    manifest order (smallest root id holding the path, then the path)."""
    per_path = (manifest.groupBy("source_shard_relpath")
                .agg(F.count(F.lit(1)).alias("datasets"), F.min("source_root_id").alias("_first_root")))
    top = per_path.orderBy(F.desc("datasets"), "_first_root", "source_shard_relpath").limit(limit)
    w = Window.orderBy(F.desc("datasets"), "_first_root", "source_shard_relpath")
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("_k", F.lit(1))
    distinct = per_path.agg(F.count(F.lit(1)).alias("distinct_paths")).withColumn("_k", F.lit(1))
    return (ranked.join(F.broadcast(distinct), "_k")
                  .select("rank", F.col("source_shard_relpath").alias("shard_relpath"), "datasets",
                          "distinct_paths"))


def split_row_totals(manifest: DataFrame) -> DataFrame:
    return (manifest.groupBy("split")
            .agg(F.count(F.lit(1)).alias("datasets"),
                 F.sum(F.when(F.col("n_train") >= 0, F.col("n_train")).otherwise(0)).cast("bigint").alias("train_rows"),
                 F.sum(F.when(F.col("n_test") >= 0, F.col("n_test")).otherwise(0)).cast("bigint").alias("test_rows"),
                 F.count_if((F.col("n_train") == -1) | (F.col("n_test") == -1)).alias("unknown_counts")))


def catalog_lookup(manifest_located: DataFrame, records: DataFrame) -> DataFrame:
    """For each manifest row, its distinct catalog rows by key: 'no_match',
    'ambiguous', 'digest_mismatch', 'not_object' or 'ok'."""
    distinct = records.select(*C.CATALOG_COLUMNS).dropDuplicates()
    per_key = distinct.groupBy(*KEY).agg(F.count(F.lit(1)).alias("matches"),
                                         F.max("record_json").alias("_json"))
    joined = manifest_located.join(per_key, on=KEY, how="left")
    matches = F.coalesce(F.col("matches"), F.lit(0).cast("bigint"))
    status = (F.when(matches == 0, "no_match")
               .when(matches > 1, "ambiguous")
               .when(~F.coalesce(F.sha2(F.col("_json"), 256) == F.col("catalog_record_sha256"), F.lit(False)),
                     "digest_mismatch")
               .when(~J.is_object(J.parse(F.col("_json"))), "not_object")
               .otherwise("ok"))
    return joined.withColumn("matches", matches).withColumn("status", status).drop("_json")


def display_name(v) -> tuple:
    """(name, source) from a parsed record: metadata.openml.dataset_name, else
    observed_task.dataset_name (under metadata, or top level when metadata is
    not an object), else null; each counts only as a non-blank string."""
    meta_obj = J.is_object(v, "$.metadata")
    openml = F.when(meta_obj & J.is_object(v, "$.metadata.openml"),
                    J.get_nonblank_str(v, "$.metadata.openml.dataset_name"))
    observed = F.when(meta_obj, F.when(J.is_object(v, "$.metadata.observed_task"),
                                       J.get_nonblank_str(v, "$.metadata.observed_task.dataset_name"))) \
                .otherwise(F.when(J.is_object(v, "$.observed_task"),
                                  J.get_nonblank_str(v, "$.observed_task.dataset_name")))
    return openml, observed


def resolve_names(manifest_with_json: DataFrame) -> DataFrame:
    """Add ``name``, ``source`` and ``collides`` from the record text in
    ``record_json``."""
    v = J.parse(F.col("record_json"))
    openml, observed = display_name(v)
    with_name = (manifest_with_json
                 .withColumn("_openml", openml).withColumn("_observed", observed)
                 .withColumn("name", F.coalesce("_openml", "_observed", "dataset_id"))
                 .withColumn("source", F.when(F.col("_openml").isNotNull(), "openml")
                             .when(F.col("_observed").isNotNull(), "observed_task")
                             .otherwise("dataset_id"))
                 .drop("_openml", "_observed"))
    counts = with_name.groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
    return (with_name.join(counts, on="name", how="left")
                     .withColumn("collides", F.col("_n") > 1).drop("_n"))
