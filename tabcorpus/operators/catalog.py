"""Catalog operators: scan, checksum, record resolution, curation, identity and
hash split.

A catalog row describes one dataset of one shard: ``(root, shard_relpath,
dataset_index)`` is its key and ``record_json`` an open JSON object.  Each
operator adds columns to the rows it receives; the public query functions in
``tabcorpus.plans.queries`` select the documented columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonpath as J
from ..functions.hashing import md5_mod, split_of_bucket
from ..functions.text import is_blank, is_hex32, last_segment

KEY = ["root", "shard_relpath", "dataset_index"]
CATALOG_COLUMNS = ["root", "shard_relpath", "dataset_index", "record_json", "record_sha256",
                   "written_at"]

SPLIT_BUCKETS = 10_000
DEFAULT_TRAIN_RATIO = 0.90
DEFAULT_VAL_RATIO = 0.05
DEFAULT_ID_PREFIX = "request_"
FILTER_POLICIES = ("include_all", "accepted_only")


def scan(records: DataFrame) -> DataFrame:
    """Distinct catalog rows with a JSON status and a settled digest.

    status: 'bad_json' (null or not strict JSON), 'not_object', or 'ok'.
    digest: the stored SHA-256 when not blank (trusted as is), else recomputed
    from the UTF-8 text.  Adds the parsed record as variant column ``v``.
    """
    rows = records.select(*CATALOG_COLUMNS).dropDuplicates()
    v = J.parse(F.col("record_json"))
    stored_blank = is_blank("record_sha256")
    return (rows
            .withColumn("v", v)
            .withColumn("status",
                        F.when(F.col("v").isNull(), "bad_json")
                         .when(~J.is_object(F.col("v")), "not_object")
                         .otherwise("ok"))
            .withColumn("digest_source",
                        F.when(F.col("record_json").isNull(), F.lit(None))
                         .when(stored_blank, "recomputed").otherwise("stored"))
            .withColumn("digest",
                        F.when(F.col("digest_source") == "stored", F.col("record_sha256"))
                         .when(F.col("digest_source") == "recomputed",
                               F.sha2(F.col("record_json"), 256))))


def scan_ok(records: DataFrame) -> DataFrame:
    """The 'ok' rows of :func:`scan`."""
    return scan(records).filter(F.col("status") == "ok")


def checksum_verdict(records: DataFrame) -> DataFrame:
    """Distinct catalog rows with verdict 'absent', 'match' or 'mismatch'."""
    rows = records.select(*CATALOG_COLUMNS).dropDuplicates()
    stored = F.col("record_sha256")
    actual = F.sha2(F.col("record_json"), 256)
    verdict = (F.when(is_blank(stored), "absent")
                .when(F.coalesce(F.lower(stored) == actual, F.lit(False)), "match")
                .otherwise("mismatch"))
    return rows.withColumn("verdict", verdict)


def _int_with_fallback(v: Column, key: str) -> Column:
    """Top-level integer when the key is present (an explicit null stays null),
    else the metadata object's integer."""
    meta_is_obj = J.is_object(v, "$.metadata")
    return F.when(J.present(v, f"$.{key}"), J.get_int(v, f"$.{key}")) \
            .when(meta_is_obj, J.get_int(v, f"$.metadata.{key}"))


def _valid_task(c: Column) -> Column:
    return F.when(c.isin("classification", "regression"), c)


def resolve(ok_rows: DataFrame) -> DataFrame:
    """Derive task kind, counts, filter fields and teacher flag from ``v``.

    Integers count only as JSON integers.  ``n_features`` and ``n_classes`` fall
    back to ``metadata`` only when the top-level key is absent.  The task is the
    top-level task, else ``metadata.config.dataset.task``, else classification
    when ``n_classes`` (from metadata when it is an object) is non-null.
    """
    v = F.col("v")
    meta_obj = J.is_object(v, "$.metadata")
    n_classes_for_task_present = F.when(
        meta_obj, ~J.is_null_or_absent(v, "$.metadata.n_classes")
    ).otherwise(~J.is_null_or_absent(v, "$.n_classes"))
    task = F.coalesce(
        _valid_task(J.get_str(v, "$.task")),
        F.when(meta_obj, _valid_task(J.get_str(v, "$.metadata.config.dataset.task"))),
        F.when(n_classes_for_task_present, F.lit("classification")).otherwise("regression"),
    )
    filt_obj = meta_obj & J.is_object(v, "$.metadata.filter")
    teacher_obj = J.is_object(v, "$.teacher_conditionals")
    return (ok_rows
            .withColumn("task", task)
            .withColumn("n_train", F.coalesce(J.get_int(v, "$.n_train"), F.lit(-1).cast("bigint")))
            .withColumn("n_test", F.coalesce(J.get_int(v, "$.n_test"), F.lit(-1).cast("bigint")))
            .withColumn("n_features", F.coalesce(_int_with_fallback(v, "n_features"),
                                                 F.lit(-1).cast("bigint")))
            .withColumn("n_classes", _int_with_fallback(v, "n_classes"))
            .withColumn("filter_mode", F.when(filt_obj, J.get_nonblank_str(v, "$.metadata.filter.mode")))
            .withColumn("filter_status",
                        F.when(filt_obj, J.get_nonblank_str(v, "$.metadata.filter.status")))
            .withColumn("filter_accepted",
                        F.when(filt_obj, J.get_bool(v, "$.metadata.filter.accepted")))
            .withColumn("teacher_available",
                        teacher_obj & F.coalesce(J.get_bool(v, "$.teacher_conditionals.available"),
                                                 F.lit(False))))


def curated_flag(curated_roots: Iterable[str] | None = None) -> Column:
    """A root is curated when its last segment is 'curated', or, when the caller
    names the curated roots (as a handoff does), only when it is one of them."""
    if curated_roots is None:
        return last_segment("root") == "curated"
    roots = [r.rstrip("/") for r in curated_roots]
    if not roots:
        return F.lit(False)
    return F.regexp_replace(F.col("root"), "/+$", "").isin(roots)


def mark_curated(resolved: DataFrame, curated_roots: Iterable[str] | None = None,
                 curated_column: str | None = None) -> DataFrame:
    """Records without any filter label in curated roots become
    (curated, accepted, true).  ``curated_column`` names a boolean column that
    decides curation per row instead of the root's name."""
    flag = F.coalesce(F.col(curated_column), F.lit(False)) if curated_column else curated_flag(curated_roots)
    unlabelled = (flag
                  & F.col("filter_status").isNull() & F.col("filter_accepted").isNull())
    return (resolved
            .withColumn("_unl", unlabelled)
            .withColumn("filter_mode", F.when(F.col("_unl"), F.lit("curated")).otherwise(F.col("filter_mode")))
            .withColumn("filter_status", F.when(F.col("_unl"), F.lit("accepted"))
                        .otherwise(F.col("filter_status")))
            .withColumn("filter_accepted", F.when(F.col("_unl"), F.lit(True))
                        .otherwise(F.col("filter_accepted")))
            .drop("_unl"))


def selected_by_policy(filter_policy: str) -> Column:
    if filter_policy not in FILTER_POLICIES:
        raise ValueError(f"filter_policy must be one of {FILTER_POLICIES}")
    if filter_policy == "include_all":
        return F.lit(True)
    return (F.coalesce(F.col("filter_status") == "accepted", F.lit(False))
            | F.coalesce(F.col("filter_accepted"), F.lit(False)))


def curation_filter(resolved: DataFrame, filter_policy: str = "include_all",
                    curated_roots: Iterable[str] | None = None) -> DataFrame:
    """Mark curated records, then keep them by policy."""
    return mark_curated(resolved, curated_roots).filter(selected_by_policy(filter_policy))


def root_id(root: Column) -> Column:
    """First 12 hex digits of the SHA-1 of the root path."""
    return F.substring(F.sha1(root), 1, 12)


def identity(ok_rows: DataFrame, id_prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """Add ``dataset_id``, ``identity_key``, ``source_root_id`` and ``canonical``.

    When the record names a run and an id of 32 lower-case hex digits, the key
    is ``<prefix><run>/dataset_<id>``; otherwise id and key are derived from the
    record's location.
    """
    v = F.col("v")
    gid_obj = J.is_object(v, "$.group_ids")
    meta_obj = J.is_object(v, "$.metadata")
    run = F.when(gid_obj, J.get_str(v, "$.group_ids.request_run")) \
           .when(meta_obj & J.is_object(v, "$.metadata.split_groups"),
                 J.get_str(v, "$.metadata.split_groups.request_run"))
    top_id_absent = J.is_null_or_absent(v, "$.dataset_id")
    the_id = F.when(gid_obj | ~top_id_absent | ~meta_obj, J.get_str(v, "$.dataset_id")) \
              .otherwise(J.get_str(v, "$.metadata.dataset_id"))
    canonical = is_hex32(run) & is_hex32(the_id)
    rid = root_id(F.col("root"))
    token = F.to_json(F.struct(F.col("dataset_index").alias("dataset_index"),
                               rid.alias("root_id"),
                               F.col("shard_relpath").alias("shard_relpath")))
    located = F.format_string("root_%s/%s/dataset_%06d_%s", rid, F.col("shard_relpath"),
                              F.col("dataset_index"), F.substring(F.md5(token), 1, 12))
    return (ok_rows
            .withColumn("canonical", canonical)
            .withColumn("source_root_id", rid)
            .withColumn("dataset_id", F.when(canonical, the_id).otherwise(located))
            .withColumn("identity_key",
                        F.when(canonical, F.concat(F.lit(id_prefix), run, F.lit("/dataset_"), the_id))
                         .otherwise(located)))


def check_ratios(train_ratio: float, val_ratio: float) -> None:
    if not (train_ratio > 0 and val_ratio >= 0 and train_ratio + val_ratio < 1):
        raise ValueError("ratios need train > 0, val >= 0 and train + val < 1")


def hash_split(rows: DataFrame, key_col: str = "identity_key",
               train_ratio: float = DEFAULT_TRAIN_RATIO,
               val_ratio: float = DEFAULT_VAL_RATIO) -> DataFrame:
    """Add ``bucket`` (MD5 of the key mod 10000) and ``split``; a row's split
    depends on its key alone."""
    check_ratios(train_ratio, val_ratio)
    bucket = md5_mod(F.col(key_col), SPLIT_BUCKETS)
    return (rows.withColumn("bucket", bucket)
                .withColumn("split", split_of_bucket(F.col("bucket"), SPLIT_BUCKETS,
                                                     train_ratio, val_ratio)))
