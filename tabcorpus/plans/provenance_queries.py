"""Provenance queries: handoff audits, corpus fingerprints, handoff
verification, indexing under a handoff, and catalog snapshot differences."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators import manifest as M
from ..operators import provenance as V
from ..session import materialize, scratch_folder
from ..sources.tables import CATALOG_RECORDS, HANDOFF_FILES, PACKED_ROWS, read_table
from .corpus_queries import latest_per_key, store_index

DEFAULT_DIFF_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def handoff_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check every handoff document and unify it into one provenance row."""
    return V.audit_handoffs(read_table(spark, folder, HANDOFF_FILES))


def corpus_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Run id and corpus id of every generated corpus root."""
    return V.corpus_fingerprint(C.scan_ok(read_table(spark, folder, CATALOG_RECORDS)))


def verified_handoffs(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every valid handoff, or the one at ``path``, with its verdict; only their corpora are fingerprinted."""
    audited = V.audit_handoffs(read_table(spark, folder, HANDOFF_FILES))
    if path is not None:
        audited = audited.filter(F.col("path") == path)
    records = read_table(spark, folder, CATALOG_RECORDS).join(
        audited.select(F.col("generated_dir").alias("root")), "root", "left_semi")
    return V.verify_handoffs(audited, V.corpus_fingerprint(C.scan_ok(records)))


def handoff_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid handoff's claims checked against its scanned corpus."""
    return verified_handoffs(spark, folder).select("path", "verdict", "claimed_corpus_id", "scanned_corpus_id")


def build_manifest_with_handoff(spark: SparkSession, folder: str, handoff_path: str | None = None,
                                out: str | None = None, filter_policy: str = "include_all",
                                missing_value_policy: str = "allow_any", **params) -> DataFrame:
    """Store the manifest of the generated and curated folders of one handoff.

    The handoff is the one at ``handoff_path``, or the first by path that can be
    verified.  Only its curated folder counts as curated.  The manifest, with its
    summary, and ``handoff_provenance`` go under ``out`` (by default a new folder
    under the checkpoint folder).  If the handoff isn't verified, or nothing is
    selected, nothing is written and there are no rows.
    """
    ok = materialize(verified_handoffs(spark, folder, handoff_path).filter(F.col("verdict") == "ok")
                     .orderBy("path").limit(1), "verified-handoff")
    generated = ok.select(F.col("generated_dir").alias("root"), F.lit(False).alias("curated"))
    curated = ok.filter(F.col("curated_dir").isNotNull()).select("curated_dir", F.lit(True))
    roots = generated.union(curated).groupBy("root").agg(F.bool_or("curated").alias("curated"))
    packed = read_table(spark, folder, PACKED_ROWS) if missing_value_policy == "forbid_any" else None
    idx = M.index_records(read_table(spark, folder, CATALOG_RECORDS), packed, root_flags=roots,
                          filter_policy=filter_policy, missing_value_policy=missing_value_policy, **params)
    out = (out or scratch_folder(spark, "handoff-manifest")).rstrip("/")
    rows = store_index(idx, out, filter_policy, missing_value_policy)
    if not rows.isEmpty():
        ok.select("path", "schema_version", "generate_run_id", "generated_corpus_id", "generated_dir", "curated_dir",
                  "teacher_split", "verdict").write.mode("errorifexists").parquet(f"{out}/handoff_provenance")
    return rows.select("dataset_id", "dataset_identity_key", "source_shard_relpath", "dataset_index", "split", "task",
                       "filter_status", "filter_accepted")


def catalog_diff(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_DIFF_CUTOFF) -> DataFrame:
    """Differing JSON paths between the catalog before ``cutoff`` and now."""
    ok = C.scan_ok(read_table(spark, folder, CATALOG_RECORDS)).drop("v")
    left = latest_per_key(ok.filter(F.col("written_at") < F.lit(cutoff)))
    right = latest_per_key(ok)
    return V.catalog_diff(left, right, C.KEY)
