"""Streaming jobs over the input tables: catalog ingest, incremental
manifest, packed-row quality and listing screening.

Each job streams the table's Parquet files and returns the final state.  It keeps
its offsets and results in ``state``; call it again with the same folder to go on
after a stop, or when files have been added.  Without ``state`` a run starts anew
in a folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import manifest as M
from ..operators import selection as S
from ..session import scratch_folder
from ..sources.tables import CATALOG_RECORDS, PACKED_ROWS, TASK_LISTING, table_path
from ..streaming.ingest import FILES_PER_BATCH, CatalogIngest, ListingStream, PackedQualityStream, Versions

KEY = M.KEY


def catalog_stream_ingest(spark: SparkSession, folder: str, state: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Latest good catalog record per dataset key after streaming the table."""
    job = CatalogIngest(spark, table_path(folder, CATALOG_RECORDS), state or scratch_folder(spark, "catalog-ingest"),
                        files_per_batch)
    job.run()
    return job.current().select(*KEY, "record_json", "digest", "written_at")


def manifest_incremental(spark: SparkSession, folder: str, state: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Manifest kept current while catalog rows stream in.

    Each batch indexes only the records that it changed, and puts them in place
    of the earlier rows with their keys.  The build summary follows from the
    stored rows, so no record is parsed again.  Returns the latest version.
    """
    state = (state or scratch_folder(spark, "manifest-incremental")).rstrip("/")
    manifest, summaries = Versions(spark, f"{state}/manifest"), Versions(spark, f"{state}/summary")

    def update(batch_id: int, changed: DataFrame) -> None:
        rows = M.index_records(changed.withColumnRenamed("digest", "record_sha256")).select(
            *M.MANIFEST_COLUMNS, "root", "shard_relpath", "filter_kept", "kept")
        previous = manifest.latest(before=batch_id)
        if previous is not None:
            rows = previous.join(changed.select(*KEY), KEY, "left_anti").unionByName(rows)
        summaries.add(batch_id, M.summary(manifest.add(batch_id, rows), "include_all", "allow_any"))

    CatalogIngest(spark, table_path(folder, CATALOG_RECORDS), f"{state}/ingest", files_per_batch, update).run()
    latest = manifest.latest()
    if latest is None:
        raise ValueError("the catalog stream produced no manifest version")
    return latest.filter(F.col("kept")).select("source_root_id", "source_shard_relpath", "dataset_index",
                                               "dataset_identity_key", "split", "task", "n_train", "n_test")


def packed_quality_stream(spark: SparkSession, folder: str, state: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Missing-value status per dataset maintained while packed rows stream in."""
    job = PackedQualityStream(spark, table_path(folder, PACKED_ROWS), state or scratch_folder(spark, "packed-quality"),
                              files_per_batch)
    job.run()
    return job.current().select(*KEY, "rows", "x_bad", "y_bad", "status")


def listing_stream_screen(spark: SparkSession, folder: str, state: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Winners of screening and de-duplication over the latest row of each
    streamed task."""
    job = ListingStream(spark, table_path(folder, TASK_LISTING), state or scratch_folder(spark, "listing-stream"),
                        files_per_batch)
    job.run()
    kept = S.eligible(job.current_listing(), "classification")
    return kept.select("task_id", "dataset_id", "name")
