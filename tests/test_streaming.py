"""Streaming jobs over a catalog split into several files (one micro-batch
each, late rows included) end equal to the batch computation."""

import os

import pytest
from pyspark.sql import functions as F

from tabcorpus.operators import catalog as C
from tabcorpus.operators import manifest as M
from tabcorpus.plans import stream_jobs
from tabcorpus.plans.stream_jobs import catalog_stream_ingest, manifest_incremental
from tabcorpus.streaming.ingest import CatalogIngest, ListingStream, PackedQualityStream, latest_records


def split_catalog(spark, data_root, tmp_path) -> str:
    """The sf0.01 catalog as three files cut by a hash of the key, so later
    files hold rows written earlier."""
    folder = tmp_path / "tables"
    source = spark.read.parquet(os.path.join(data_root, "sf0.01", "catalog_records.parquet"))
    part = F.abs(F.hash("root", "shard_relpath", "dataset_index", "written_at")) % 3
    for i in range(3):
        source.filter(part == i).coalesce(1).write.mode("append").parquet(str(folder / "catalog_records.parquet"))
    return str(folder)


def batch_latest(spark, folder):
    ok = C.scan_ok(spark.read.parquet(f"{folder}/catalog_records.parquet")).drop("v")
    return latest_records(ok)


def test_ingest_and_incremental_manifest_equal_batch(spark, data_root, tmp_path):
    folder = split_catalog(spark, data_root, tmp_path)
    latest = batch_latest(spark, folder)
    want_ingest = sorted(tuple(r) for r in latest.select("root", "shard_relpath", "dataset_index", "record_json",
                                                         "digest", "written_at").collect())
    got_ingest = sorted(tuple(r) for r in catalog_stream_ingest(spark, folder).collect())
    assert got_ingest == want_ingest

    records = latest.select("root", "shard_relpath", "dataset_index", "record_json",
                            F.col("digest").alias("record_sha256"), "written_at")
    want = sorted(tuple(r) for r in M.manifest_rows(M.index_records(records)).select(
        "source_root_id", "source_shard_relpath", "dataset_index", "dataset_identity_key", "split", "task",
        "n_train", "n_test").collect())
    got = sorted(tuple(r) for r in manifest_incremental(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize(("job", "table"), [
    (stream_jobs.catalog_stream_ingest, "catalog_records"),
    (stream_jobs.manifest_incremental, "catalog_records"),
    (stream_jobs.packed_quality_stream, "packed_rows"),
    (stream_jobs.listing_stream_screen, "task_listing"),
])
def test_later_run_takes_up_new_files(spark, data_root, tmp_path, monkeypatch, job, table):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet"))
    parts = source.randomSplit([1.0, 1.0, 1.0], seed=3)
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    add = lambda part: part.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    add(parts[0])
    job(spark, folder, state=state, files_per_batch=1)
    add(parts[1])
    # The run stops after its batch has written some of its results.
    with monkeypatch.context() as broken:
        for kind in (CatalogIngest, PackedQualityStream, ListingStream):
            handle = kind._handle
            def stop(self, batch, batch_id, handle=handle):
                handle(self, batch, batch_id)
                raise RuntimeError("stopped")
            broken.setattr(kind, "_handle", stop)
        with pytest.raises(Exception, match="stopped"):
            job(spark, folder, state=state, files_per_batch=1)
    add(parts[2])
    got = job(spark, folder, state=state, files_per_batch=1)
    want = job(spark, folder)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
