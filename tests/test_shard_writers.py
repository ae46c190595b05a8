"""Small shards are written by many tasks, and in one file each where the layout says so."""

from pyspark.sql import functions as F

from tabcorpus.plans.storage_jobs import write_catalogs


def files(spark, folder, *shard):
    """Shards with the number of their files, and the number of tasks that wrote."""
    read = spark.read.parquet(folder).select(*shard, F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"))
    found = read.distinct().collect()
    return {tuple(r[:-1]) for r in found}, len(found), len({r.file.split("-")[1] for r in found})


def test_catalogs_are_written_by_all_tasks_in_one_file_each(spark, tmp_path):
    rows = spark.range(60).select(F.concat(F.lit("/corpus/"), F.col("id") % 5).alias("root"),
                                  F.concat(F.lit("shard_"), F.col("id") % 20).alias("shard_relpath"),
                                  F.col("id").alias("dataset_index"), F.lit("{}").alias("record_json"))
    write_catalogs(rows, str(tmp_path / "out"))
    shards, n_files, tasks = files(spark, str(tmp_path / "out"), "root", "shard_relpath")
    assert len(shards) == n_files == 20
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
