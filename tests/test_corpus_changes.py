"""Listing versions, and datasets whose record and stored rows disagree, on small tables."""

from datetime import datetime

from tabcorpus.plans import corpus_queries

DAY = [datetime(2026, 5, d) for d in range(1, 4)]


def test_contradicted_figures(spark, tmp_path):
    record = '{"n_train": 2, "n_test": 1, "n_features": 2, "n_classes": 2}'
    spark.createDataFrame([("/c/generated", "shard_00004", i, text, None, DAY[0]) for i, text in
                           enumerate([record, record, record, "{}"])],
                          "root string, shard_relpath string, dataset_index bigint, record_json string, "
                          "record_sha256 string, written_at timestamp").write.parquet(f"{tmp_path}/catalog_records.parquet")
    sound = [("train", [1.0, 2.0], 0), ("train", [1.0, 2.0], 1), ("test", [3.0, 4.0], 1)]
    wrong = [("train", [1.0, 2.0], 2), ("test", None, None), ("test", [0.0, 0.0], 0)]
    spark.createDataFrame([("/c/generated", "shard_00004", i, part, n, x, y) for i, rows in enumerate([sound, wrong])
                           for n, (part, x, y) in enumerate(rows)],
                          "root string, shard_relpath string, dataset_index bigint, part string, row_index bigint, "
                          "x array<float>, y bigint").write.parquet(f"{tmp_path}/packed_rows.parquet")
    got = {r.dataset_index: (r.rows_train, r.rows_test, r.mismatches)
           for r in corpus_queries.corpus_reconcile(spark, str(tmp_path)).collect()}
    assert got == {0: (2, 1, []), 1: (1, 2, ["n_train", "n_test", "n_features", "n_classes"]),
                   2: (0, 0, ["n_train", "n_test"]), 3: (0, 0, [])}
