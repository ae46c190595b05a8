"""Teacher scores on small made-up datasets: ties, zero probabilities, repeated rows, and null locators."""

import json
import math
from datetime import datetime, timezone

from tabcorpus.plans import corpus_queries, storage_jobs

PROBS = {0: [0.5, 0.5], 1: [0.0, 1.0], 2: [0.25, 0.75], 3: [0.5, 0.6], 4: [1.0], 5: [0.5, 0.5], 6: [0.5, 0.5]}
LABELS = {0: 1, 1: 0, 2: 1, 3: 0, 4: 0, 5: 2, 7: 0}


def test_scores_and_locators(spark, tmp_path):
    record = lambda offered: json.dumps({"n_classes": 2, "teacher_conditionals": {"available": offered}})
    when = datetime(2026, 1, 1, tzinfo=timezone.utc)
    shards = {"a": True, "b": False, "c": True, "d": True}
    spark.createDataFrame([("/r", s, 0, record(o), None, when) for s, o in shards.items()],
                          "root string, shard_relpath string, dataset_index bigint, record_json string, record_sha256 string, "
                          "written_at timestamp").write.parquet(f"{tmp_path}/catalog_records.parquet")
    teacher = [("/r", s, 0, i, p) for s in "ab" for i, p in PROBS.items()] + [("/r", "a", 0, 2, [0.5, 0.5])] * 2
    teacher += [("/r", "d", 0, 0, [0.5, math.nan])]
    spark.createDataFrame(teacher, "root string, shard_relpath string, dataset_index bigint, row_index bigint, "
                                   "class_probs array<float>").write.parquet(f"{tmp_path}/teacher_probs.parquet")
    packed = [("/r", s, 0, "test", i, [1.0], y) for s in "abcd" for i, y in LABELS.items()]
    spark.createDataFrame(packed, "root string, shard_relpath string, dataset_index bigint, part string, row_index bigint, "
                                  "x array<float>, y bigint").write.parquet(f"{tmp_path}/packed_rows.parquet")
    got = {r.shard_relpath: r for r in corpus_queries.teacher_scores(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert set(got) == {"a", "d"}
    # Rows 0 and 1 count: a tie that the lower class wins, and a label given no chance.
    assert (got["a"].teacher_rows, got["a"].scored, got["a"].accuracy) == (9, 2, 0.0)
    assert got["a"].expected_accuracy == 0.75 and got["a"].log_loss == math.inf
    assert (got["d"].scored, got["d"].accuracy, got["d"].log_loss) == (0, None, None)
    manifest = storage_jobs.read_manifest(spark, f"{tmp_path}/out").collect()
    assert {r.shard_relpath for r in manifest if r.teacher_path is not None} == {"a", "d"}
    assert all(not r.teacher_path.startswith("/") for r in manifest if r.teacher_path)
