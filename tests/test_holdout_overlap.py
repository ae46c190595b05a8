"""Overlap of test and training rows with nulls, NaN, signed zeros and repeats."""

from tabcorpus.operators.packed import holdout_overlap


def test_odd_rows(spark):
    nan = float("nan")
    rows = [("train", [0.0, None], 1.0), ("train", [0.0, None], 1.0), ("train", [2.0], None), ("train", None, 3.0),
            ("test", [-0.0, nan], 1.0), ("test", [-0.0, nan], 2.0), ("test", [2.0], None), ("test", None, 3.0),
            ("test", [None, 0.0], 1.0), ("other", [5.0], 1.0), ("test", [5.0], 1.0), ("test", [-0.0, nan], 1.0)]
    packed = spark.createDataFrame([("r", "s", 0, *row) for row in rows] + [("r", "s", 1, "train", [1.0], 1.0),
                                                                            ("r", "s", 2, "test", [1.0], 1.0)],
                                   "root string, shard_relpath string, dataset_index bigint, part string, "
                                   "x array<float>, y double")
    got = {r.dataset_index: (r.test_rows, r.seen, r.seen_same_label, r.seen_share) for r in holdout_overlap(packed).collect()}
    assert got == {0: (7, 4, 2, 4 / 7), 2: (1, 0, 0, 0.0)}
    assert holdout_overlap(packed.limit(0)).count() == 0
