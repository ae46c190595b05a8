"""Scores of the best constant answer equal a plain computation from the rows of each dataset."""

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from tabcorpus.operators.packed import baseline_scores
from tabcorpus.plans import corpus_queries


def plain(task, train, test):
    if not train:
        return None, None, None, None
    if task == "regression":
        mean = sum(train) / len(train)
        return mean, None, None, math.sqrt(sum((y - mean) ** 2 for y in test) / len(test)) if test else None
    counts = Counter(train)
    answer = min(counts, key=lambda y: (-counts[y], y))
    if not test:
        return answer, None, None, None
    loss = sum(-math.log(counts[y] / len(train)) if y in counts else math.inf for y in test) / len(test)
    return answer, sum(y == answer for y in test) / len(test), loss, None


def check(rows, parts):
    for r in rows:
        train, test = (parts[r.root, r.shard_relpath, r.dataset_index, part] for part in ("train", "test"))
        assert r.scored == len(test)
        got = r.answer, r.accuracy, r.log_loss, r.rmse
        for a, b in zip(got, plain(r.task, train, test), strict=True):
            assert a == b or a == pytest.approx(b, rel=1e-9, abs=1e-12), (r, b)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_scores_match_plain_computation(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    parts = defaultdict(list)
    for *key, y in duckdb.connect().execute(
            f"SELECT root, shard_relpath, dataset_index, part, y FROM read_parquet('{folder}/packed_rows.parquet') "
            "WHERE y IS NOT NULL").fetchall():
        parts[tuple(key)].append(y)
    rows = corpus_queries.baseline_scores(spark, folder).collect()
    assert len(rows) == corpus_queries.manifest_of(spark, folder).count() > 0
    check(rows, parts)


def test_ties_and_missing_labels(spark):
    labels = {0: ([2, 1, 1, 2], [1, 2, 2]), 1: ([1], [5, 1]), 2: ([], [1]), 3: ([1, 4], []), 4: ([1, 4], [7, 7]), 5: ([], [])}
    parts = defaultdict(list)
    for i, both in labels.items():
        parts["r", "s", i, "train"], parts["r", "s", i, "test"] = both
    packed = spark.createDataFrame([(*key, float(y)) for key, ys in parts.items() for y in ys] + [("r", "s", 5, "train", None)],
                                   "root string, shard_relpath string, dataset_index bigint, part string, y double")
    manifest = spark.createDataFrame([("r", "s", i, task) for i in labels for task in ("classification", "regression")],
                                     "root string, shard_relpath string, dataset_index bigint, task string")
    rows = baseline_scores(manifest, packed).collect()
    assert len(rows) == 12
    check(rows, parts)
