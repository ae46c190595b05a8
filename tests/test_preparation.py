import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabcorpus.operators import preparation as P
from tabcorpus.operators.ranking import (bucketed_positions, bucketed_take, digest_level, hex_prefix_bucket, spread_bucket,
                                         value_bucket)

RAW = "task_id bigint, row_key bigint, cells array<string>, target string"


def typed(spark, rows, task="classification"):
    df = spark.createDataFrame(rows, RAW)
    return P.clean(df).filter("status = 'ok'").withColumn("task", F.lit(task))


def test_clean_statuses(spark):
    rows = [(1, 1, ["a", "b"], "x"), (1, 1, ["a", "b"], "x"), (1, 2, ["a"], "y"),
            (1, 3, ["c", None], "  "), (1, 4, ["d", "e"], None), (1, 4, ["d", "f"], "y")]
    got = Counter((r.row_key, r.status) for r in P.clean(spark.createDataFrame(rows, RAW)).collect())
    assert got == Counter({(1, "ok"): 1, (2, "ragged"): 1, (3, "no_target"): 1, (4, "no_target"): 1,
                           (4, "ok"): 1})


def test_exact_stratified_sample(spark):
    rows = [(7, i, [str(i)], "a" if i % 4 else "b") for i in range(1000)]
    s = P.subsample(typed(spark, rows), new_instances=200).collect()
    assert len(s) == 200
    counts = Counter(r.target for r in s)
    assert counts == {"a": 150, "b": 50}
    assert sorted(r.row_index for r in s) == list(range(200))
    keys = sorted(r.row_key for r in s)
    assert [r.row_key for r in sorted(s, key=lambda r: r.row_index)] == keys


def test_sample_small_task_and_infeasible(spark):
    small = [(1, i, [str(i)], "a" if i < 5 else "b") for i in range(10)]
    lonely = [(2, i, [str(i)], "a" if i else "b") for i in range(300)]
    s = P.subsample(typed(spark, small + lonely), new_instances=200).collect()
    assert Counter(r.task_id for r in s) == {1: 10}


def test_sample_stable_under_repartition(spark):
    rows = [(3, i, [str(i)], str(i % 3)) for i in range(900)]
    a = {r.row_key for r in P.subsample(typed(spark, rows), 100).collect()}
    b = {r.row_key for r in P.subsample(typed(spark, rows).repartition(7), 100).collect()}
    assert a == b and len(a) == 100


def test_sample_takes_the_first_digests_of_large_and_small_strata(spark, monkeypatch):
    monkeypatch.setattr(P, "LARGE_STRATUM", 500)
    rows = [(4, i, [str(i)], "rare" if i % 20 == 0 else "common") for i in range(3000)]
    rows += [(5, i, [str(i)], "lone" if i == 0 else "other") for i in range(900)]  # can't be stratified
    digest = lambda r: hashlib.md5(f"sample:0:{r[0]}:{r[1]}".encode()).hexdigest()
    first = lambda target, n: [r[1] for r in sorted((r for r in rows if r[0] == 4 and r[3] == target), key=digest)[:n]]
    got = P.subsample(typed(spark, rows), 60).collect()
    assert {r.task_id for r in got} == {4}
    assert sorted(r.row_key for r in got) == sorted(first("common", 57) + first("rare", 3))


def test_strata_are_counted_in_one_row_each(spark):
    # A row for each stratum and digest would be as many as the rows themselves.
    rows = spark.range(4000).select(F.lit(1).alias("task_id"), F.lit("classification").alias("task"), F.lit(200).alias("_k"),
                                    (F.col("id") % 2).cast("string").alias("_stratum"),
                                    digest_level(F.md5(F.col("id").cast("string"))).alias("_level"))
    counts = P.stratum_counts(rows).collect()
    assert sorted((r._stratum, r.n_c, r._up_to[-1]) for r in counts) == [("0", 2000, 2000), ("1", 2000, 2000)]


def test_small_groups_have_one_bucket(spark):
    digests = spark.range(2000).select(F.md5(F.col("id").cast("string")).alias("h"))
    buckets = lambda rows: digests.select(spread_bucket(F.col("h"), F.lit(rows)).alias("b")).distinct().count()
    assert buckets(2000) == 1 and buckets(40_000) == 10


def test_bucketed_positions_equal_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 5003).alias("k"))
    got = bucketed_positions(df, ["g"], [F.col("k")], value_bucket(F.col("k"), 64)).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.k, r.position))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(len(pairs)))


def test_bucketed_take_matches_brute_force(spark):
    df = spark.range(0, 3000).select((F.col("id") % 2).alias("g"), F.md5(F.col("id").cast("string")).alias("h"))
    quota = spark.createDataFrame([(0, 37), (1, 1000)], "g bigint, quota bigint")
    got = bucketed_take(df, ["g"], [F.col("h")], hex_prefix_bucket(F.col("h")), quota).filter("taken").collect()
    rows = df.collect()
    for g, q in [(0, 37), (1, 1000)]:
        want = sorted(r.h for r in rows if r.g == g)[:q]
        assert sorted(r.h for r in got if r.g == g) == want


def test_encoded_vectors_match_a_plain_encoder(spark):
    # Ten parcels: grade (every fourth unknown), carrier (always the same) and weight.
    grades = [None if i % 4 == 3 else f"grade {'cab'[i % 3]}" for i in range(10)]
    weights = [2.5 * i - 6 for i in range(10)]
    rows = [(1, i, [grades[i], "post", str(weights[i])], "late" if i > 6 else "early") for i in range(10)]
    sample = P.subsample(typed(spark, rows), 200)
    profile = P.column_profile(sample)
    assert {r.position: r.kind for r in profile.collect()} == {0: "categorical", 1: "dropped", 2: "numeric"}
    codes = {g: float(i) for i, g in enumerate(sorted({g for g in grades if g}))}
    packed = {r.row_index: r.x for r in P.pack_features(sample, profile, P.vocabulary(sample, profile)).collect()}
    for i in range(10):
        weight, grade = packed[i]
        assert weight == weights[i]
        assert math.isnan(grade) if grades[i] is None else grade == codes[grades[i]]
    assert {r.row_index: r.y for r in P.target_codes(sample).collect()} == {i: int(i > 6) for i in range(10)}


def test_slots_skip_dropped_columns(spark):
    # A constant and an all-null column come before a categorical one; kept
    # columns still take slots 0..k-1 without gaps.
    rows = [(2, i, ["7", None, "a" if i % 2 else "b", str(i)], "c" + str(i % 2)) for i in range(6)]
    sample = P.subsample(typed(spark, rows), 200)
    prof = {r.position: (r.kind, r.slot) for r in P.column_profile(sample).collect()}
    assert prof == {0: ("dropped", None), 1: ("dropped", None), 2: ("categorical", 1), 3: ("numeric", 0)}
    vocab = P.vocabulary(sample, P.column_profile(sample))
    widths = {len(r.x) for r in P.pack_features(sample, P.column_profile(sample), vocab).collect()}
    assert widths == {2}


@pytest.mark.parametrize(("labels", "test_size", "mode"), [
    ([9.0] * 10 + [4.0], 0.25, "unstratified_fallback"),              # a label with one row
    ([float(i // 2) for i in range(12)], 0.3, "unstratified_fallback"),  # fewer test rows than labels
    ([1.0] * 30 + [2.0] * 15, 0.2, "stratified"),
])
def test_holdout_sizes_and_mode(spark, labels, test_size, mode):
    prepared = spark.createDataFrame([(1, i, [0.0], y) for i, y in enumerate(labels)],
                                     "task_id bigint, row_index bigint, x array<float>, y double")
    out = P.holdout(prepared, test_size=test_size).collect()
    assert sorted(r.row_index for r in out) == list(range(len(labels)))
    assert {r.mode for r in out} == {mode}
    tested = Counter(r.y for r in out if r.part == "test")
    assert sum(tested.values()) == math.ceil(test_size * len(labels))
    if mode == "stratified":
        assert tested == {1.0: 6, 2.0: 3}
