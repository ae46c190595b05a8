from datetime import datetime

from pyspark.sql import functions as F

from tabcorpus.operators import catalog as C
from tabcorpus.operators import manifest as M
from tabcorpus.operators import packed as P

CAT = "root string, shard_relpath string, dataset_index bigint, record_json string, record_sha256 string, written_at timestamp"
PACKED = "root string, shard_relpath string, part string, dataset_index bigint, row_index bigint, x array<float>, y bigint"
T0 = datetime(2026, 1, 1)
RUN = "a" * 32
ID = "b" * 32


def test_scan_resolve_and_curation(spark):
    # Made-up catalog records covering explicit nulls, text booleans and bad JSON.
    recs = [
        ("/c/curated", "shard_00001", 0, '{"n_classes": null, "metadata": {"n_classes": 3}, "n_train": 5}', None, T0),
        ("/c/curated", "shard_00001", 1, '{"metadata": {"n_classes": 4, "filter": {"accepted": "true"}}}', "", T0),
        ("/c/generated", "shard_00002", 0,
         '{"task": "regression", "n_features": 7, "metadata": {"filter": {"status": "rejected", "mode": " "}}}',
         "abc", T0),
        ("/c/generated", "shard_00002", 1, '{"a": NaN}', None, T0),
        ("/c/generated", "shard_00002", 2, '[1, 2]', None, T0),
        ("/c/generated", "shard_00002", 2, '[1, 2]', None, T0),
    ]
    df = spark.createDataFrame(recs, CAT)
    scanned = {(r.shard_relpath, r.dataset_index): r for r in C.scan(df).collect()}
    assert len(scanned) == 5
    assert scanned[("shard_00002", 1)].status == "bad_json"
    assert scanned[("shard_00002", 2)].status == "not_object"
    assert scanned[("shard_00002", 0)].digest == "abc" and scanned[("shard_00002", 0)].digest_source == "stored"
    assert scanned[("shard_00001", 1)].digest_source == "recomputed"
    res = {(r.shard_relpath, r.dataset_index): r for r in C.resolve(C.scan_ok(df)).collect()}
    a = res[("shard_00001", 0)]
    assert a.n_classes is None and a.task == "classification" and a.n_train == 5 and a.n_test == -1
    b = res[("shard_00001", 1)]
    assert b.n_classes == 4 and b.filter_accepted is None and b.n_features == -1
    c = res[("shard_00002", 0)]
    assert c.task == "regression" and c.filter_status == "rejected" and c.filter_mode is None
    kept = {(r.shard_relpath, r.dataset_index): r for r in
            C.curation_filter(C.resolve(C.scan_ok(df)), "accepted_only").collect()}
    assert set(kept) == {("shard_00001", 0), ("shard_00001", 1)}
    assert kept[("shard_00001", 0)].filter_mode == "curated"


def test_canonical_identity(spark):
    rec = f'{{"dataset_id": "{ID}", "group_ids": {{"request_run": "{RUN}"}}}}'
    upper = f'{{"dataset_id": "{ID.upper()}", "group_ids": {{"request_run": "{RUN}"}}}}'
    df = spark.createDataFrame([("/r/generated", "shard_00001", 0, rec, None, T0),
                                ("/r/generated", "shard_00001", 1, upper, None, T0)], CAT)
    out = {r.dataset_index: r for r in C.identity(C.scan_ok(df)).collect()}
    assert out[0].canonical and out[0].identity_key == f"request_{RUN}/dataset_{ID}"
    assert not out[1].canonical and out[1].dataset_id.startswith("root_")


def test_missing_policy_forbid_any(spark):
    # A generated root: records without filter fields keep a missing status,
    # so include_all warns about them.
    recs = [("/r/generated", "shard_00001", i, '{"n_classes": 2}', None, T0) for i in range(3)]
    packed = [("/r/generated", "shard_00001", "train", 0, 0, [0.0, 1.0], 0),
              ("/r/generated", "shard_00001", "test", 0, 1, [1.0, 2.0], 1),
              ("/r/generated", "shard_00001", "train", 1, 0, [float("nan"), 1.0], 0),
              ("/r/generated", "shard_00001", "test", 1, 1, [1.0, 2.0], 1),
              ("/r/generated", "shard_00001", "train", 2, 0, [1.0, 2.0], 1)]
    idx = M.index_records(spark.createDataFrame(recs, CAT), spark.createDataFrame(packed, PACKED),
                          missing_value_policy="forbid_any")
    got = {r.dataset_index: (r.missing_value_status, r.kept) for r in idx.collect()}
    assert got == {0: ("clean", True), 1: ("contains_nan_or_inf", False), 2: ("absent_from_split", False)}
    summary = M.summary(idx, "include_all", "forbid_any").first()
    assert (summary.discovered, summary.selected, summary.excluded) == (3, 1, 2)
    assert summary.warnings == ["excluded_by_missing_values", "unfiltered_records"]
    curated = M.index_records(spark.createDataFrame([("/r/curated", "shard_00001", 0, '{"n_classes": 2}', None, T0)],
                                                    CAT))
    assert M.summary(curated, "include_all", "allow_any").first().warnings == []


def test_rows_recombine_in_source_or_part_order(spark):
    # Dataset 4 numbers its rows across both parts, dataset 6 within each part.
    across = [("/r", "s", "test" if i % 5 == 2 else "train", 4, 10 * i, [0.5], i) for i in range(11)]
    within = [("/r", "s", part, 6, i, [0.5], 100 * (part == "test") + i)
              for part, n in (("test", 3), ("train", 7)) for i in reversed(range(n))]
    df = spark.createDataFrame(across + within, PACKED)
    got = {}
    for r in sorted(P.split_recombine(df, df.select(*P.KEY)).collect(), key=lambda r: r.position):
        got.setdefault((r.dataset_index, r.mode), []).append(r.y)
    assert got == {(4, "global_row_index"): list(range(11)), (6, "split_concat"): [*range(7), 100, 101, 102]}


def test_packed_scan_statuses(spark):
    rows = [("/r", "s", "train", 0, 0, [0.0, 1.0], 0), ("/r", "s", "train", 0, 1, [1.0], 1),
            ("/r", "s", "test", 0, 0, [0.0, 1.0], 0), ("/r", "s", "test", 0, 0, [0.0, 1.0], 0)]
    df = spark.createDataFrame(rows, PACKED)
    ds = spark.createDataFrame([("/r", "s", 0), ("/r", "s", 5)], "root string, shard_relpath string, dataset_index bigint")
    got = {(r.dataset_index, r.part): r.status for r in P.packed_scan(ds, df).collect()}
    assert got == {(0, "train"): "ragged", (0, "test"): "repeated_row_index", (5, "train"): "empty",
                   (5, "test"): "empty"}


def test_teacher_and_feature_stats(spark):
    packed = spark.createDataFrame([("/r", "s", "test", 0, 0, [1.0, float("inf")], 0),
                                    ("/r", "s", "test", 0, 1, [3.0], 1)], PACKED)
    st = {r.slot: r for r in P.feature_stats(packed).collect()}
    assert (st[0].finite, st[0].bad, st[0].mean) == (2, 0, 2.0)
    assert (st[1].finite, st[1].bad, st[1].min) == (0, 1, None)
    teacher = spark.createDataFrame([("/r", "s", 0, 0, [0.5, 0.5]), ("/r", "s", 0, 1, [0.5, 0.6]),
                                     ("/r", "s", 0, 9, [0.5, 0.5]), ("/r", "s", 0, 0, [1.0])],
                                    "root string, shard_relpath string, dataset_index bigint, row_index bigint, "
                                    "class_probs array<float>")
    nc = spark.createDataFrame([("/r", "s", 0, 2)], "root string, shard_relpath string, dataset_index bigint, n_classes bigint")
    got = sorted((r.row_index, r.status) for r in P.teacher_validate(teacher, nc, packed).collect())
    assert got == [(0, "ok"), (0, "width"), (1, "sum"), (9, "no_packed_row")]


def test_recombining_checks_row_indices_once(spark):
    key = "root string, shard_relpath string, dataset_index bigint"
    rows = [("r", "a", 0, "train", 5), ("r", "a", 0, "test", 2), ("r", "b", 0, "train", 1), ("r", "b", 0, "test", 1),
            ("r", "c", 0, "train", 0)]
    packed = spark.createDataFrame(rows, f"{key}, part string, row_index bigint")
    out = P.split_recombine(packed, spark.createDataFrame([("r", "a", 0), ("r", "b", 0)], key))
    got = sorted((r.shard_relpath, r.position, r.part, r.mode) for r in out.collect())
    assert got == [("a", 0, "test", "global_row_index"), ("a", 1, "train", "global_row_index"),
                   ("b", 0, "train", "split_concat"), ("b", 1, "test", "split_concat")]
    # The check is stored, not repeated for each reader of the positions.
    assert "distinct" not in out._jdf.queryExecution().optimizedPlan().toString()
