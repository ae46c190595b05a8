from datetime import datetime

from tabcorpus.operators import selection as S

LISTING = ("tid bigint, task_id bigint, did bigint, data_id bigint, name string, task_type string, "
           "estimation_procedure string, NumberOfInstances double, NumberOfFeatures double, NumberOfClasses double, "
           "NumberOfInstancesWithMissingValues double, MinorityClassSize double, listed_at timestamp")
CLS = "Supervised Classification"
T0 = datetime(2026, 1, 1)


def row(tid, did, name, proc, n=100.0, f=5.0, c=2.0, miss=0.0, minority=40.0, alt_ids=False, ttype=CLS, at=T0):
    if alt_ids:
        return (None, tid, None, did, name, ttype, proc, n, f, c, miss, minority, at)
    return (tid, None, did, None, name, ttype, proc, n, f, c, miss, minority, at)


def test_normalize_parse_rules(spark):
    rows = [row(1, 10, "  a  ", " 10-fold Crossvalidation "),
            row(2, 11, "   ", None),                              # blank name
            row(3, 12, "c", None, n=float("nan")),                # NaN count
            row(None, 13, "d", None),                              # no task id
            row(5, 14, "e", None, alt_ids=True),                   # second listing format
            row(6, 15, "f", None, c=None)]                         # class count missing
    df = spark.createDataFrame(rows, LISTING)
    got = {r.task_id: r for r in S.normalize(df).collect()}
    assert got[1].status == "candidate" and got[1].name == "a"
    assert got[1].estimation_procedure == "10-fold Crossvalidation"
    assert got[2].status == "rejected" and got[2].reason == "parse" and got[2].n_instances is None
    assert got[3].status == "rejected"
    assert got[-1].status == "rejected"
    assert got[5].status == "candidate" and got[5].dataset_id == 14
    assert got[6].status == "rejected"
    assert abs(got[1].minority_pct - 40.0) < 1e-9


def test_bounds_pass_and_first_failed_rule_counts(spark):
    t = S.Thresholds(min_instances=40, max_features=12, max_missing_pct=5.0, min_classes=3, max_classes=6,
                     min_minority_class_pct=10.0)
    edge = {"n": 40.0, "f": 12.0, "miss": 2.0, "c": 3.0, "minority": 4.0}
    beyond = {"too_few_instances": {"n": 39.0}, "too_many_features": {"f": 13.0}, "too_much_missing": {"miss": 3.0},
              "too_few_classes": {"c": 2.0}, "too_many_classes": {"c": 7.0}, "minority_too_small": {"minority": 3.0}}
    cases = [(None, edge), *((rule, edge | change) for rule, change in beyond.items()),
             ("too_many_features", edge | {"f": 13.0, "miss": 30.0, "minority": 0.0})]
    df = spark.createDataFrame([row(i, i, f"set {i}", None, **figures) for i, (_, figures) in enumerate(cases)], LISTING)
    got = {r.task_id: (r.passed, r.reason_code) for r in S.screen(S.normalize(df), "classification", t).collect()}
    assert got == {i: (rule is None, rule) for i, (rule, _) in enumerate(cases)}


def test_dedupe_by_dataset_then_name(spark):
    ten, other = "10-FOLD cross validation", "leave one out"
    rows = [row(903, 50, "Tides", other), row(905, 50, "Tides (new)", ten), row(907, 50, "Tides", ten),
            row(911, 51, "TIDES  (new)", ten), row(911, 51, "TIDES  (new)", ten),
            row(920, 52, "harbour", other), row(921, 53, " Harbour", other), row(930, 54, "reef", None)]
    out = S.dedupe(S.screen(S.normalize(spark.createDataFrame(rows, LISTING))).filter("passed")).collect()
    assert sorted((r.task_id, r.stage or "kept", r.winner_task_id) for r in out) == [
        (903, "dataset_id", 905), (905, "kept", 905), (907, "dataset_id", 905), (911, "name", 905),
        (920, "kept", 920), (921, "name", 920), (930, "kept", 930)]


def test_class_cap_and_pinned(spark):
    rows = [row(1, 1, "a", None, c=3.0), row(2, 2, "b", None, c=7.0), row(3, 3, "c", None, n=0.5)]
    df = spark.createDataFrame(rows, LISTING)
    cap = S.class_cap(df).first()
    assert (cap.max_classes, cap.eligible_count) == (7, 2)
    pool = spark.createDataFrame([("p", 1, 0), ("p", 3, 1), ("p", 99, 2), ("p", 1, 3)],
                                 "pool_name string, task_id bigint, position bigint")
    got = {r.task_id: r.status for r in S.pinned_select(pool, df, "p", t=S.Thresholds(max_classes=10)).collect()}
    assert got == {1: "selected", 3: "selected", 99: "unknown"}
