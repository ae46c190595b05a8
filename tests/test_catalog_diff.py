"""Catalog snapshot differences equal a plain recursive comparison of each
key's latest record before the cutoff with its latest record overall."""

import json
import os
from datetime import datetime, timezone

import duckdb
import pytest

from tabcorpus.operators import provenance
from tabcorpus.plans.provenance_queries import DEFAULT_DIFF_CUTOFF, catalog_diff


def strict(text):
    try:
        return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (TypeError, ValueError):
        return None


def same(a, b) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b if isinstance(a, bool) and isinstance(b, bool) else False
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return set(a) == set(b) and all(same(a[k], b[k]) for k in a)
    return a == b


def diff(left, right, prefix=""):
    out = []
    for key in sorted(set(left) | set(right)):
        a, b = left.get(key), right.get(key)
        path = f"{prefix}.{key}" if prefix else key
        if isinstance(a, dict) and isinstance(b, dict):
            out += diff(a, b, path)
        elif not same(a, b):
            out.append((path, a, b))
    return out


def latest(rows):
    best = {}
    for key, written, text in rows:
        if key not in best or (written, text) > best[key][:2]:
            best[key] = (written, text)
    return {k: strict(v[1]) for k, v in best.items()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_diff_matches_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT root, shard_relpath, dataset_index, written_at, record_json "
        f"FROM read_parquet('{folder}/catalog_records.parquet')").fetchall()
    def utc(w: datetime) -> datetime:
        return w.astimezone(timezone.utc) if w.tzinfo else w.replace(tzinfo=timezone.utc)

    ok = [((r, s, i), utc(w), t) for r, s, i, w, t in rows if isinstance(strict(t), dict)]
    cutoff = DEFAULT_DIFF_CUTOFF
    left = latest([row for row in ok if row[1] < cutoff])
    right = latest(ok)
    want = {}
    for key in set(left) | set(right):
        for path, a, b in diff(left.get(key, {}), right.get(key, {})):
            want[(*key, path)] = (a, b)
    got = {}
    for r in catalog_diff(spark, folder).collect():
        got[(r.root, r.shard_relpath, r.dataset_index, r.path)] = (
            None if r.left_value is None else json.loads(r.left_value),
            None if r.right_value is None else json.loads(r.right_value))
    assert set(got) == set(want)
    assert all(same(got[k][0], want[k][0]) and same(got[k][1], want[k][1]) for k in want)


def test_values_compare_by_json_rules(spark):
    left = {"a": 1, "b": {"c": [1, 2], "deep": {"er": {"x": 1, "y": "1.0"}}}, "d": None, "e": {"x": 1}, "same": [1e-5, "é\"0"],
            "big": 12345678901234567, "n": [{"k": 1.0}]}
    right = {"a": 1.0, "b": {"deep": {"er": {"y": "1", "x": 1.0}}, "c": [1, 3]}, "e": 5, "f": True, "same": [0.00001, "é\"0"],
             "big": 12345678901234568, "n": [{"k": 1}]}
    table = lambda rows: spark.createDataFrame(rows, "id int, record_json string")
    both = table([(1, json.dumps(left)), (2, "{}"), (3, '{"q":0}')]), table([(1, json.dumps(right)), (2, '{"z":{}}')])
    got = {(r.id, r.path): (r.left_value, r.right_value) for r in provenance.catalog_diff(*both, ["id"]).collect()}
    assert got == {
        (1, "b.c"): ("[1,2]", "[1,3]"), (1, "b.deep.er.y"): ('"1.0"', '"1"'), (1, "e"): ('{"x":1}', "5"), (1, "f"): (None, "true"),
        (1, "big"): ("12345678901234567", "12345678901234568"), (2, "z"): (None, "{}"), (3, "q"): ("0", None)}
    assert provenance.catalog_diff(table([]), table([]), ["id"]).count() == 0
