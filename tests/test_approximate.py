"""Approximate profiles stay within their stated error of exact answers:
quartiles within 1% in rank (or exact), distinct counts within 3%."""

import bisect
import math
import os
from collections import defaultdict

import duckdb
import pytest

from tabcorpus.plans.corpus_queries import approx_feature_quantiles
from tabcorpus.plans.preparation_queries import approx_column_cardinality
from tabcorpus.plans.reference_sql import load_reference_sql


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    rows = duckdb.connect().execute(
        f"SELECT root, shard_relpath, dataset_index, unnest(range(len(x))) AS slot, unnest(x) AS v "
        f"FROM read_parquet('{folder}/packed_rows.parquet') WHERE x IS NOT NULL").fetchall()
    groups = defaultdict(list)
    for r, s, i, slot, v in rows:
        groups[(r, s, i, slot)]
        if v is not None and math.isfinite(v):
            groups[(r, s, i, slot)].append(v)
    got = {(g.root, g.shard_relpath, g.dataset_index, g.slot): (g.q25, g.q50, g.q75)
           for g in approx_feature_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.25, 0.5, 0.75), got[key]):
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            rank = bisect.bisect_right(values, v)
            assert v in values and (v == values[target - 1] or abs(rank - target) <= 0.01 * n), (key, q, v)


def test_cardinality_within_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    profile = load_reference_sql()["raw_missing_profile"]
    exact_sql = profile.replace(
        "SELECT c.task_id, c.position::INTEGER AS position, t.rows::BIGINT AS rows,",
        "SELECT c.task_id, c.position::INTEGER AS position, count(DISTINCT cell) AS exact_distinct, t.rows::BIGINT AS rows,")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_cells AS SELECT * FROM read_parquet('{folder}/raw_cells.parquet')")
    exact = {(t, p): (d, m) for t, p, d, _, m, *_ in con.execute(exact_sql).fetchall()}
    got = {(r.task_id, r.position): (r.approx_distinct, r.missing) for r in approx_column_cardinality(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, (d, m) in exact.items():
        approx, missing = got[key]
        assert missing == m and abs(approx - d) <= max(1, 0.03 * d), (key, approx, d)
