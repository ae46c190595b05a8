"""Written catalogs hold canonical record text (sorted keys, compact
separators, ASCII escapes, shortest float form) with its SHA-256, one row per
valid input row, checked against Python's own JSON encoder."""

import hashlib
import json
import os

import duckdb
import pytest

from tabcorpus.plans.storage_jobs import catalog_write


def canonical(text):
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (TypeError, ValueError):
        return None
    if not isinstance(value, dict):
        return None
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=True, allow_nan=False)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_catalog_write_is_canonical(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT root, shard_relpath, dataset_index, record_json, record_sha256, written_at "
        f"FROM read_parquet('{folder}/catalog_records.parquet')").fetchall()
    want = sorted((r, s, i, c) for r, s, i, t, _, _ in rows if (c := canonical(t)) is not None)
    got = catalog_write(spark, folder).collect()
    assert sorted((g.root, g.shard_relpath, g.dataset_index, g.record_json) for g in got) == want
    assert all(g.record_sha256 == hashlib.sha256(g.record_json.encode("utf-8")).hexdigest() for g in got)
