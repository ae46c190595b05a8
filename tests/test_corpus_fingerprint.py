"""The corpus fingerprint equals a plain single-process digest: each
generated root's valid records in scan order, their run and dataset ids, and
BLAKE2s over the canonical id list."""

import hashlib
import json
import os
import re

import duckdb
import pytest

from tabcorpus.plans.provenance_queries import corpus_fingerprint

HEX32 = re.compile(r"[0-9a-f]{32}")


def brute_force(folder: str) -> dict:
    rows = duckdb.connect().execute(
        f"SELECT root, shard_relpath, dataset_index, record_json FROM "
        f"(SELECT DISTINCT * FROM read_parquet('{folder}/catalog_records.parquet'))").fetchall()
    corpora: dict[str, list] = {}
    for root, rel, index, text in rows:
        if re.search(r"([^/]*)/*$", root).group(1) != "generated" or text is None:
            continue
        try:
            rec = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if not isinstance(rec, dict):
            continue
        corpora.setdefault(root, []).append((rel.split("/"), index, text, rec))
    out = {}
    for root, recs in corpora.items():
        recs.sort(key=lambda r: (r[0], r[1], r[2]))
        runs, ids, bad = set(), [], False
        for _, _, _, rec in recs:
            meta = rec.get("metadata")
            if isinstance(meta, dict):
                groups = meta.get("split_groups")
                run = groups.get("request_run") if isinstance(groups, dict) else None
                ident = meta.get("dataset_id")
            else:
                groups = rec.get("group_ids")
                run = groups.get("request_run") if isinstance(groups, dict) else None
                ident = rec.get("dataset_id")
            if not (isinstance(run, str) and HEX32.fullmatch(run) and isinstance(ident, str) and HEX32.fullmatch(ident)):
                bad = True
            runs.add(run)
            ids.append(ident)
        if bad:
            out[root] = (len(recs), "bad_identity", None, None)
        elif len(runs) > 1:
            out[root] = (len(recs), "multiple_runs", None, None)
        else:
            run = runs.pop()
            text = json.dumps({"dataset_ids": ids, "generate_run_id": run}, separators=(",", ":"), sort_keys=True)
            out[root] = (len(recs), "ok", run, hashlib.blake2s(text.encode(), digest_size=16).hexdigest())
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_fingerprint_matches_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = {r.root: (r.records, r.status, r.generate_run_id, r.corpus_id)
           for r in corpus_fingerprint(spark, folder).collect()}
    assert got == brute_force(folder)
