"""Handoff verification equals a plain comparison of each valid handoff's
claims with a single-process fingerprint of its generated folder."""

import os

import pytest

from tabcorpus.plans.provenance_queries import handoff_audit, handoff_verify
from test_corpus_fingerprint import brute_force


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_verdicts_match_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    corpora = brute_force(folder)
    want = {}
    for h in handoff_audit(spark, folder).filter("valid").collect():
        records, status, run, corpus = corpora.get(h.generated_dir, (0, None, None, None))
        verdict = ("empty_corpus" if records == 0 else "bad_corpus" if status != "ok"
                   else "run_mismatch" if run != h.generate_run_id
                   else "corpus_mismatch" if corpus != h.generated_corpus_id else "ok")
        want[h.path] = (verdict, h.generated_corpus_id, corpus)
    got = {r.path: (r.verdict, r.claimed_corpus_id, r.scanned_corpus_id)
           for r in handoff_verify(spark, folder).collect()}
    assert got == want
