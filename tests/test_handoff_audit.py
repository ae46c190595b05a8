"""Handoff audit: each rule in order, folder resolution and the teacher split
of versions 1 and 2."""

import json
from datetime import datetime

from tabcorpus.operators.provenance import audit_handoffs

RUN = "0123456789abcdef0123456789abcdef"
SIG = "fedcba9876543210fedcba9876543210"
T0 = datetime(2026, 1, 1)


def doc(version=5, **changes):
    d = {"schema_name": "generator_handoff_manifest", "schema_version": version,
         "identity": {"source_family": "scm", "generate_run_id": RUN, "generated_corpus_id": RUN},
         "artifacts_relative": {"generated_dir": "generated", "curated_dir": "curated"},
         "provenance": {"intervention": {"mode": "none", "signature": SIG}}}
    for key, value in changes.items():
        section, _, field = key.partition("__")
        if field:
            if value is None:
                d[section].pop(field, None)
            else:
                d[section][field] = value
        else:
            d[section] = value
    return json.dumps(d)


def test_rules_in_order(spark):
    # Handoff documents made up for the test, one per rule.
    cases = {
        "/c/ok/handoff_manifest.json": doc(),
        "/c/trunc/handoff_manifest.json": doc()[:40],
        "/c/schema/handoff_manifest.json": doc(schema_name="other"),
        "/c/version6/handoff_manifest.json": doc(6),
        "/c/versiontext/handoff_manifest.json": doc("3"),
        "/c/identity/handoff_manifest.json": doc(identity__generate_run_id=" "),
        "/c/escape/handoff_manifest.json": doc(artifacts_relative__generated_dir="../elsewhere"),
        "/c/absolute/handoff_manifest.json": doc(artifacts_relative__generated_dir="/data/generated"),
        "/c/curated/handoff_manifest.json": doc(artifacts_relative__curated_dir="a/../../x"),
        "/c/nocurated/handoff_manifest.json": doc(artifacts_relative__curated_dir=None),
        "/c/normalized/handoff_manifest.json": doc(artifacts_relative__generated_dir="./gen/../gen2"),
        "/c/v1/handoff_manifest.json": doc(1, provenance={"teacher_conditional_export": True,
                                                          "teacher_conditional_metric_definition": "m",
                                                          "target_split": " "}),
        "/c/v1root/handoff_manifest.json": doc(1, artifacts_relative={"generated_dir": "g", "run_root": "."},
                                               provenance={"teacher_conditional_export": True,
                                                           "teacher_conditional_metric_definition": "m",
                                                           "target_split": " "}),
        "/c/v2/handoff_manifest.json": doc(2, provenance={}, teacher_conditionals={
            "enabled": True, "metric_definition": "m", "target_split": "val"}),
        "/c/signature/handoff_manifest.json": doc(3, provenance={"intervention": {"signature": SIG.upper()}}),
    }
    files = spark.createDataFrame([(p, c, T0) for p, c in cases.items()], "path string, content string, written_at timestamp")
    got = {r.path.split("/")[2]: r for r in audit_handoffs(files).collect()}
    violations = {k: r.violation for k, r in got.items()}
    assert violations == {
        "ok": None, "trunc": "bad_json", "schema": "schema_name", "version6": "version", "versiontext": "version",
        "identity": "identity", "escape": "generated_dir", "absolute": "generated_dir", "curated": "curated_dir",
        "nocurated": None, "normalized": None, "v1": "run_root", "v1root": None, "v2": None,
        "signature": "intervention"}
    assert (got["ok"].generated_dir, got["ok"].curated_dir) == ("/c/ok/generated", "/c/ok/curated")
    assert got["nocurated"].curated_dir is None and got["nocurated"].valid
    assert got["normalized"].generated_dir == "/c/normalized/gen2"
    assert got["v1root"].teacher_split == "test" and got["v2"].teacher_split == "val"
    assert got["ok"].teacher_split is None and got["ok"].schema_version == 5
