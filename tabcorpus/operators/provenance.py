"""Provenance: generator handoff documents, corpus fingerprints, handoff
verification and record-by-record catalog differences.

A generator run hands over a corpus folder together with a handoff document
that claims its run id and a digest of its dataset ids (the corpus id).  The
corpus id is a BLAKE2s digest over the ordered ids, which is sequential by
nature: each corpus is streamed in order through one hasher in constant
memory, while different corpora hash in parallel.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonpath as J
from ..functions.text import is_blank, is_hex32, last_segment
from ..session import materialize

# Python functions here run on executors; ship them by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HANDOFF_SCHEMA_NAME = "generator_handoff_manifest"
CORPUS_ID_DIGEST_BYTES = 16


# Handoff documents ---------------------------------------------------------------

def _parent(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def resolve_relative(folder: Column, rel: Column) -> tuple[Column, Column]:
    """(resolved path, escapes) for a relative path under ``folder``.

    '.' and empty segments are skipped and '..' pops a segment; popping past
    the folder means the path escapes it.
    """
    segs = F.split(rel, "/")
    init = F.struct(F.array().cast("array<string>").alias("stack"), F.lit(False).alias("esc"))

    def step(acc, seg):
        popped = F.slice(acc["stack"], 1, F.greatest(F.size(acc["stack"]) - 1, F.lit(0)))
        return (F.when((seg == "") | (seg == "."), acc)
                 .when(seg == "..", F.struct(popped.alias("stack"),
                                             (acc["esc"] | (F.size(acc["stack"]) == 0)).alias("esc")))
                 .otherwise(F.struct(F.concat(acc["stack"], F.array(seg)).alias("stack"), acc["esc"].alias("esc"))))

    res = F.aggregate(segs, init, step)
    joined = F.array_join(res["stack"], "/")
    resolved = F.when(F.size(res["stack"]) == 0, folder).otherwise(F.concat(folder, F.lit("/"), joined))
    return resolved, res["esc"]


def audit_handoffs(files: DataFrame, schema_name: str = HANDOFF_SCHEMA_NAME) -> DataFrame:
    """One row per handoff file with valid, violation, version, identity, the
    resolved folders and the teacher split."""
    text = F.col("content")
    v = J.parse(text)
    version = J.get_int(v, "$.schema_version")
    folder = _parent(F.col("path"))
    gen_raw = J.get_str(v, "$.artifacts_relative.generated_dir")
    cur_present = ~J.is_null_or_absent(v, "$.artifacts_relative.curated_dir")
    cur_raw = J.get_str(v, "$.artifacts_relative.curated_dir")
    gen_res, gen_esc = resolve_relative(folder, gen_raw)
    cur_res, cur_esc = resolve_relative(folder, cur_raw)
    ident_ok = (~is_blank(J.get_str(v, "$.identity.source_family"))
                & ~is_blank(J.get_str(v, "$.identity.generate_run_id"))
                & ~is_blank(J.get_str(v, "$.identity.generated_corpus_id")))
    gen_bad = is_blank(gen_raw) | gen_raw.startswith("/") | gen_esc
    cur_bad = cur_present & (cur_raw.isNull() | cur_raw.startswith("/") | F.coalesce(cur_esc, F.lit(False)))
    run_root_bad = (version == 1) & ~F.coalesce(J.get_str(v, "$.artifacts_relative.run_root") == ".",
                                                F.lit(False))
    sig = J.get_str(v, "$.provenance.intervention.signature")
    interv_bad = (version >= 3) & ~is_hex32(sig)
    violation = (F.when(v.isNull() | ~J.is_object(v), "bad_json")
                  .when(~F.coalesce(J.get_str(v, "$.schema_name") == schema_name, F.lit(False)), "schema_name")
                  .when(~F.coalesce(version.between(1, 5), F.lit(False)), "version")
                  .when(~F.coalesce(ident_ok, F.lit(False)), "identity")
                  .when(F.coalesce(gen_bad, F.lit(True)), "generated_dir")
                  .when(F.coalesce(cur_bad, F.lit(False)), "curated_dir")
                  .when(F.coalesce(run_root_bad, F.lit(False)), "run_root")
                  .when(F.coalesce(interv_bad, F.lit(False)), "intervention"))
    v1_split = F.when(
        F.coalesce(J.get_bool(v, "$.provenance.teacher_conditional_export"), F.lit(False))
        & ~is_blank(J.get_str(v, "$.provenance.teacher_conditional_metric_definition")),
        F.coalesce(J.get_nonblank_str(v, "$.provenance.target_split"), F.lit("test")))
    teacher_split = (F.when(version == 1, v1_split)
                      .when(version == 2, J.get_str(v, "$.teacher_conditionals.target_split")))
    return files.select(
        "path",
        violation.isNull().alias("valid"),
        violation.alias("violation"),
        version.cast("int").alias("schema_version"),
        J.get_str(v, "$.identity.generate_run_id").alias("generate_run_id"),
        J.get_str(v, "$.identity.generated_corpus_id").alias("generated_corpus_id"),
        F.when(~F.coalesce(gen_bad, F.lit(True)), gen_res).alias("generated_dir"),
        F.when(cur_present & ~F.coalesce(cur_bad, F.lit(False)), cur_res).alias("curated_dir"),
        teacher_split.alias("teacher_split"),
    )


# Corpus fingerprint --------------------------------------------------------------

def corpus_identity(ok_rows: DataFrame) -> DataFrame:
    """Run and dataset id of each record: from ``metadata`` when it is an object,
    else from ``group_ids`` and the top level."""
    v = F.col("v")
    meta = J.is_object(v, "$.metadata")
    run = F.when(meta, J.get_str(v, "$.metadata.split_groups.request_run")) \
           .otherwise(J.get_str(v, "$.group_ids.request_run"))
    did = F.when(meta, J.get_str(v, "$.metadata.dataset_id")).otherwise(J.get_str(v, "$.dataset_id"))
    return ok_rows.withColumn("run", run).withColumn("ds_id", did)


def corpus_digest(run: str, ids: list[str]) -> str:
    """Hex BLAKE2s (16-byte digest) of {"dataset_ids":[...],"generate_run_id":run}."""
    text = json.dumps({"generate_run_id": run, "dataset_ids": ids}, sort_keys=True, separators=(",", ":"))
    return hashlib.blake2s(text.encode("utf-8"), digest_size=CORPUS_ID_DIGEST_BYTES).hexdigest()


def _stream_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash sorted (root, run, id) rows, one BLAKE2s per root, in constant memory.

    Rows of one root are contiguous and in corpus order within a partition.
    The JSON text is produced piece by piece; ids are 32-hex strings, so they
    need no escaping.
    """
    out_roots, out_digests = [], []
    current, hasher, first, run = None, None, True, None

    def finish():
        hasher.update(b'],"generate_run_id":' + json.dumps(run).encode("utf-8") + b"}")
        out_roots.append(current)
        out_digests.append(hasher.hexdigest())

    for batch in batches:
        for root, r, ds in zip(batch["root"], batch["run"], batch["ds_id"]):
            if root != current:
                if current is not None:
                    finish()
                current, first, run = root, True, r
                hasher = hashlib.blake2s(digest_size=CORPUS_ID_DIGEST_BYTES)
                hasher.update(b'{"dataset_ids":[')
            hasher.update((b"" if first else b",") + json.dumps(ds).encode("utf-8"))
            first = False
        if len(out_roots) > 1000:
            yield pd.DataFrame({"root": out_roots, "corpus_id": out_digests})
            out_roots, out_digests = [], []
    if current is not None:
        finish()
    yield pd.DataFrame({"root": out_roots, "corpus_id": out_digests})


def corpus_fingerprint(ok_rows: DataFrame) -> DataFrame:
    """Per generated root: records, status ('ok', 'bad_identity',
    'multiple_runs'), run id and corpus id."""
    rows = corpus_identity(ok_rows.filter(last_segment("root") == "generated"))
    stats = (rows.groupBy("root")
             .agg(F.count(F.lit(1)).alias("records"),
                  F.bool_or(~is_hex32("run") | ~is_hex32("ds_id")).alias("_bad"),
                  F.count_distinct("run").alias("_runs"),
                  F.min("run").alias("_run")))
    status = (F.when(F.col("_bad"), "bad_identity").when(F.col("_runs") > 1, "multiple_runs").otherwise("ok"))
    stats = stats.withColumn("status", status)
    good = rows.join(stats.filter(F.col("status") == "ok").select("root"), "root", "left_semi")
    # Records of one place are put in order here, so that only ids reach the task of a corpus.
    place = Window.partitionBy("root", "shard_relpath", "dataset_index").orderBy("record_json")
    ordered = (good.withColumn("_tie", F.row_number().over(place))
               .select("root", "run", "ds_id", F.split("shard_relpath", "/").alias("_segs"), "dataset_index", "_tie")
               .repartition("root")
               .sortWithinPartitions("root", "_segs", "dataset_index", "_tie")
               .select("root", "run", "ds_id"))
    digests = ordered.mapInPandas(_stream_digests, "root string, corpus_id string")
    return (stats.join(digests, "root", "left")
                 .select("root", "records", "status",
                         F.when(F.col("status") == "ok", F.col("_run")).alias("generate_run_id"),
                         F.when(F.col("status") == "ok", F.col("corpus_id")).alias("corpus_id")))


def verify_handoffs(audited: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Verdict per valid handoff: 'empty_corpus', 'bad_corpus',
    'run_mismatch', 'corpus_mismatch' or 'ok'."""
    fp = fingerprints.select(F.col("root").alias("generated_dir"), "records", F.col("status").alias("_fs"),
                             F.col("generate_run_id").alias("_run"), F.col("corpus_id").alias("scanned_corpus_id"))
    j = audited.filter(F.col("valid")).join(fp, "generated_dir", "left")
    verdict = (F.when(F.coalesce(F.col("records"), F.lit(0)) == 0, "empty_corpus")
                .when(F.col("_fs") != "ok", "bad_corpus")
                .when(~F.coalesce(F.col("_run") == F.col("generate_run_id"), F.lit(False)), "run_mismatch")
                .when(~F.coalesce(F.col("scanned_corpus_id") == F.col("generated_corpus_id"), F.lit(False)),
                      "corpus_mismatch")
                .otherwise("ok"))
    return j.withColumn("verdict", verdict).withColumn("claimed_corpus_id", F.col("generated_corpus_id"))


# Catalog differences -------------------------------------------------------------

def catalog_diff(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """One row per differing JSON path between two keyed snapshots of ``record_json``.

    Only objects on both sides are opened; arrays and scalars compare whole.  An absent
    field equals a null one, and numbers compare by value.  Each round opens the objects
    that still differ by one level, so there are as many rounds as the deepest
    difference has levels.  A key on one side only is compared with an empty object.
    """
    differing = (left.select(*key, F.col("record_json").alias("left_value"))
                 .join(right.select(*key, F.col("record_json").alias("right_value")), key, "full_outer")
                 .select(*key, F.lit(None).cast("string").alias("path"),
                         F.coalesce("left_value", F.lit("{}")).alias("left_value"),
                         F.coalesce("right_value", F.lit("{}")).alias("right_value"))
                 .filter("left_value != right_value"))
    nested = F.coalesce(F.col("left_value").startswith("{") & F.col("right_value").startswith("{"), F.lit(False))
    levels = []
    while not levels or not differing.isEmpty():
        sides = differing.select(*key, "path", J.fields("left_value").alias("l"), J.fields("right_value").alias("r"))
        names = F.explode(F.array_union(F.map_keys("l"), F.map_keys("r")))
        value = lambda side: F.nullif(F.to_json(F.col(side)[F.col("name")]), F.lit("null"))
        level = materialize(
            sides.select("*", names.alias("name"))
            .select(*key, F.concat_ws(".", "path", "name").alias("path"),
                    value("l").alias("left_value"), value("r").alias("right_value"))
            .filter(~F.col("left_value").eqNullSafe(F.col("right_value")))
            .filter(~J.by_value("left_value").eqNullSafe(J.by_value("right_value"))), "catalog-differences")
        levels.append(level.filter(~nested))
        differing = level.filter(nested)
    return reduce(DataFrame.union, levels)
