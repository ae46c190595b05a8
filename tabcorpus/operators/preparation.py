"""Preparation of raw dataset rows into model-ready rows, for all datasets in
one plan.

Raw rows arrive as ``(task_id, row_key, cells array<string>, target)``.  The
steps are: clean (collapse repeats, quarantine ragged rows and rows without a
target), draw an exact seeded sample per task, profile the sampled columns,
encode categoricals and the target, and pack float32 feature vectors.

Sampling is exact: each class gets its proportional quota and the leftovers go
to the largest remainders.  Rows are drawn in the order of a seeded MD5 of the
row, so the result does not depend on partitioning.  Per-task work after
sampling is bounded by the sample size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import draw_key
from ..functions.text import is_blank, is_number_text, parse_number, ustrip
from ..session import materialize
from .ranking import bucketed_take, counts_up_to, digest_level, last_level, spread_bucket
from .selection import Thresholds, bound

RAW_COLUMNS = ["task_id", "row_key", "cells", "target"]
REGRESSION_LISTING_TYPE = "Supervised Regression"


# Cleaning and qualities -----------------------------------------------------

def clean(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with n_cells, the task's width and a status of 'ok',
    'ragged' or 'no_target' (ragged wins).

    A task's width is its most frequent cell count over distinct rows, ties to
    the larger count.

    Repeated rows are sought among hashes, which are counted and stored once.  Whole rows
    are compared, and so shuffled, only where hashes repeat; the others pass as they are.
    """
    hashed = raw.select(*RAW_COLUMNS, F.size("cells").cast("int").alias("n_cells"), F.xxhash64(*RAW_COLUMNS).alias("_hash"))
    hashes = materialize(hashed.groupBy("task_id", "_hash", "n_cells").agg(F.count(F.lit(1)).alias("_times")), "row-hashes")
    repeated = hashes.filter("_times > 1").select("task_id", "_hash").distinct()
    once = hashed.join(repeated, ["task_id", "_hash"], "left_anti")
    again = hashed.join(repeated, ["task_id", "_hash"], "left_semi").dropDuplicates(RAW_COLUMNS)
    rows = once.unionByName(again).select(*RAW_COLUMNS, "n_cells")
    widths = (hashes.groupBy("task_id", "n_cells").agg(F.count(F.lit(1)).alias("_n"))
                  .groupBy("task_id").agg(F.max(F.struct("_n", "n_cells")).alias("_w"))
                  .select("task_id", F.col("_w.n_cells").alias("width")))
    status = (F.when(F.col("n_cells") != F.col("width"), "ragged")
               .when(is_blank("target"), "no_target")
               .otherwise("ok"))
    return rows.join(widths, "task_id", "inner").withColumn("status", status)


def clean_ok(raw: DataFrame) -> DataFrame:
    return clean(raw).filter(F.col("status") == "ok")


def qualities(ok_rows: DataFrame) -> DataFrame:
    """Per task: instances, predictors (width), rows with a missing cell,
    classes (distinct target text) and minority class size, as counts and
    percentages.  Two-level aggregation keeps a hot task map-side."""
    per_class = (ok_rows.groupBy("task_id", "target")
                 .agg(F.count(F.lit(1)).alias("_n"),
                      F.count_if(F.exists("cells", lambda c: c.isNull())).alias("_miss"),
                      F.max("width").alias("_width")))
    q = (per_class.groupBy("task_id")
         .agg(F.sum("_n").cast("bigint").alias("n_instances"),
              F.max("_width").cast("int").alias("n_features"),
              F.sum("_miss").cast("bigint").alias("n_missing_rows"),
              F.count(F.lit(1)).alias("n_classes"),
              F.min("_n").cast("bigint").alias("minority_class_size")))
    return (q.withColumn("missing_pct", F.lit(100.0) * F.col("n_missing_rows") / F.col("n_instances"))
             .withColumn("minority_pct", F.lit(100.0) * F.col("minority_class_size") / F.col("n_instances")))


def declared_types(listing: DataFrame) -> DataFrame:
    """Per listed task id: 'regression' if any listing row says so, else
    'classification'."""
    tid = F.coalesce(F.col("tid"), F.col("task_id"))
    return (listing.filter(tid.isNotNull())
            .groupBy(tid.alias("task_id"))
            .agg(F.bool_or(F.col("task_type") == REGRESSION_LISTING_TYPE).alias("_reg"))
            .select("task_id", F.when(F.col("_reg"), "regression").otherwise("classification").alias("task")))


def with_types(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Attach the declared task kind; unlisted tasks count as classification."""
    return (rows.join(declared_types(listing), "task_id", "left")
                .withColumn("task", F.coalesce(F.col("task"), F.lit("classification"))))


def failed_rule(task_type: str, t: Thresholds, new_instances: Column) -> Column:
    """The first rule that a prepared task fails, or null.

    Reads the sample's ``n_rows`` and ``s_classes``, and the full data's ``q_features``,
    ``q_classes``, ``missing_pct`` and ``minority_pct``.
    """
    rules = [
        ("row_count", F.col("n_rows").isNull() | (F.col("n_rows") != new_instances)),
        ("too_many_features", F.col("q_features") > bound(t.max_features)),
        ("too_much_missing", F.col("missing_pct") > bound(t.max_missing_pct)),
    ]
    if task_type == "classification":
        rules.append(("too_few_classes", F.col("s_classes") < bound(t.min_classes)))
        if t.max_classes is not None:
            rules.append(("too_many_classes", F.col("q_classes") > bound(t.max_classes)))
        rules.append(("minority_too_small", F.col("minority_pct") < bound(t.min_minority_class_pct)))
    return F.coalesce(*(F.when(fails, F.lit(name)) for name, fails in rules))


# Exact quotas ------------------------------------------------------------------

def stratum_quotas(counts: DataFrame, group: list[str], stratum: str, k: Column) -> DataFrame:
    """Quotas per stratum: floor(k*n_c/n), plus one for the strata with the
    largest (k*n_c mod n), ties by lower stratum value, until k is reached.

    ``counts`` has group, stratum, ``n_c`` and the group's ``n``; ``k`` is a
    column of the group.  The window runs over the small per-stratum table.
    """
    base = F.floor(k * F.col("n_c") / F.col("n")).cast("bigint")
    rem = (k * F.col("n_c")) % F.col("n")
    q = counts.withColumn("_base", base).withColumn("_rem", rem).withColumn("_k", k)
    wsum = Window.partitionBy(*group)
    wrank = Window.partitionBy(*group).orderBy(F.desc("_rem"), F.col(stratum))
    return (q.withColumn("_left", F.col("_k") - F.sum("_base").over(wsum))
             .withColumn("_r", F.row_number().over(wrank))
             .withColumn("quota", F.col("_base") + F.when(F.col("_r") <= F.col("_left"), 1).otherwise(0))
             .drop("_base", "_rem", "_k", "_left", "_r"))


# Sampling -----------------------------------------------------------------------

#: Rows above which a stratum is thinned before its rows are brought together.
LARGE_STRATUM = 10_000


def stratum_counts(rows: DataFrame) -> DataFrame:
    """One row per stratum: its size ``n_c``, and ``_up_to``, its rows up to each digest level."""
    # Task and size depend on task_id alone; grouping by them too keeps them at hand.
    return (rows.groupBy("task_id", "task", "_k", "_stratum")
            .agg(F.count(F.lit(1)).alias("n_c"), counts_up_to(F.col("_level")).alias("_up_to")))


def subsample(ok_typed: DataFrame, new_instances: int | str = 200, seed: int = 0, drawn_by: str = "task_id") -> DataFrame:
    """Exactly ``new_instances`` rows per task (all rows when the task has no
    more), stratified by target for classification and uniform for
    regression.  Infeasible stratifications yield no rows for the task.

    Adds ``row_index``: the 0-based rank of (row_key, draw order) in the
    sample.  Keeps cells, target and task.

    ``new_instances`` may name a column that holds each task's own size.  A task
    sampled in several sizes has a ``task_id`` for each; ``drawn_by`` then names the
    column with the real id, which the draw depends on.

    The raw rows are read twice: once to count each stratum, from which feasibility,
    quotas and the digests that can be drawn follow on small tables, and once to take
    the rows with such digests.
    """
    if not isinstance(new_instances, str) and new_instances <= 0:
        raise ValueError("new_instances must be positive")
    k = F.col("_k")
    cls = F.col("task") == "classification"
    rows = (ok_typed
            .withColumn("_k", (F.col(new_instances) if isinstance(new_instances, str) else F.lit(new_instances)).cast("bigint"))
            .withColumn("_h", draw_key("sample", seed, F.col(drawn_by), F.col("row_key")))
            .withColumn("_stratum", F.when(cls, F.col("target")).otherwise(F.lit("")))
            .withColumn("_level", digest_level(F.col("_h"))))
    key = ["task_id", "_stratum"]
    strata = materialize(stratum_counts(rows), "strata")
    per_task = (strata.groupBy("task_id", "task", "_k")
                .agg(F.sum("n_c").alias("n"), F.count(F.lit(1)).alias("_c"), F.min("n_c").alias("_min_nc")))
    infeasible = cls & ((F.col("_min_nc") == 1) | (k < F.col("_c")) | ((F.col("n") - k) < F.col("_c")))
    draw = F.when(F.col("n") <= k, "whole").when(infeasible, "none").otherwise("part")
    sized = strata.join(per_task.select("task_id", "n", draw.alias("_draw")), "task_id")
    # The quotas' own name for the size is dropped there, so it goes under another one.
    part = stratum_quotas(sized.filter("_draw = 'part'").withColumn("_size", k), ["task_id"], "_stratum", F.col("_size"))
    all_or_none = sized.filter("_draw <> 'part'").withColumn("quota", F.when(F.col("_draw") == "whole", F.col("n_c")).otherwise(0))
    bounds = (all_or_none.select(*key, "n_c", "quota", "_up_to").unionByName(part.select(*key, "n_c", "quota", "_up_to"))
              .select(*key, "n_c", "quota", last_level(F.col("_up_to"), F.col("quota")).alias("_last")))
    # Few strata are large. Most of their rows leave here, so that none is a burden to one task.
    large = bounds.filter(F.col("n_c") > LARGE_STRATUM).select(*key, F.col("_last").alias("_cut"))
    near = rows.drop("_k").join(F.broadcast(large), key, "left").filter("_cut is null or _level <= _cut")
    near = near.join(bounds.filter("quota > 0").select(*key, "quota", "_last"), key).filter("_level <= _last")
    first = Window.partitionBy(*key).orderBy("_h", "row_key", F.to_json("cells"))
    sample = (near.withColumn("_rank", F.row_number().over(first)).filter("_rank <= quota")
              .drop("_stratum", "_level", "_cut", "quota", "_last", "_rank"))
    # The sample holds at most new_instances rows per task, so this window is bounded.
    w = Window.partitionBy("task_id").orderBy("row_key", "_h", F.to_json("cells"))
    return sample.withColumn("row_index", (F.row_number().over(w) - 1).cast("bigint")).drop("_h")


# Profiles and encoders ----------------------------------------------------------

def sample_cells(sample: DataFrame) -> DataFrame:
    """One row per sampled cell: task_id, row_index, position, cell."""
    return sample.select("task_id", "row_index", F.posexplode("cells").alias("position", "cell")) \
                 .withColumn("position", F.col("position").cast("int"))


def column_profile(sample: DataFrame) -> DataFrame:
    """Per (task_id, position): kind ('dropped', 'numeric', 'categorical'),
    n_distinct and the slot in the packed vector (numeric first, then
    categorical, each in position order)."""
    cells = sample_cells(sample)
    prof = (cells.groupBy("task_id", "position")
            .agg(F.count_distinct("cell").alias("n_distinct"),
                 F.bool_and(F.col("cell").isNull() | is_number_text(F.col("cell"))).alias("_num")))
    kind = (F.when(F.col("n_distinct") <= 1, "dropped")
             .when(F.col("_num"), "numeric").otherwise("categorical"))
    prof = prof.withColumn("kind", kind)
    kept = F.col("kind") != "dropped"
    # Bounded by the number of columns of a task.
    # Numeric, then categorical, then dropped columns, so kept slots have no gaps.
    rank = F.when(F.col("kind") == "numeric", 0).when(F.col("kind") == "categorical", 1).otherwise(2)
    w = Window.partitionBy("task_id").orderBy(rank, "position")
    return (prof.withColumn("_r", F.when(kept, F.row_number().over(w)))
                .withColumn("slot", F.when(kept, F.col("_r") - 1).cast("int"))
                .drop("_num", "_r"))


def vocabulary(sample: DataFrame, profile: DataFrame) -> DataFrame:
    """Per categorical (task_id, position): distinct non-missing values coded
    0..k-1 in code-point order."""
    cat = profile.filter(F.col("kind") == "categorical").select("task_id", "position")
    values = (sample_cells(sample).filter(F.col("cell").isNotNull())
              .join(cat, ["task_id", "position"], "left_semi")
              .select("task_id", "position", F.col("cell").alias("value")).distinct())
    # A column's vocabulary is bounded by the sample size.
    w = Window.partitionBy("task_id", "position").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def target_codes(sample: DataFrame) -> DataFrame:
    """Per sampled row: y (class code) for classification, y_value (number) for
    regression, and status 'ok' or 'target_not_numeric'."""
    labels = (sample.filter(F.col("task") == "classification").select("task_id", "target").distinct())
    w = Window.partitionBy("task_id").orderBy("target")
    codes = labels.withColumn("_code", (F.row_number().over(w) - 1).cast("bigint"))
    num = parse_number(F.col("target"))
    bad_reg = (sample.filter(F.col("task") == "regression")
               .groupBy("task_id").agg(F.bool_or(num.isNull()).alias("_bad")))
    j = (sample.join(codes, ["task_id", "target"], "left")
               .join(bad_reg, "task_id", "left"))
    reg = F.col("task") == "regression"
    bad = reg & F.coalesce(F.col("_bad"), F.lit(False))
    return (j.withColumn("status", F.when(bad, "target_not_numeric").otherwise("ok"))
             .withColumn("y", F.when(~reg, F.col("_code")))
             .withColumn("y_value", F.when(reg & ~bad, num))
             .drop("_code", "_bad"))


def pack_features(sample: DataFrame, profile: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per sampled row: x, float32 values of kept columns in slot order.
    Numeric cells are parsed; categorical cells take their code; missing
    cells are NaN.

    Each task's column plan (kept positions in slot order, their kind, and a
    map from value to code per categorical column) is one small row per
    task; attaching it to the sampled rows lets one ``transform`` build every
    vector without exploding and regrouping the cells.
    """
    kept = profile.filter(F.col("kind") != "dropped")
    columns = (kept.groupBy("task_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.col("slot"), F.col("position"), (F.col("kind") == "numeric").alias("numeric")))).alias("_cols")))
    codes = (vocab.groupBy("task_id", "position")
             .agg(F.map_from_entries(F.collect_list(F.struct(F.col("value"), F.col("code")))).alias("_codes"))
             .groupBy("task_id")
             .agg(F.map_from_entries(F.collect_list(F.struct(F.col("position"), F.col("_codes")))).alias("_vocab")))
    nan = F.lit(float("nan")).cast("float")

    def value(c):
        cell = F.try_element_at(F.col("cells"), (c["position"] + 1).cast("int"))
        code = F.try_element_at(F.try_element_at(F.col("_vocab"), c["position"]), cell)
        return (F.when(cell.isNull(), nan)
                 .when(c["numeric"], F.coalesce(parse_number(cell).cast("float"), nan))
                 .otherwise(F.coalesce(code.cast("float"), nan)))

    rows = sample.select("task_id", "row_index", "cells")
    return (rows.join(columns, "task_id", "left").join(codes, "task_id", "left")
                .select("task_id", "row_index",
                        F.coalesce(F.transform("_cols", value), F.array().cast("array<float>")).alias("x")))


# Holdout --------------------------------------------------------------------------

def holdout(prepared: DataFrame, test_size: float = 0.20, seed: int = 0, drawn_by: str = "task_id") -> DataFrame:
    """Seeded train/test holdout per task.

    k = ceil(test_size * n).  Stratified by y unless a label has one row, or
    k or n-k is below the label count; then one stratum
    ('unstratified_fallback').  Tasks with n-k = 0 yield no rows.  Adds part
    and mode.  ``drawn_by`` is as in :func:`subsample`.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie strictly between 0 and 1")
    rows = prepared.withColumn("_h", draw_key("holdout", seed, F.col(drawn_by), F.col("row_index")))
    labels = rows.groupBy("task_id", "y").agg(F.count(F.lit(1)).alias("_nc"))
    task = Window.partitionBy("task_id")
    labels = labels.withColumns({"n": F.sum("_nc").over(task), "_c": F.count(F.lit(1)).over(task), "_min": F.min("_nc").over(task)})
    k = F.ceil(F.lit(float(test_size)) * F.col("n")).cast("bigint")
    strat = ~((F.col("_min") == 1) | (F.col("_k") < F.col("_c")) | ((F.col("n") - F.col("_k")) < F.col("_c")))
    # One stratum on fallback; a constant keeps the join keys non-null.
    counts = (labels.withColumn("_k", k).filter(F.col("n") - F.col("_k") > 0).withColumn("_strat", strat)
              .groupBy("task_id", "n", "_k", "_strat", F.when(F.col("_strat"), F.col("y")).otherwise(F.lit(0.0)).alias("_stratum"))
              .agg(F.sum("_nc").alias("n_c")))
    # Stored, so that the draw doesn't sort the labels again beside the rows.
    quotas = materialize(stratum_quotas(counts, ["task_id"], "_stratum", F.col("_k"))
                         .select("task_id", "_stratum", "n", "_strat", "quota"), "quotas")
    per_task = quotas.groupBy("task_id").agg(F.max("n").alias("_n"), F.bool_or("_strat").alias("_strat"))
    rows = (rows.join(per_task, "task_id", "inner")
            .withColumn("_stratum", F.when(F.col("_strat"), F.col("y")).otherwise(F.lit(0.0))))
    drawn = bucketed_take(rows, ["task_id", "_stratum"], [F.col("_h"), F.col("row_index")],
                          spread_bucket(F.col("_h"), F.col("_n")), quotas.select("task_id", "_stratum", "quota"),
                          "quota", "_test")
    return (drawn.withColumn("part", F.when(F.col("_test"), "test").otherwise("train"))
                 .withColumn("mode", F.when(F.col("_strat"), "stratified").otherwise("unstratified_fallback"))
                 .drop("_h", "_n", "_strat", "_stratum", "_test"))
