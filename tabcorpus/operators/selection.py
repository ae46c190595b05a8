"""Task selection: normalize a task listing, screen candidates by thresholds,
de-duplicate by dataset id and by name, and select pinned pools.

The listing is one row per listed task.  Rows that cannot be read become
rejections with a reason instead of errors, so one plan decides every task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalized_name, ustrip

LISTING_TYPES = {
    "classification": "Supervised Classification",
    "regression": "Supervised Regression",
}


@dataclass(frozen=True)
class Thresholds:
    """Screening bounds; a value equal to its bound passes.

    ``max_classes=None`` lifts the class ceiling (used to derive an automatic
    cap from the eligible candidates).  A bound may be a column, so that rows can
    have bounds of their own.
    """
    min_instances: float = 1
    max_features: float = 10
    max_missing_pct: float = 0.0
    min_classes: float = 2
    max_classes: float | None = 2
    min_minority_class_pct: float = 2.5
    new_instances: int = 200
    min_task_count: int = 1

    def with_(self, **changes) -> "Thresholds":
        return replace(self, **changes)


DEFAULTS = Thresholds()


def bound(value: float | Column) -> Column:
    """A threshold as a column of doubles."""
    return (value if isinstance(value, Column) else F.lit(float(value))).cast("double")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def normalize(listing: DataFrame, task_type: str = "classification") -> DataFrame:
    """Typed candidates or parse rejections, one per listing row of the type.

    A rejected row keeps its ids, name and procedure; its figures are null.

    Columns: task_id, dataset_id, name, estimation_procedure, n_instances,
    n_features, n_classes, missing_pct, minority_pct, status, reason.
    """
    if task_type not in LISTING_TYPES:
        raise ValueError("task_type must be 'classification' or 'regression'")
    classification = task_type == "classification"
    rows = listing.filter(F.col("task_type") == LISTING_TYPES[task_type])
    tid = F.coalesce(F.col("tid"), F.col("task_id"))
    did = F.coalesce(F.col("did"), F.col("data_id"))
    name = ustrip(F.col("name"))
    n_inst, n_feat = F.col("NumberOfInstances"), F.col("NumberOfFeatures")
    n_miss, n_cls, n_min = (F.col("NumberOfInstancesWithMissingValues"), F.col("NumberOfClasses"),
                            F.col("MinorityClassSize"))
    ok = tid.isNotNull() & did.isNotNull() & name.isNotNull() & (F.length(name) > 0) \
        & _finite(n_inst) & _finite(n_feat) & _finite(n_miss)
    if classification:
        ok = ok & _finite(n_cls) & _finite(n_min)

    def pct(count: Column) -> Column:
        return F.when(n_inst <= 0, F.lit(0.0)).otherwise(F.lit(100.0) * count / n_inst)

    def fig(c: Column) -> Column:
        return F.when(F.col("_ok"), c).cast("double")

    null_d = F.lit(None).cast("double")
    return (rows.withColumn("_ok", F.coalesce(ok, F.lit(False)))
            .select(
                F.coalesce(tid, F.lit(-1)).cast("bigint").alias("task_id"),
                did.cast("bigint").alias("dataset_id"),
                name.alias("name"),
                ustrip(F.col("estimation_procedure")).alias("estimation_procedure"),
                fig(n_inst).alias("n_instances"),
                fig(n_feat).alias("n_features"),
                (fig(n_cls) if classification else null_d).alias("n_classes"),
                fig(pct(n_miss)).alias("missing_pct"),
                (fig(pct(n_min)) if classification else null_d).alias("minority_pct"),
                F.when(F.col("_ok"), "candidate").otherwise("rejected").alias("status"),
                F.when(F.col("_ok"), F.lit(None).cast("string")).otherwise("parse").alias("reason"),
                F.col("listed_at"),
            ))


def screen(candidates: DataFrame, task_type: str = "classification", t: Thresholds = DEFAULTS,
           skip: tuple[str, ...] = ()) -> DataFrame:
    """Add passed, reason_code, observed and bound; the first failed rule wins.

    Rules: too_few_instances, too_many_features, too_much_missing, and for
    classification too_few_classes, too_many_classes, minority_too_small.
    """
    rules = [
        ("too_few_instances", F.col("n_instances") < bound(t.min_instances), "n_instances",
         t.min_instances),
        ("too_many_features", F.col("n_features") > bound(t.max_features), "n_features",
         t.max_features),
        ("too_much_missing", F.col("missing_pct") > bound(t.max_missing_pct), "missing_pct",
         t.max_missing_pct),
    ]
    if task_type == "classification":
        rules.append(("too_few_classes", F.col("n_classes") < bound(t.min_classes), "n_classes",
                      t.min_classes))
        if t.max_classes is not None:
            rules.append(("too_many_classes", F.col("n_classes") > bound(t.max_classes),
                          "n_classes", t.max_classes))
        rules.append(("minority_too_small",
                      F.col("minority_pct") < bound(t.min_minority_class_pct), "minority_pct",
                      t.min_minority_class_pct))
    rules = [r for r in rules if r[0] not in skip]
    code = obs = bnd = None
    for name, cond, col, limit in reversed(rules):
        cond = F.coalesce(cond, F.lit(False))
        code = F.when(cond, F.lit(name)) if code is None else F.when(cond, F.lit(name)).otherwise(code)
        obs = F.when(cond, F.col(col)) if obs is None else F.when(cond, F.col(col)).otherwise(obs)
        bnd = (F.when(cond, bound(limit)) if bnd is None
               else F.when(cond, bound(limit)).otherwise(bnd))
    if code is None:
        code, obs, bnd = F.lit(None), F.lit(None), F.lit(None)
    return (candidates.withColumn("reason_code", code.cast("string"))
                      .withColumn("observed", obs.cast("double"))
                      .withColumn("bound", bnd.cast("double"))
                      .withColumn("passed", F.col("reason_code").isNull()))


def preferred(procedure: Column) -> Column:
    """Ten-fold cross-validation: the case-folded text contains '10-fold' and,
    with spaces removed, 'crossvalidation'."""
    low = F.lower(ustrip(procedure))
    return F.coalesce(low.contains("10-fold") & F.replace(low, F.lit(" "), F.lit("")).contains("crossvalidation"),
                      F.lit(False))


_ROW_FIELDS = ["task_id", "dataset_id", "name", "estimation_procedure", "n_instances", "n_features",
               "n_classes", "missing_pct", "minority_pct"]


def _dedupe_pass(rows: DataFrame, key: Column, stage: str) -> tuple[DataFrame, DataFrame]:
    """One grouping pass: (winner rows, loser rows).

    The winner of a group is the smallest (not preferred, task_id, other
    fields); found with a grouped ``min`` so a large group is combined
    map-side.  Rows repeating the winner's task id vanish.
    """
    order = F.struct((~F.col("_pref")).alias("np"), *[F.col(c) for c in _ROW_FIELDS])
    keyed = rows.withColumn("_gkey", key).withColumn("_ord", order)
    winners = keyed.groupBy("_gkey").agg(F.min("_ord").alias("_win"))
    j = keyed.join(winners, on="_gkey", how="inner")
    win_rows = (j.filter(F.col("_ord").eqNullSafe(F.col("_win")))
                 .dropDuplicates(["_gkey"])
                 .drop("_gkey", "_ord", "_win"))
    losers = (j.filter(F.col("task_id") != F.col("_win.task_id"))
               .withColumn("kept", F.lit(False))
               .withColumn("stage", F.lit(stage))
               .withColumn("winner_task_id", F.col("_win.task_id"))
               .drop("_gkey", "_ord", "_win"))
    return win_rows, losers


def dedupe(passed: DataFrame) -> DataFrame:
    """Keep one task per dataset id, then one per normalized name.

    Output: every surviving row with kept, stage and winner_task_id.
    """
    rows = passed.select(*_ROW_FIELDS).withColumn("_pref", preferred(F.col("estimation_procedure")))
    win1, lose1 = _dedupe_pass(rows, F.col("dataset_id"), "dataset_id")
    win2, lose2 = _dedupe_pass(win1, normalized_name(F.col("name")), "name")
    kept = (win2.withColumn("kept", F.lit(True)).withColumn("stage", F.lit(None).cast("string"))
                .withColumn("winner_task_id", F.col("task_id")))
    return kept.unionByName(lose1).unionByName(lose2).drop("_pref")


def eligible(listing: DataFrame, task_type: str = "classification", t: Thresholds = DEFAULTS) -> DataFrame:
    """Candidates that pass the screen and win de-duplication."""
    cands = normalize(listing, task_type).filter(F.col("status") == "candidate")
    passed = screen(cands, task_type, t).filter(F.col("passed"))
    return dedupe(passed).filter(F.col("kept"))


def class_cap(listing: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """The automatic class ceiling: the largest class count among eligible
    classification candidates screened without a ceiling."""
    el = eligible(listing, "classification", t.with_(max_classes=None))
    return el.agg(F.floor(F.max("n_classes")).cast("bigint").alias("max_classes"),
                  F.count(F.lit(1)).alias("eligible_count"))


def latest_listing(listing: DataFrame) -> DataFrame:
    """One listing row per task id: latest listed_at, then greatest
    NumberOfInstances.  A grouped ``max`` over a struct keeps it map-side."""
    tid = F.coalesce(F.col("tid"), F.col("task_id"))
    cols = listing.columns
    order = F.struct(F.col("listed_at").alias("_o1"), F.col("NumberOfInstances").alias("_o2"),
                     *[F.col(c) for c in cols])
    return (listing.filter(tid.isNotNull()).withColumn("_tid", tid)
                   .groupBy("_tid").agg(F.max(order).alias("_row"))
                   .select(*[F.col("_row")[c].alias(c) for c in cols]))


def pinned_status(pinned: DataFrame, listing: DataFrame, task_type: str = "classification",
                  t: Thresholds = DEFAULTS) -> DataFrame:
    """Rows of pinned task ids with the task's listed ``name``, a ``status`` and the failed rule.

    Status is 'unknown', 'wrong_type', 'missing_quality', 'dropped' or 'selected'; the
    instance floor is not applied.
    """
    wanted = LISTING_TYPES[task_type]
    latest = latest_listing(listing)
    figures = ["name", "n_instances", "n_features", "n_classes", "missing_pct", "minority_pct"]
    typed = (normalize(latest.filter(F.col("task_type") == wanted), task_type)
             .select("task_id", F.col("status").alias("_norm"), F.struct(*figures).alias("_f")))
    types = latest.select(F.coalesce(F.col("tid"), F.col("task_id")).alias("task_id"), F.col("task_type").alias("_type"))
    rows = pinned.join(types, "task_id", "left").join(typed, "task_id", "left")
    plain = [c for c in pinned.columns if c not in figures]
    kept = [c for c in pinned.columns if c in figures]
    # Bounds may be columns of the pinned rows, whose figures have the same names as the listing's.
    judged = screen(rows.select(*plain, F.struct(F.lit(0), *kept).alias("_own"), "_type", "_norm", "_f.*"), task_type, t,
                    skip=("too_few_instances",))
    status = (F.when(F.col("_type").isNull(), "unknown")
               .when(F.col("_type") != wanted, "wrong_type")
               .when(F.col("_norm") != "candidate", "missing_quality")
               .when(~F.col("passed"), "dropped")
               .otherwise("selected"))
    return judged.select(*plain, *(F.col("_own")[c].alias(c) for c in kept), F.col("name").alias("listed_name"),
                         status.alias("status"), F.when(status == "dropped", F.col("reason_code")).alias("reason_code"))


def pinned_select(pool: DataFrame, listing: DataFrame, pool_name: str,
                  task_type: str = "classification", t: Thresholds = DEFAULTS) -> DataFrame:
    """:func:`pinned_status` of the distinct ids of a named pool."""
    ids = pool.filter(F.col("pool_name") == pool_name).select("task_id").distinct()
    return pinned_status(ids, listing, task_type, t).select("task_id", "status", "reason_code")
