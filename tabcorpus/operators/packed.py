"""Operators over packed rows: missing-value status, per-part audits, row
recombination, teacher probabilities and feature profiles.

Packed rows are the model-ready rows of every catalogued dataset,
``(root, shard_relpath, dataset_index, part, row_index, x, y)``.  All
aggregations here are keyed by dataset and use Spark's partial aggregation, so
a dataset holding a large share of all rows is combined map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .ranking import bucketed_positions, value_bucket

KEY = ["root", "shard_relpath", "dataset_index"]
PARTS = ("train", "test")
POSITION_BUCKET = 1 << 16


def bad_element(e: Column) -> Column:
    """Null, NaN or infinite."""
    return e.isNull() | F.isnan(e) | (F.abs(e) == F.lit(float("inf")))


def x_has_bad(x: Column) -> Column:
    """The vector is null or holds a null, NaN or infinite element."""
    return x.isNull() | F.exists(x, bad_element)


def nonfinite_status(packed: DataFrame) -> DataFrame:
    """Per dataset key over both parts: rows, x_bad, y_bad and status."""
    return (packed.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.bool_or(x_has_bad(F.col("x"))).alias("x_bad"),
                 F.bool_or(F.col("y").isNull()).alias("y_bad"))
            .withColumn("status", F.when(F.col("x_bad") | F.col("y_bad"), "contains_nan_or_inf")
                        .otherwise("clean")))


def holdout_overlap(packed: DataFrame) -> DataFrame:
    """Per dataset with test rows: how many of them also stand among its training rows.

    ``seen`` counts test rows whose features equal those of a training row, and
    ``seen_same_label`` those for which such a row has the same label too.  Null and NaN
    elements are equal, as are 0.0 and -0.0; a row without features equals nothing.
    Equal rows are counted before the shuffle, so repeats cost little.
    """
    count = lambda part: F.count(F.when(F.col("part") == part, 1))
    features = F.transform("x", lambda e: F.coalesce(e.cast("double"), F.lit(float("nan"))))
    rows = (packed.filter(F.col("part").isin("train", "test")).select(*KEY, "part", "y", features.alias("x"))
            .groupBy(*KEY, "x", "y").agg(count("test").alias("test"), count("train").alias("train")))
    same = F.when((F.col("train") > 0) & F.col("y").isNotNull(), F.col("test")).otherwise(0)
    by_features = rows.groupBy(*KEY, "x").agg(F.sum("test").alias("test"), F.sum("train").alias("train"),
                                              F.sum(same).alias("same"))
    counted = lambda c: F.sum(F.when(F.col("x").isNotNull() & (F.col("train") > 0), F.col(c)).otherwise(0))
    return (by_features.groupBy(*KEY).agg(F.sum("test").alias("test_rows"), counted("test").alias("seen"),
                                          counted("same").alias("seen_same_label"))
            .filter("test_rows > 0").withColumn("seen_share", F.col("seen") / F.col("test_rows")))


def baseline_scores(manifest: DataFrame, packed: DataFrame) -> DataFrame:
    """Score the best constant answer of each manifest row's dataset on its test labels.

    Classification answers with the most frequent training label, the lowest on a tie, and
    gives ``accuracy`` and the ``log_loss`` of the training shares, infinite if a test label
    never occurs in training.  Regression answers with the mean, and gives ``rmse``.  Null
    labels don't count; without training labels, or test labels to score, scores are null.
    """
    labelled = packed.filter(F.col("part").isin("train", "test") & F.col("y").isNotNull()).select(
        *KEY, F.col("y").cast("double").alias("y"), (F.col("part") == "train").alias("known"))
    train, test = F.when(F.col("known"), F.col("y")), F.when(~F.col("known"), F.col("y"))
    ranges = labelled.groupBy(*KEY).agg(
        F.count(train).alias("learnt"), F.count(test).alias("scored"), F.avg(train).alias("mean"),
        F.sqrt(F.var_pop(test) + F.pow(F.avg(test) - F.avg(train), 2)).alias("error"))
    labels = labelled.groupBy(*KEY, "y").agg(F.count(train).alias("train"), F.count(test).alias("test"))
    classes = labels.groupBy(*KEY).agg(
        F.max(F.when(F.col("train") > 0, F.struct("train", (-F.col("y")).alias("low"), "y", "test"))).alias("top"),
        F.sum(F.when(F.col("train") > 0, F.col("test") * F.ln("train"))).alias("logs"),
        F.bool_or((F.col("train") == 0) & (F.col("test") > 0)).alias("unseen"))
    rows = manifest.select(*KEY, "task").join(ranges.join(classes, KEY), KEY, "left").fillna(0, ["learnt", "scored"])
    is_class = F.col("task") == "classification"
    scores = (F.col("learnt") > 0) & (F.col("scored") > 0)
    loss = F.when(F.col("unseen"), F.lit(float("inf"))).otherwise(F.ln("learnt") - F.col("logs") / F.col("scored"))
    return rows.select(
        *KEY, "task", "scored", F.when(is_class, F.col("top.y")).otherwise(F.col("mean")).alias("answer"),
        F.when(scores & is_class, F.col("top.test") / F.col("scored")).alias("accuracy"),
        F.when(scores & is_class, loss).alias("log_loss"), F.when(scores & ~is_class, F.col("error")).alias("rmse"))


def part_presence(packed: DataFrame) -> DataFrame:
    """Per dataset key: whether train and test rows exist, and the bad flags."""
    return (packed.groupBy(*KEY)
            .agg(F.bool_or(F.col("part") == "train").alias("has_train"),
                 F.bool_or(F.col("part") == "test").alias("has_test"),
                 F.bool_or(x_has_bad(F.col("x")) | F.col("y").isNull()).alias("any_bad")))


MISSING_POLICIES = ("allow_any", "forbid_any")


def missing_policy(records: DataFrame, packed: DataFrame | None, policy: str = "allow_any") -> DataFrame:
    """Add ``missing_value_status`` and ``missing_kept`` to curated records.

    allow_any reads no packed data and marks every record 'not_checked'.
    forbid_any needs the dataset in both parts ('absent_from_split' otherwise)
    and keeps only 'clean' datasets.
    """
    if policy not in MISSING_POLICIES:
        raise ValueError(f"missing_value_policy must be one of {MISSING_POLICIES}")
    if policy == "allow_any":
        return (records.withColumn("missing_value_status", F.lit("not_checked"))
                       .withColumn("missing_kept", F.lit(True)))
    if packed is None:
        raise ValueError("forbid_any needs packed rows")
    presence = part_presence(packed.select(*KEY, "part", "x", "y"))
    status = (F.when(~F.coalesce(F.col("has_train"), F.lit(False))
                     | ~F.coalesce(F.col("has_test"), F.lit(False)), "absent_from_split")
               .when(F.col("any_bad"), "contains_nan_or_inf")
               .otherwise("clean"))
    return (records.join(presence, on=KEY, how="left")
                   .withColumn("missing_value_status", status)
                   .withColumn("missing_kept", F.col("missing_value_status") == "clean")
                   .drop("has_train", "has_test", "any_bad"))


def part_stats(packed: DataFrame) -> DataFrame:
    """Per dataset key and part: rows, vector width range, distinct row indices."""
    width = F.coalesce(F.size("x"), F.lit(0))
    return (packed.groupBy(*KEY, "part")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min(width).alias("min_width"),
                 F.max(width).alias("max_width"),
                 F.count_distinct("row_index").alias("distinct_row_index")))


def packed_scan(datasets: DataFrame, packed: DataFrame) -> DataFrame:
    """For each dataset row and each part: rows, widths and a status of 'empty',
    'ragged', 'repeated_row_index' or 'ok' (first applicable)."""
    stats = part_stats(packed.filter(F.col("part").isin(*PARTS)).select(*KEY, "part", "x", "row_index"))
    per_part = datasets.withColumn("part", F.explode(F.array(*[F.lit(p) for p in PARTS])))
    rows = F.coalesce(F.col("rows"), F.lit(0).cast("bigint"))
    status = (F.when(rows == 0, "empty")
               .when(F.col("min_width") != F.col("max_width"), "ragged")
               .when(F.col("distinct_row_index") < rows, "repeated_row_index")
               .otherwise("ok"))
    return (per_part.join(stats, on=[*KEY, "part"], how="left")
                    .withColumn("rows", rows)
                    .withColumn("min_width", F.col("min_width").cast("int"))
                    .withColumn("max_width", F.col("max_width").cast("int"))
                    .withColumn("status", status))


def split_recombine(packed: DataFrame, ok_keys: DataFrame) -> DataFrame:
    """Put each dataset's train and test rows in one sequence.

    mode 'global_row_index' when row_index is unique across both parts
    (position by row_index), else 'split_concat' (train rows by row_index, then
    test rows).  ``ok_keys`` holds the distinct dataset keys to recombine.
    """
    rows = packed.filter(F.col("part").isin(*PARTS))
    # One row per dataset.  Stored, so that positions don't check the row indices again.
    uniq = materialize(rows.groupBy(*KEY).agg((F.count_distinct("row_index") == F.count(F.lit(1))).alias("_unique"))
                       .join(ok_keys.select(*KEY).distinct(), on=KEY, how="left_semi"), "row-order")
    with_mode = rows.join(uniq, on=KEY, how="inner") \
                    .withColumn("mode", F.when(F.col("_unique"), "global_row_index").otherwise("split_concat"))
    part_rank = F.when(F.col("_unique"), F.lit(0)).otherwise(
        F.when(F.col("part") == "train", F.lit(0)).otherwise(F.lit(1)))
    with_mode = with_mode.withColumn("_part_rank", part_rank)
    # Buckets of (part rank, row_index) keep the per-dataset sort parallel.
    bucket = F.col("_part_rank") * F.lit(1 << 40) + value_bucket(F.col("row_index"), POSITION_BUCKET)
    out = bucketed_positions(with_mode, KEY, [F.col("_part_rank"), F.col("row_index")], bucket)
    return out.drop("_unique", "_part_rank")


def teacher_positions(teacher: DataFrame, available_keys: DataFrame) -> DataFrame:
    """Teacher rows of the given dataset keys, with a 0-based position by
    row_index, then probabilities as text."""
    rows = teacher.join(available_keys.select(*KEY).distinct(), on=KEY, how="left_semi")
    rows = rows.withColumn("_probs_text", F.to_json(F.col("class_probs")))
    out = bucketed_positions(rows, KEY, [F.col("row_index"), F.col("_probs_text")],
                             value_bucket(F.col("row_index"), POSITION_BUCKET))
    return out.drop("_probs_text")


def teacher_validate(teacher: DataFrame, n_classes_by_key: DataFrame, packed: DataFrame) -> DataFrame:
    """Status per teacher row: 'no_record', 'no_packed_row', 'width',
    'non_finite', 'sum' or 'ok' (first that applies).

    ``n_classes_by_key`` has one row per dataset key with a record and its
    ``n_classes`` (possibly null).
    """
    packed_keys = packed.select(*KEY, "row_index").distinct().withColumn("_has_packed", F.lit(True))
    recs = n_classes_by_key.select(*KEY, "n_classes").withColumn("_has_record", F.lit(True))
    probs = F.col("class_probs")
    total = F.aggregate(probs, F.lit(0.0).cast("double"), lambda acc, e: acc + e.cast("double"))
    status = (F.when(F.col("_has_record").isNull(), "no_record")
               .when(F.col("_has_packed").isNull(), "no_packed_row")
               .when(~F.coalesce(F.size(probs) == F.col("n_classes"), F.lit(False)), "width")
               .when(F.exists(probs, bad_element), "non_finite")
               .when(F.abs(total - F.lit(1.0)) > F.lit(1e-4), "sum")
               .otherwise("ok"))
    return (teacher.join(recs, on=KEY, how="left")
                   .join(packed_keys, on=[*KEY, "row_index"], how="left")
                   .withColumn("status", status))


def teacher_scores(teacher: DataFrame, n_classes_by_key: DataFrame, packed: DataFrame) -> DataFrame:
    """Accuracy, expected accuracy and log loss of each dataset's teacher on its test labels.

    A teacher row is scored if it is sound, as :func:`teacher_validate` has it, if its
    ``row_index`` is unique among the dataset's teacher rows and among its test rows,
    and if the label is a place in ``class_probs``.  Without scored rows the scores are null.
    """
    row = [*KEY, "row_index"]
    given = teacher.groupBy(*row).agg(F.count("*").alias("_times"), F.any_value("class_probs").alias("probs"))
    tests = (packed.where("part = 'test'").select(*row, "y").join(teacher.select(*KEY).distinct(), KEY, "left_semi")
             .groupBy(*row).agg(F.count("*").alias("_tests"), F.max("y").alias("y")))
    total = F.aggregate("probs", F.lit(0.0), lambda acc, e: acc + e.cast("double"))
    sound = ((F.size("probs") == F.col("n_classes")) & ~F.exists("probs", bad_element)
             & (F.abs(total - 1) <= 1e-4) & (F.col("_times") == 1) & (F.col("_tests") == 1)
             & (F.col("y") >= 0) & (F.col("y") < F.size("probs")))
    rows = (given.join(tests, row, "left").join(n_classes_by_key.select(*KEY, "n_classes"), KEY, "left")
            .withColumn("_scored", F.coalesce(sound, F.lit(False))))
    best = F.array_max("probs")
    chosen = F.get("probs", F.col("y").cast("int")).cast("double")
    loss = F.when(chosen > 0, -F.log(chosen)).otherwise(F.lit(float("inf")))
    scored = lambda value: F.avg(F.when(F.col("_scored"), value))
    return rows.groupBy(*KEY).agg(
        F.sum("_times").alias("teacher_rows"), F.count_if("_scored").alias("scored"),
        scored((F.array_position("probs", best) == F.col("y") + 1).cast("double")).alias("accuracy"),
        scored(best.cast("double")).alias("expected_accuracy"), scored(loss).alias("log_loss"))


def class_balance(packed: DataFrame) -> DataFrame:
    """Rows per dataset, part and label, with the label's share of the part."""
    counts = packed.groupBy(*KEY, "part", "y").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(*KEY, "part")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def orphans(packed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dataset keys found only in packed rows, or only in the catalog."""
    p = packed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_prows"))
    c = catalog.select(*KEY).distinct().withColumn("_in_catalog", F.lit(True))
    j = p.join(c, on=KEY, how="full_outer")
    return (j.filter(F.col("_prows").isNull() | F.col("_in_catalog").isNull())
             .withColumn("side", F.when(F.col("_in_catalog").isNull(), "packed_only").otherwise("catalog_only"))
             .withColumn("rows", F.coalesce(F.col("_prows"), F.lit(0).cast("bigint")))
             .select(*KEY, "side", "rows"))


def slot_elements(packed: DataFrame) -> DataFrame:
    """One row per vector element: dataset key, slot and value."""
    return (packed.select(*KEY, F.posexplode("x").alias("slot", "e"))
                  .withColumn("_finite", ~bad_element(F.col("e"))))


def feature_stats(packed: DataFrame) -> DataFrame:
    """Per dataset key and slot: finite and bad counts, min, max, mean and
    population standard deviation of the finite elements."""
    el = slot_elements(packed.select(*KEY, "x"))
    fin = F.when(F.col("_finite"), F.col("e"))
    return (el.groupBy(*KEY, "slot")
              .agg(F.count_if(F.col("_finite")).alias("finite"),
                   F.count_if(~F.col("_finite")).alias("bad"),
                   F.min(fin).alias("min"), F.max(fin).alias("max"),
                   F.avg(fin.cast("double")).alias("mean"),
                   F.stddev_pop(fin.cast("double")).alias("stddev"))
              .withColumn("slot", F.col("slot").cast("int")))


def feature_quantiles(packed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median of the finite elements of every slot.

    ``percentile_approx`` keeps mergeable summaries, so the aggregation is
    partial and the rank error is at most count/accuracy.
    """
    el = slot_elements(packed.select(*KEY, "x"))
    fin = F.when(F.col("_finite"), F.col("e"))
    q = F.percentile_approx(fin, [0.25, 0.5, 0.75], accuracy)
    return (el.groupBy(*KEY, "slot").agg(q.alias("_q"))
              .select(*KEY, F.col("slot").cast("int").alias("slot"),
                      F.col("_q")[0].cast("float").alias("q25"),
                      F.col("_q")[1].cast("float").alias("q50"),
                      F.col("_q")[2].cast("float").alias("q75")))
