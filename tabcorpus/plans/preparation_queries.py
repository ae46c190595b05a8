"""Preparation queries: raw rows of every dataset to model-ready rows.

``Preparation`` builds the shared plan once per call: cleaning, sampling,
profiling, encoding and packing.  The query functions pick the part they
report.  ``task_type`` selects which declared task kind ``prepare_tasks``
returns; the steps before it handle both kinds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..operators import preparation as P
from ..operators.ranking import bucketed_positions, value_bucket
from ..operators.selection import DEFAULTS, Thresholds
from ..session import materialize, scratch_folder, writer_tasks
from ..sources.tables import RAW_CELLS, TASK_LISTING, read_table


class Preparation:
    """The preparation plan of one folder, built lazily."""

    def __init__(self, raw: DataFrame, listing: DataFrame, new_instances: int = 200, seed: int = 0):
        self.raw = raw
        self.listing = listing
        self.new_instances = new_instances
        self.seed = seed
        self._prepared: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, folder: str, **kw) -> "Preparation":
        return cls(read_table(spark, folder, RAW_CELLS), read_table(spark, folder, TASK_LISTING), **kw)

    @cached_property
    def cleaned(self) -> DataFrame:
        # Not stored: a copy would be as large as the raw table.
        return P.clean(self.raw)

    @cached_property
    def ok(self) -> DataFrame:
        return self.cleaned.filter(F.col("status") == "ok")

    @cached_property
    def sample(self) -> DataFrame:
        typed = P.with_types(self.ok, self.listing.select("tid", "task_id", "task_type"))
        # Bounded by new_instances rows per task; every later step reads it.
        return materialize(P.subsample(typed, self.new_instances, self.seed), "sample")

    @cached_property
    def profile(self) -> DataFrame:
        return P.column_profile(self.sample)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return P.vocabulary(self.sample, self.profile)

    @cached_property
    def targets(self) -> DataFrame:
        return P.target_codes(self.sample)

    @cached_property
    def features(self) -> DataFrame:
        return P.pack_features(self.sample, self.profile, self.vocabulary)

    def prepared(self, task_type: str | None = "classification") -> DataFrame:
        """Model-ready rows (task_id, task, row_index, x, y double) of tasks whose
        target encoded cleanly, of the requested kind (None for both)."""
        key = task_type or "both"
        if key not in self._prepared:
            self._prepared[key] = materialize(self._prepare(task_type), "prepared")
        return self._prepared[key]

    def _prepare(self, task_type: str | None) -> DataFrame:
        t = self.targets.filter(F.col("status") == "ok")
        if task_type is not None:
            t = t.filter(F.col("task") == task_type)
        y = F.coalesce(F.col("y").cast("double"), F.col("y_value"))
        return (t.select("task_id", "task", "row_index", y.alias("y"))
                 .join(self.features, ["task_id", "row_index"], "inner"))

    def errors(self, task_type: str = "classification") -> DataFrame:
        """Tasks with raw rows that yield no prepared rows of the requested
        kind, with the reason: wrong_type, no_clean_rows, infeasible_sample or
        target_not_numeric."""
        tasks = self.raw.select("task_id").distinct()
        typed = P.with_types(tasks, self.listing.select("tid", "task_id", "task_type"))
        has_ok = self.ok.select("task_id").distinct().withColumn("_ok", F.lit(True))
        sampled = self.sample.select("task_id").distinct().withColumn("_s", F.lit(True))
        bad_target = (self.targets.filter(F.col("status") != "ok").select("task_id").distinct()
                      .withColumn("_bt", F.lit(True)))
        j = typed.join(has_ok, "task_id", "left").join(sampled, "task_id", "left").join(bad_target, "task_id", "left")
        reason = (F.when(F.col("task") != task_type, "wrong_type")
                   .when(F.col("_ok").isNull(), "no_clean_rows")
                   .when(F.col("_s").isNull(), "infeasible_sample")
                   .when(F.col("_bt").isNotNull(), "target_not_numeric"))
        return j.select("task_id", "task", reason.alias("error")).filter(F.col("error").isNotNull())

    def qualities(self) -> DataFrame:
        return P.qualities(self.ok)

    def summary(self, task_type: str | None = "classification") -> DataFrame:
        prepared = self.prepared(task_type)
        return (prepared.groupBy("task_id", "task")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.max(F.size("x")).cast("int").alias("n_features"),
                     F.count_distinct("y").alias("_ny"))
                .withColumn("n_classes", F.when(F.col("task") == "classification", F.col("_ny")))
                .drop("_ny"))

    def validate(self, task_type: str = "classification", t: Thresholds = DEFAULTS) -> DataFrame:
        """Per task with raw rows: passed and the first failed rule."""
        tasks = self.raw.select("task_id").distinct()
        q = self.qualities().select("task_id", F.col("n_features").alias("q_features"), "missing_pct",
                                    F.col("n_classes").alias("q_classes"), "minority_pct")
        s = self.summary(task_type).select("task_id", "n_rows", F.col("n_classes").alias("s_classes"))
        j = tasks.join(s, "task_id", "left").join(q, "task_id", "left")
        code = P.failed_rule(task_type, t, F.lit(self.new_instances))
        return j.select("task_id", code.isNull().alias("passed"), code.alias("reason_code"))

    def holdout(self, task_type: str | None = "classification", test_size: float = 0.20,
                seed: int = 0) -> DataFrame:
        return P.holdout(self.prepared(task_type), test_size, seed)


class SizedPreparation(Preparation):
    """Preparation of tasks in several sample sizes at once.

    ``wanted`` lists ``task_id`` and ``new_instances``.  Each distinct pair is a variant, and
    ``variants`` gives its number.  Samples and all that follows from them have that number
    as their ``task_id``; qualities, which don't depend on the sample, have the real one.
    """

    def __init__(self, raw: DataFrame, listing: DataFrame, wanted: DataFrame, seed: int = 0):
        super().__init__(raw.join(wanted.select("task_id"), "task_id", "left_semi"), listing, seed=seed)
        pairs = wanted.select("task_id", "new_instances").distinct().withColumn("_all", F.lit(0))
        self.variants = materialize(bucketed_positions(
            pairs, ["_all"], ["task_id", "new_instances"], value_bucket(F.col("task_id")), "variant").drop("_all"), "variants")

    @cached_property
    def sample(self) -> DataFrame:
        typed = P.with_types(self.ok, self.listing.select("tid", "task_id", "task_type")).join(self.variants, "task_id")
        each = typed.withColumnsRenamed({"task_id": "source_task", "variant": "task_id"})
        return materialize(P.subsample(each, "new_instances", self.seed, drawn_by="source_task"), "sample")

    def holdout(self, task_type: str | None = None, test_size: float = 0.20, seed: int = 0) -> DataFrame:
        real = self.variants.select(F.col("variant").alias("task_id"), F.col("task_id").alias("source_task"))
        return P.holdout(self.prepared(task_type).join(real, "task_id"), test_size, seed, drawn_by="source_task")


def raw_row_clean(spark: SparkSession, folder: str, quarantine_out: str | None = None) -> DataFrame:
    """Every distinct raw row with its status: ok, ragged or no_target.

    The quarantined rows (every column, with n_cells, width and status) are
    written to a side table at ``quarantine_out``, by default a new folder
    under the checkpoint folder, so they can be inspected or repaired.
    """
    cleaned = P.clean(read_table(spark, folder, RAW_CELLS))
    out = quarantine_out or scratch_folder(spark, "raw-quarantine")
    cleaned.filter(F.col("status") != "ok").write.mode("errorifexists").parquet(out)
    return cleaned.select("task_id", "row_key", "n_cells", "width", "status")


def dataset_qualities(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw dataset: rows, predictors, classes, missing rows and minority size."""
    return Preparation.of(spark, folder).qualities().select(
        "task_id", "n_instances", "n_features", "n_missing_rows", "missing_pct", "n_classes",
        "minority_class_size", "minority_pct")


def exact_subsample(spark: SparkSession, folder: str, new_instances: int = 200, seed: int = 0) -> DataFrame:
    """Exactly new_instances sampled rows per dataset."""
    prep = Preparation.of(spark, folder, new_instances=new_instances, seed=seed)
    return prep.sample.select("task_id", "row_index", "row_key", "target")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Kind, distinct count and packed slot of every sampled column."""
    return Preparation.of(spark, folder).profile.select("task_id", "position", "kind", "n_distinct", "slot")


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of every categorical sampled column."""
    return Preparation.of(spark, folder).vocabulary.select("task_id", "position", "value", "code")


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded target of every sampled row."""
    return Preparation.of(spark, folder).targets.select("task_id", "row_index", "y", "y_value", "status")


def feature_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Float32 feature vector of every sampled row."""
    return Preparation.of(spark, folder).features.select("task_id", "row_index", "x")


PREPARED_SCHEMA = "row_index bigint, task string, x array<float>, y double, task_id bigint"


def prepare_tasks(spark: SparkSession, folder: str, task_type: str = "classification",
                  new_instances: int = 200, out: str | None = None) -> DataFrame:
    """Model-ready rows of every dataset of the requested kind.

    Writes three tables under ``out`` (by default a new folder under the
    checkpoint folder): ``quarantine``, the raw rows left out with their
    status; ``errors``, the tasks that yield no rows and why (wrong type,
    no clean rows, infeasible sample, non-numeric target); and ``rows``, the
    prepared rows partitioned by task.  A task holds at most new_instances
    prepared rows, so each task's folder is written by one task.  Returns the
    rows as read back.
    """
    out = (out or scratch_folder(spark, "prepare")).rstrip("/")
    prep = Preparation.of(spark, folder, new_instances=new_instances)
    prep.cleaned.filter(F.col("status") != "ok").write.mode("errorifexists").parquet(f"{out}/quarantine")
    prep.errors(task_type).write.mode("errorifexists").parquet(f"{out}/errors")
    (prep.prepared(task_type).select("task_id", "task", "row_index", "x", "y")
         .repartition(writer_tasks(spark), "task_id").sortWithinPartitions("task_id", "row_index")
         .write.mode("errorifexists").partitionBy("task_id").parquet(f"{out}/rows"))
    back = spark.read.schema(PREPARED_SCHEMA).parquet(f"{out}/rows")
    return back.select("task_id", "row_index", "x", "y")


def task_summary(spark: SparkSession, folder: str, task_type: str = "classification") -> DataFrame:
    """Rows, kept features and observed classes per prepared dataset."""
    return Preparation.of(spark, folder).summary(task_type).select(
        "task_id", "task", "n_rows", "n_features", "n_classes")


def prepared_validate(spark: SparkSession, folder: str, task_type: str = "classification") -> DataFrame:
    """Threshold re-check of every prepared dataset."""
    return Preparation.of(spark, folder).validate(task_type)


def holdout_split(spark: SparkSession, folder: str, test_size: float = 0.20, seed: int = 0) -> DataFrame:
    """Seeded train/test holdout of every prepared dataset."""
    return Preparation.of(spark, folder).holdout("classification", test_size, seed).select(
        "task_id", "row_index", "part", "mode")


def approx_column_cardinality(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct values and exact missing cells of every raw column.

    A mergeable HLL sketch per column (about 0.8% standard error at
    lg_config_k=14); the sketch counts small cardinalities exactly in its list
    mode.  Sketches skip empty text, so each value gets a first character.  They merge map-side, so hot datasets stay cheap.
    """
    ok = P.clean_ok(read_table(spark, folder, RAW_CELLS))
    cells = ok.select("task_id", F.posexplode("cells").alias("position", "cell"))
    return (cells.groupBy("task_id", F.col("position").cast("int").alias("position"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "cell"), lg_config_k)).alias("approx_distinct"),
                 F.count_if(F.col("cell").isNull()).alias("missing")))


def raw_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and blank cells per raw column over all clean rows."""
    ok = P.clean_ok(read_table(spark, folder, RAW_CELLS))
    cells = ok.select("task_id", F.posexplode("cells").alias("position", "cell"))
    prof = (cells.groupBy("task_id", F.col("position").cast("int").alias("position"))
            .agg(F.count_if(F.col("cell").isNull()).alias("missing"),
                 F.count_if(F.col("cell").isNotNull() & is_blank("cell")).alias("blank")))
    rows = ok.groupBy("task_id").agg(F.count(F.lit(1)).alias("rows"))
    return (prof.join(rows, "task_id", "inner")
                .withColumn("missing_share", F.col("missing") / F.col("rows"))
                .select("task_id", "position", "rows", "missing", "blank", "missing_share"))


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw dataset: repeated rows and row keys reused by different content."""
    raw = read_table(spark, folder, RAW_CELLS).select(*P.RAW_COLUMNS)
    per_row = raw.groupBy(*P.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (per_row.groupBy("task_id", "row_key")
               .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")))
    return (per_key.groupBy("task_id")
            .agg(F.sum("_rows").cast("bigint").alias("rows"),
                 F.sum("_distinct").cast("bigint").alias("distinct_rows"),
                 F.count_if(F.col("_distinct") >= 2).alias("reused_keys"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
            .select("task_id", "rows", "distinct_rows", "repeated_rows", "reused_keys"))
