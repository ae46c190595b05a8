"""Preparation of datasets that come with a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import preparation as P
from ..operators import typed as T
from ..session import materialize, scratch_folder
from ..sources.tables import SOURCE_COLUMNS, SOURCE_ROWS, TASK_LISTING, read_table


def prepare_typed_tasks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Model-ready rows of every dataset with a schema: all clean rows, read as declared.

    Under ``out`` (by default a new folder under the checkpoint folder) it writes

    - ``quarantine``: rows left out, with their status;
    - ``misfits``: cells that don't fit their declared type, which count as missing;
    - ``features``: the name, declared type, kind and slot of every column;
    - ``categories``: the values of each coded column and of the class labels
      (position -1), with their codes;
    - ``rows``: the prepared rows, which are returned as read back.
    """
    out = (out or scratch_folder(spark, "prepare-typed")).rstrip("/")
    cleaned = materialize(P.clean(read_table(spark, folder, SOURCE_ROWS)), "clean-source-rows")
    cleaned.where("status <> 'ok'").write.mode("errorifexists").parquet(f"{out}/quarantine")
    ok = T.with_row_id(P.with_types(cleaned.where("status = 'ok'"), read_table(spark, folder, TASK_LISTING)))
    cells = T.typed_cells(ok, T.declared_columns(read_table(spark, folder, SOURCE_COLUMNS)))
    (cells.where(F.col("declared_type").isin(*T.TYPED) & F.col("number").isNull() & F.col("cell").isNotNull())
          .drop("number").write.mode("errorifexists").parquet(f"{out}/misfits"))
    T.features(cells).write.mode("errorifexists").parquet(f"{out}/features")
    encoded, codes = T.encode(ok, cells, spark.read.parquet(f"{out}/features"))
    codes.write.mode("errorifexists").parquet(f"{out}/categories")
    encoded.write.mode("errorifexists").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")
