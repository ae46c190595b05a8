"""Named input tables in a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``.  Readers select the columns an
operator needs so that Parquet column pruning applies from the first scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TASK_LISTING = "task_listing"
TASK_POOL = "task_pool"
RAW_CELLS = "raw_cells"
CATALOG_RECORDS = "catalog_records"
PACKED_ROWS = "packed_rows"
TEACHER_PROBS = "teacher_probs"
BUNDLE_FILES = "bundle_files"
HANDOFF_FILES = "handoff_files"
SOURCE_COLUMNS = "source_columns"
SOURCE_ROWS = "source_rows"

TABLES = (TASK_LISTING, TASK_POOL, RAW_CELLS, CATALOG_RECORDS, PACKED_ROWS,
          TEACHER_PROBS, BUNDLE_FILES, HANDOFF_FILES, SOURCE_COLUMNS, SOURCE_ROWS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a folder."""
    return spark.read.parquet(table_path(folder, name))
