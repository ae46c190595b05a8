"""Encoding of whole datasets by a schema table.

Each column is read as its schema declares it: booleans, dates and numbers become
numbers, and a cell that doesn't fit is missing.  Columns without a usable declaration
are judged by their cells.  No rows are sampled, so a column's categories can be as many
as its rows: codes are ranked in buckets and joined to the cells, never held in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_number_text, parse_number, ustrip
from .ranking import bucketed_positions

#: Declared types that are read as numbers.
TYPED = ("boolean", "integer", "real", "date")
#: Position under which a task's class labels are coded.
TARGET = -1
DAY_NANOSECONDS = 86_400e9


def declared_columns(schema: DataFrame) -> DataFrame:
    """``task_id``, ``position``, ``name`` and ``declared_type`` without its case and outer white space."""
    return schema.select("task_id", F.col("position").cast("int").alias("position"), "name",
                         F.lower(ustrip("declared_type")).alias("declared_type"))


def read_as(cell: Column, declared_type: Column) -> Column:
    """A cell as a number by its declared type; null if it doesn't fit or the type has no numbers."""
    text = ustrip(cell)
    flag = F.when(F.lower(text) == "true", 1.0).when(F.lower(text) == "false", 0.0)
    day = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.unix_date(text.try_cast("date")) * F.lit(DAY_NANOSECONDS))
    return (F.when(declared_type == "boolean", flag).when(declared_type == "date", day)
             .when(declared_type.isin("integer", "real"), parse_number(cell)))


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add ``row_id``, which tells a task's distinct rows apart."""
    return rows.withColumn("row_id", F.md5(F.to_json(F.struct("row_key", "cells", "target"))))


def typed_cells(rows: DataFrame, declared: DataFrame) -> DataFrame:
    """One row per cell: its column's name and declared type, its text, and its ``number`` if the type has one."""
    cells = rows.select("task_id", "row_key", F.posexplode("cells").alias("position", "cell"))
    return (cells.join(declared, ["task_id", "position"], "left")
                 .withColumn("number", read_as(F.col("cell"), F.col("declared_type"))))


def features(cells: DataFrame) -> DataFrame:
    """``kind`` and ``slot`` of every column, from all its cells.

    A column with at most one distinct value is dropped.  Two distinct values show in the
    smallest and the largest, so nothing is counted.
    """
    typed = F.coalesce(F.col("declared_type").isin(*TYPED), F.lit(False))
    found = (cells.groupBy("task_id", "position", "name", "declared_type")
             .agg(F.coalesce(F.min("number") < F.max("number"), F.lit(False)).alias("_numbers"),
                  F.coalesce(F.min("cell") < F.max("cell"), F.lit(False)).alias("_texts"),
                  F.bool_and(F.col("cell").isNull() | is_number_text("cell")).alias("_plain")))
    kind = (F.when(~F.when(typed, F.col("_numbers")).otherwise(F.col("_texts")), "dropped")
             .when(typed | F.col("_plain"), "numeric").otherwise("categorical"))
    rank = F.when(F.col("kind") == "numeric", 0).when(F.col("kind") == "categorical", 1).otherwise(2)
    # Bounded by the number of columns of a task.
    place = F.row_number().over(Window.partitionBy("task_id").orderBy(rank, "position")) - 1
    return (found.withColumn("kind", kind).withColumn("slot", F.when(F.col("kind") != "dropped", place).cast("int"))
                 .select("task_id", "position", "slot", "name", "declared_type", "kind"))


def categories(values: DataFrame) -> DataFrame:
    """Distinct ``value`` of each ``task_id`` and ``position`` with its ``code``, 0 up in code-point order."""
    start = F.conv(F.rpad(F.substring(F.hex(F.left("value", F.lit(3))), 1, 6), 6, "0"), 16, 10).cast("int")
    return bucketed_positions(values.distinct(), ["task_id", "position"], ["value"], start, "code")


def encode(rows: DataFrame, cells: DataFrame, columns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(encoded, codes): each row's ``x`` and ``y``, and the categories with their codes.

    ``rows`` has ``task``, the declared kind of its task, and ``row_id``.  A regression task
    with a target that is no number yields no rows.
    """
    categorical = columns.where("kind = 'categorical'").select("task_id", "position")
    labels = rows.where("task = 'classification'").select("task_id", F.lit(TARGET).alias("position"), F.col("target").alias("value"))
    known = cells.where("cell is not null").join(categorical, ["task_id", "position"], "left_semi")
    codes = categories(known.select("task_id", "position", F.col("cell").alias("value")).unionByName(labels))

    # A plan row holds a task's columns, a row of codes one dataset row's cells.
    plan = columns.where("slot is not null").groupBy("task_id").agg(F.array_sort(F.collect_list(
        F.struct("slot", "position", "kind", "declared_type"))).alias("_columns"))
    planned = rows.join(plan, "task_id", "left")
    wanted = F.filter("_columns", lambda c: c.kind == "categorical")
    coded = (planned.select("task_id", "row_id", F.explode(F.transform(wanted, lambda c: F.struct(
                 c.slot.alias("slot"), c.position.alias("position"), F.get("cells", c.position).alias("value")))).alias("c"))
             .select("task_id", "row_id", "c.*").where("value is not null").join(codes, ["task_id", "position", "value"])
             .groupBy("task_id", "row_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "code"))).alias("_codes")))

    def element(c: Column) -> Column:
        cell = F.get("cells", c.position)
        number = F.when(c.kind == "categorical", F.try_element_at("_codes", c.slot).cast("double")).otherwise(
            F.when(F.coalesce(c.declared_type.isin(*TYPED), F.lit(False)), read_as(cell, c.declared_type))
             .otherwise(parse_number(cell)))
        return F.coalesce(number, F.lit(float("nan"))).cast("float")

    targets = codes.where(F.col("position") == TARGET).select("task_id", F.col("value").alias("target"), "code")
    unfit = rows.where((F.col("task") == "regression") & parse_number("target").isNull()).select("task_id").distinct()
    y = F.when(F.col("task") == "regression", parse_number("target")).otherwise(F.col("code").cast("double"))
    encoded = (planned.join(unfit, "task_id", "left_anti").join(coded, ["task_id", "row_id"], "left")
               .join(targets, ["task_id", "target"], "left")
               .select("task_id", "row_key", F.coalesce(F.transform("_columns", element), F.array().cast("array<float>"))
                       .alias("x"), y.alias("y")))
    return encoded, codes
