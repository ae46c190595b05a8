"""Edge cases of validation: trailing text, paths with a scheme, text ids, and empty values."""

import json

import pytest
from pyspark.sql import functions as F

from tabcorpus.functions import jsonpath, paths
from tabcorpus.plans import preparation_queries


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' [1, 2] ', True), ("null", True), ('{"a":1}}', False), ('{"a":1} {"b":2}', False),
    ("[1] x", False), ('{"a":1}]', False), ("1, 2", False), ("1], [2", False), ('1}, {"b":2', False), ("", False),
    ('{"a":1,"a":2}', True), ('1, "value": 2', False), ('{"a":NaN}', False)])
def test_json_ends_with_its_value(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(jsonpath.parse(F.col("t")).isNotNull()).first()
    assert row[0] is valid


@pytest.mark.parametrize("base, path", [
    ("/data/out", "/data/corpora/a/train.parquet"), ("file:/data/out", "file:/data/x/../y"),
    ("s3a://bucket/m", "s3a://bucket/packed/a"), ("s3a://bucket/m", "hdfs://name:8020/packed/a"),
    ("file:/data/out", "/data/a")])
def test_relative_locators_lead_back(spark, base, path):
    row = spark.createDataFrame([(path,)], "p string").select(
        paths.resolve(base, paths.relative_to(F.col("p"), base)), paths.normalize(F.col("p"))).first()
    assert row[0] == row[1]


def test_empty_text_is_a_distinct_value(spark, tmp_path):
    rows = [(1, k, [v], "t") for k, v in enumerate(["", "a", "b", "a", None])]
    spark.createDataFrame(rows, "task_id bigint, row_key bigint, cells array<string>, target string").write.parquet(
        str(tmp_path / "raw_cells.parquet"))
    row, = preparation_queries.approx_column_cardinality(spark, str(tmp_path)).collect()
    assert (row.approx_distinct, row.missing) == (3, 1)
