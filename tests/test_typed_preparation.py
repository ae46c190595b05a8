"""Datasets with a schema: cells that don't fit, the feature dictionary, and rows left out; all made up."""

import math

import pytest

from tabcorpus.plans.typed_queries import prepare_typed_tasks


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("typed"))
    cells = [["true", "2020-01-01", "1.0", "b", "7", "x"], [" FALSE", "2020-02-30", "1", "a", "8", "x"],
             ["maybe", "1970-01-02 ", None, "é", "?", None], ["True", None, "1e0", "b", "7", "x"]]
    rows = [(1, k, c, t) for k, (c, t) in enumerate(zip(cells, ["no", "yes", "no", "no"], strict=True))]
    rows += [rows[0], (1, 9, ["true"], "no"), (1, 10, cells[0], " "), (1, 0, cells[0], "yes")]
    rows += [(2, k, [str(k)], t) for k, t in enumerate(["1.5", " 2 ", "3"])] + [(3, 0, ["4"], "1"), (3, 1, ["5"], "one")]
    spark.createDataFrame(rows, "task_id bigint, row_key bigint, cells array<string>, target string").write.parquet(
        f"{folder}/source_rows.parquet")
    types = ["Boolean ", "DATE", "real", "nominal", "integer"]
    spark.createDataFrame([(1, i, f"column {i}", t) for i, t in enumerate(types)],
                          "task_id bigint, position bigint, name string, declared_type string").write.parquet(
        f"{folder}/source_columns.parquet")
    spark.createDataFrame([(t, None, "Supervised Regression") for t in (2, 3)],
                          "tid bigint, task_id bigint, task_type string").write.parquet(f"{folder}/task_listing.parquet")
    prepare_typed_tasks(spark, folder, f"{folder}/out")
    return lambda name: spark.read.parquet(f"{folder}/out/{name}").collect()


def test_cells_are_read_as_declared(written):
    show = lambda x: tuple(None if math.isnan(v) else v for v in x)
    got = sorted((r.task_id, r.row_key, r.y, str(show(r.x))) for r in written("rows"))
    day = 86_400e9
    first = (1.0, pytest.approx(18262 * day), 7.0, 1.0)
    rows = {(r.task_id, r.row_key, r.y): show(r.x) for r in written("rows")}
    assert rows[1, 0, 0.0] == first and rows[1, 0, 1.0] == first
    assert rows[1, 1, 1.0] == (0.0, None, 8.0, 0.0)
    assert rows[1, 2, 0.0] == (None, pytest.approx(day), None, 2.0)
    assert rows[1, 3, 0.0] == (1.0, None, 7.0, 1.0)
    assert [r[:3] for r in got if r[0] != 1] == [(2, 0, 1.5), (2, 1, 2.0), (2, 2, 3.0)]
    assert len(got) == 8


def test_what_does_not_fit_is_reported(written):
    assert {(r.row_key, r.position, r.cell) for r in written("misfits")} == {
        (1, 1, "2020-02-30"), (2, 0, "maybe"), (2, 4, "?")}
    assert {(r.row_key, r.status) for r in written("quarantine")} == {(9, "ragged"), (10, "no_target")}


def test_features_and_categories_are_written(written):
    features = {r.position: (r.slot, r.name, r.declared_type, r.kind) for r in written("features") if r.task_id == 1}
    assert features == {
        0: (0, "column 0", "boolean", "numeric"), 1: (1, "column 1", "date", "numeric"),
        2: (None, "column 2", "real", "dropped"), 3: (3, "column 3", "nominal", "categorical"),
        4: (2, "column 4", "integer", "numeric"), 5: (None, None, None, "dropped")}
    codes = {(r.position, r.value): r.code for r in written("categories") if r.task_id == 1}
    assert codes == {(-1, "no"): 0, (-1, "yes"): 1, (3, "a"): 0, (3, "b"): 1, (3, "é"): 2}
