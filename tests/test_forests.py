"""Pruned, grouped and tuned forests against trees worked out by hand and separate fits."""

from itertools import count
from threading import Barrier

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forests
from ledgerlens.operators import modeling as M
from ledgerlens.sources.model_store import load_model, save_model


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(4)
    x = random.integers(0, 30, (400, 2))
    # Whole numbers, so that sums do not depend on their order.
    frame = pd.DataFrame({"customer_id": range(400), "a": x[:, 0], "b": x[:, 1], "y": x[:, 0] * 10 + (x[:, 1] > 12) * 77 + random.integers(0, 40, 400)})
    return spark.createDataFrame(frame).cache()


def predictions(forest, rows):
    return {row.customer_id: row.prediction for row in M.predict(forest, rows).select("customer_id", "prediction").collect()}


def test_pruning_matches_a_tree_by_hand():
    # Rows 10 = 6 + 4, 6 = 3 + 3, 4 = 3 + 1, 3 = 2 + 1; nodes in preorder.
    nodes = pd.DataFrame(
        [(0, 1, 6, 10, 1.0), (1, 2, 3, 6, 2.0), (2, -1, -1, 3, 3.0), (3, 4, 5, 3, 4.0), (4, -1, -1, 2, 5.0), (5, -1, -1, 1, 6.0), (6, 7, 8, 4, 7.0), (7, -1, -1, 3, 8.0), (8, -1, -1, 1, 9.0)],
        columns=["id", "left", "right", "rows", "value"],
    )
    tree = forests._Tree(nodes)
    leaves = [2, 4, 5, 7, 8]
    assert tree.ends(30, 2)[leaves].tolist() == leaves
    assert tree.ends(30, 4)[leaves].tolist() == [2, 3, 3, 7, 8]
    assert tree.ends(30, 5)[leaves].tolist() == [2, 3, 3, 6, 6]
    assert tree.ends(1, 2)[leaves].tolist() == [1, 1, 1, 6, 6]
    assert tree.ends(30, 11)[leaves].tolist() == [0] * 5


def test_pruned_trees_equal_shallower_fits(spark, rows, scratch):
    deep = forests.fit_forest(rows, ["a", "b"], "y", trees=3, path=f"{scratch}/deep")
    shallow = forests.fit_forest(rows, ["a", "b"], "y", trees=3, max_depth=4)
    forests.prune_trees(f"{scratch}/deep/group-0", f"{scratch}/pruned/group-0", max_depth=4)
    pruned = deep._replace(path=f"{scratch}/pruned")
    assert predictions(pruned, rows) == pytest.approx(predictions(shallow, rows))
    assert pruned.importances() == pytest.approx(shallow.importances())
    assert predictions(pruned, rows) != pytest.approx(predictions(deep, rows))


def test_small_nodes_are_not_split(spark, rows):
    forest = forests.fit_forest(rows, ["a", "b"], "y", trees=4, min_split=20)
    nodes = spark.read.parquet(f"{forest.path}/group-0/data").select("treeID", "nodeData.*")
    assert nodes.where("leftChild >= 0 and rawCount < 20").isEmpty()
    assert not nodes.where("leftChild < 0 and rawCount between 2 and 19").isEmpty()


def test_groups_of_trees_average_to_one_forest(spark, rows, scratch, monkeypatch):
    monkeypatch.setattr(forests, "GROUP_NODES", 2000)
    forest = forests.fit_forest(rows, ["a", "b"], "y", trees=5)
    assert forest.groups == (2, 2, 1)
    singles = [predictions(forests.Forest(forest.path, forest.inputs, forest.groups[:1]), rows)]
    found = predictions(forest, rows)
    assert len(found) == 400 and found != pytest.approx(singles[0])
    save_model(forest, f"{scratch}/saved")
    saved, inputs = load_model(f"{scratch}/saved")
    assert inputs == ["a", "b"] and saved.groups == (2, 2, 1) and predictions(saved, rows) == pytest.approx(found)
    assert sum(saved.importances()) == pytest.approx(1)
    assert M.regression_metrics(M.predict(saved, rows), "y").first().r2 > 0.9
    gap = rows.limit(1).withColumn("a", F.lit(None).cast("double"))
    assert M.predict(saved, gap).first().prediction is None


def test_scores_do_not_depend_on_partitions_and_equal_separate_fits(spark, rows):
    grid = {"folds": 2, "trees": (2, 4), "depths": (3, None), "min_leaves": (1,), "min_splits": (2, 9)}
    found = []
    for layout in (rows.repartition(7, "b"), rows.orderBy(F.desc("customer_id")).coalesce(1)):
        best, results = forests.tune_forest(layout, ["a", "b"], "y", **grid)
        found.append({tuple(row)[:4]: row.mean_cv_r2 for row in results.collect()})
        assert results.where("best").count() == 1
    assert len(found[0]) == 8 and found[0] == pytest.approx(found[1])

    fold, scores = F.pmod(F.xxhash64(F.lit(42), "customer_id"), F.lit(2)), []
    for number in range(2):
        forest = forests.fit_forest(rows.where(fold != number), ["a", "b"], "y", trees=4, max_depth=3, min_split=9)
        scores.append(M.regression_metrics(M.predict(forest, rows.where(fold == number)), "y").first().r2)
    assert found[0][4, 3, 1, 9] == pytest.approx(sum(scores) / 2)


def test_forests_of_a_grid_search_are_fitted_at_a_time(spark, rows, monkeypatch):
    """The first two fits wait for each other, so neither ends if they come one by one."""
    grid = {"folds": 2, "trees": (2,), "depths": (4,), "min_leaves": (1, 2), "min_splits": (2,)}
    _, alone = forests.tune_forest(rows, ["a", "b"], "y", parallelism=1, **grid)
    both, calls, fit = Barrier(2, timeout=60), count(), forests.fit_forest
    monkeypatch.setattr(forests, "fit_forest", lambda *args, **settings: (next(calls) < 2 and both.wait(), fit(*args, **settings))[1])
    _, found = forests.tune_forest(rows, ["a", "b"], "y", **grid)
    assert found.count() == 2 and sorted(found.collect()) == sorted(alone.collect())


def test_large_nodes_are_split_over_all_blocks(spark, rows, scratch, monkeypatch):
    """Trees are the same whether one task grows them whole or only what lies below their large nodes."""
    whole = forests.fit_forest(rows, ["a", "b"], "y", trees=3)
    monkeypatch.setattr(forests, "TASK_ROWS", 60)
    monkeypatch.setattr(forests, "SCORED_ROWS", 150)
    parted = forests.fit_forest(rows, ["a", "b"], "y", trees=3)
    assert not parted.nodes().where("left < 0 and id >= 1L << 32").isEmpty()
    assert parted.nodes().count() == whole.nodes().count()
    assert predictions(parted, rows) == pytest.approx(predictions(whole, rows))
    assert parted.importances() == pytest.approx(whole.importances())


def test_no_machine_holds_a_forest(spark, rows, monkeypatch):
    """Trees are grown and applied in tasks; a fit brings nothing but a bounded sample to the driver."""
    brought = []
    to_pandas = type(rows).toPandas
    monkeypatch.setattr(type(rows), "toPandas", lambda frame: brought.append(len(found := to_pandas(frame))) or found)
    forest = forests.fit_forest(rows, ["a", "b"], "y", trees=20)
    assert forest.nodes().count() > 4000 and max(brought) <= 400
