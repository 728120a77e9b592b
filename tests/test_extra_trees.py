import numpy as np
import pytest

from arenalytics.operators.extra_trees import ExtraTreesModel, fit_extra_trees
from arenalytics.operators.models import fit_regressor


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    points = np.round(rng.normal(size=(800, 3)), 1)
    return points, np.where(points[:, 0] > 0, 10.0, 0.0) + points[:, 1] + rng.normal(0, 0.1, 800)


def table(spark, points, target):
    return spark.createDataFrame([(n, *map(float, p), float(y)) for n, (p, y) in enumerate(zip(points, target))],
                                 "id long, a double, b double, c double, y double")


def test_every_node_splits_the_rows_that_reach_it(spark, rows):
    points, target = rows
    model = fit_extra_trees(table(spark, points, target), ["a", "b", "c"], "y", trees=6, depth=4)
    for tree in range(6):
        reach = {0: np.arange(800)}
        for node in range(31):
            own = reach.get(node)
            if own is None:
                assert model.feature[tree, node] == -1
                continue
            assert model.value[tree, node] == pytest.approx(target[own].mean())
            split = model.feature[tree, node]
            if split >= 0:
                values, threshold = points[own, split], model.threshold[tree, node]
                assert values.min() <= threshold < values.max()
                reach[2 * node + 1], reach[2 * node + 2] = own[values <= threshold], own[values > threshold]
    assert len({t for t, f in zip(model.threshold[:, 0], model.feature[:, 0]) if f == 0}) > 1  # drawn anew in each tree


def test_predictions_survive_the_store_and_fit_unseen_rows(spark, rows, tmp_path):
    points, target = rows
    model = fit_regressor("extra_trees", table(spark, points[:600], target[:600]), ["a", "b", "c"], "y", trees=50)
    unseen = table(spark, points[600:], target[600:])
    found = [r.prediction for r in model.transform(unseen).orderBy("id").collect()]
    assert 1 - np.mean((found - target[600:]) ** 2) / target[600:].var() > 0.9
    assert target[:600].min() <= min(found) and max(found) <= target[:600].max()
    model.write().save(f"{tmp_path}/model")
    again = ExtraTreesModel.load(f"{tmp_path}/model")
    assert [r.prediction for r in again.transform(unseen).orderBy("id").collect()] == found
    assert again.splits(spark).count() == (model.feature >= 0).sum()


def test_constant_target_and_single_row_give_leaves(spark):
    rows = table(spark, np.zeros((1, 3)), [4.0])
    assert fit_extra_trees(rows, ["a"], "y", trees=2).transform(rows).first().prediction == 4.0
    rows = table(spark, np.arange(60).reshape(20, 3), [7.0] * 20)
    assert fit_extra_trees(rows, ["a", "b"], "y", trees=2).splits(spark).count() == 0
    with pytest.raises(ValueError):
        fit_extra_trees(rows.limit(0), ["a"], "y")
