import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import ridge
from quarry.plans import plant
from quarry.session import scratch_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_summaries_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    assert_same(plant.plant_describe_job(spark, folder), con, plant.PLANT_DESCRIBE_SQL)
    assert_same(plant.plant_feature_correlation_job(spark, folder), con, plant.PLANT_FEATURE_CORRELATION_SQL)


def _ridge(rows, penalty):
    """Closed form of the standardised ridge objective (population deviations)."""
    x = np.array([[r[c] for c in plant.FEATURES] for r in rows])
    y = np.array([r[plant.LABEL] for r in rows])
    n = len(y)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = (x - mu) / sd
    sy = y.std()
    beta_z = np.linalg.solve(z.T @ z / n + (penalty / sy) * np.eye(len(plant.FEATURES)), z.T @ (y - y.mean()) / n)
    beta = beta_z / sd
    return y.mean() - mu @ beta, beta


def test_linear_model_matches_closed_form(spark, sf001):
    rows = plant.usable(plant.readings(spark, sf001)).collect()
    intercept, beta = _ridge(rows, 0.15)
    terms = {r.term: r for r in plant.plant_linear_model_job(spark, sf001).collect()}
    assert terms["intercept"].rank == 0
    assert abs(terms["intercept"].weight - intercept) < 1e-6 * abs(intercept)
    for f, b in zip(plant.FEATURES, beta):
        assert abs(terms[f].weight - b) < 1e-6 * max(1.0, abs(b))
    ranks = sorted((terms[f].rank, abs(terms[f].weight)) for f in plant.FEATURES)
    assert [r for r, _ in ranks] == [1, 2, 3, 4]
    assert all(ranks[i][1] >= ranks[i + 1][1] for i in range(3))


def test_split_is_repeatable_and_complete(spark, sf001):
    rows = plant.readings(spark, sf001)
    a = plant.split(rows.repartition(3)).collect()
    b = plant.split(rows.repartition(7)).collect()

    def key(r):
        return (r.source_file, r.at, r.v, r.ap, r.rh, r.pe, r.is_test)

    assert sorted(map(key, a)) == sorted(map(key, b))
    assert len(a) == plant.usable(rows).count()


def test_evaluation_matches_numpy(spark, sf001):
    data = plant.labelled(plant.readings(spark, sf001))
    rows = data.collect()
    train = [r for r in rows if not r.is_test]
    test = [r for r in rows if r.is_test]
    intercept, beta = _ridge(train, 0.15)
    pred = np.array([intercept + np.dot(beta, [r[c] for c in plant.FEATURES]) for r in test])
    y = np.array([r.pe for r in test])
    rmse = float(np.sqrt(np.mean((y - pred) ** 2)))
    r2 = 1 - float(np.sum((y - pred) ** 2) / np.sum((y - y.mean()) ** 2))
    got = plant.linear_evaluation(data).first()
    assert abs(got.rmse - rmse) < 1e-6 and abs(got.r2 - r2) < 1e-6
    assert got.train_rows == len(train) and got.test_rows == len(test)
    resid = plant.residuals(plant.fit_linear(data.where(~F.col("is_test"))), data.where("is_test"))
    z2 = resid.agg(F.avg(F.col("z") * F.col("z"))).first()[0]
    assert abs(z2 - 1) < 1e-9
    bands = plant.residual_bands(resid).collect()
    assert sum(b.n for b in bands) == len(test)
    assert sum(h.n for h in plant.residual_histogram(resid).collect()) == len(test)


def test_tuning_tables(spark, sf001):
    data = plant.labelled(plant.readings(spark, sf001))
    table, _ = plant.tune_linear(data)
    rows = table.orderBy("reg_param").collect()
    assert [r.reg_param for r in rows] == plant.PENALTY_GRID
    assert sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.cv_rmse == min(r.cv_rmse for r in rows) and best.test_rmse is not None
    assert all(r.test_rmse is None for r in rows if not r.best)
    tree, model = plant.tune_tree(data)
    assert sorted(r.max_depth for r in tree.collect()) == [2, 3]
    nodes = plant.tree_nodes(model, "tree", scratch_dir(spark, "tree-test"))
    leaves = nodes.where("is_leaf").count()
    depth = [r for r in tree.collect() if r.best][0].max_depth
    assert leaves <= 2**depth and nodes.count() == 2 * leaves - 1


def test_penalties_scored_from_sums_equal_separate_fits(spark, sf001):
    data = plant.labelled(plant.readings(spark, sf001)).where("at is not null")
    rows = data.collect()
    train = [r for r in rows if not r.is_test]

    def error(own, others, penalty):
        intercept, beta = _ridge(others, penalty)
        off = [r.pe - intercept - np.dot(beta, [r[c] for c in plant.FEATURES]) for r in own]
        return np.sqrt(np.mean(np.square(off)))

    table, best = plant.tune_linear(data)
    for got in table.collect():
        folds = [([r for r in train if r.fold == f], [r for r in train if r.fold != f]) for f in range(3)]
        assert np.isclose(got.cv_rmse, np.mean([error(*fold, got.reg_param) for fold in folds]), rtol=1e-9)
        if got.best:
            assert got.reg_param == best
            assert np.isclose(got.test_rmse, error([r for r in rows if r.is_test], train, best), rtol=1e-9)
            model = plant.fit_linear(data.where("not is_test"), best)
            assert np.isclose(got.test_rmse, plant.rmse_of(model, data.where("is_test")), rtol=1e-6)


def test_depths_scored_on_one_tree_equal_separate_fits(spark, sf001):
    data = plant.labelled(plant.readings(spark, sf001))
    pipeline, tree = plant.tree_pipeline()
    train = data.where("not is_test")
    for got in plant.tune_tree(data)[0].collect():
        errors = []
        for fold in range(plant.FOLDS):
            model = pipeline.fit(train.where(f"fold != {fold}").select(*plant.VALUES), {tree.maxDepth: got.max_depth})
            errors.append(plant.rmse_of(model, train.where(f"fold = {fold}").select(*plant.VALUES)))
        assert np.isclose(got.cv_rmse, np.mean(errors), rtol=1e-9)


def test_columns_without_spread_get_no_weight(spark):
    rows = [(i % 2, float(i), 5.0, 3.0 * i + 1, 7.0) for i in range(20)]
    data = spark.createDataFrame(rows, "part int, a double, b double, y double, same double")
    parts = ridge.moments(data, ["a", "b"], "y", "part")
    intercept, weights = ridge.fit(parts[0] + parts[1], 0.0)
    assert np.allclose([intercept, *weights], [1, 3, 0]) and ridge.rmse(parts[0], intercept, weights) < 1e-6
    flat = ridge.moments(data, ["a", "b"], "same", "part")
    assert ridge.fit(flat[0], 0.1)[0] == 7 and not ridge.fit(flat[0], 0.1)[1].any()


def test_assemble_and_predict(spark, sf001):
    rows = plant.usable(plant.readings(spark, sf001))
    assert plant.assemble(rows).select("features").first().features.size == 4
    scored = plant.predict(plant.fit_linear(rows), rows)
    assert "prediction" in scored.columns and "features" not in scored.columns
    assert scored.count() == rows.count()


def test_model_ranking_laws_on_larger_tables(spark, data_root):
    import os

    folder = os.path.join(data_root, "sf0.1")
    data = plant.labelled(plant.readings(spark, folder))
    scores = {r.model: r for r in plant.compare_models(data).collect()}
    assert scores["forest"].rmse == min(r.rmse for r in scores.values())
    assert scores["tree"].rmse == max(r.rmse for r in scores.values())
    assert all(r.r2 > 0.8 for r in scores.values())
    tree = {r.max_depth: r.cv_rmse for r in plant.tune_tree(data)[0].collect()}
    assert tree[3] < tree[2]
    forest_cv = min(r.cv_rmse for r in plant.tune_forest(data)[0].collect())
    linear_cv = min(r.cv_rmse for r in plant.tune_linear(data)[0].collect())
    assert forest_cv < min(tree.values()) and forest_cv < linear_cv
    share = data.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert abs(share - 0.15) < 0.015


def test_missing_output_is_estimated(spark):
    rows = [("s", float(i), i % 7 + 40.0, 1000.0 + i % 5, 50.0 + i % 3, 500.0 - 2 * i) for i in range(40)]
    gaps = [("s", 3.0, 43.0, 1003.0, 50.0, None), ("s", None, 43.0, 1003.0, 50.0, None), ("s", None, 1.0, 1.0, 1.0, 7.0)]
    data = spark.createDataFrame(rows + gaps, "source_file string, at double, v double, ap double, rh double, pe double")
    model = plant.fit_linear(plant.usable(data))
    out = plant.fill_output(data, model).collect()
    assert len(out) == 43 and [r.estimated for r in out].count(True) == 1
    estimate = next(r for r in out if r.estimated)
    assert abs(estimate.pe - 494) < 2
    assert [(r.at, r.pe) for r in out if r.at is None] == [(None, None), (None, 7.0)]
    text = plant.equation(model).removeprefix("y = ")
    assert abs(eval(text, {f: estimate[f] for f in plant.FEATURES}) - estimate.pe) < 1e-6
