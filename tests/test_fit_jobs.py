"""Fit jobs meet the conditions of their minimisers, or equal the run that they are a variant of."""

import numpy as np
import pytest

from proxfit import Hinge, L2Explicit, jobs
from proxfit.functions.losses import Multinomial, sigmoid
from proxfit.plans.training import Tables
from proxfit.sources import examples as ex


@pytest.fixture(scope="module")
def data(spark, small):
    found = {}
    for target in ("label", "amount", "grade"):
        rows = ex.clean_rows(Tables(spark, small).examples(), target).toPandas()
        found[target] = np.array(rows["features"].tolist()), rows["target"].to_numpy()
    return found


def weights(df):
    return np.array([r["weight"] for r in df.orderBy("feature_idx").collect()])


def logistic(data, w):
    a, y = data["label"]
    return a.T @ (sigmoid(a @ w) - y) / len(y)


def squares(data, w):
    a, y = data["amount"]
    return a.T @ (a @ w - y) / len(y)


def lasso_gap(w, g, reg):
    """How far the optimality conditions of an L1 penalty are missed; tiny weights count as 0."""
    return np.where(np.abs(w) > 1e-6, np.abs(g + reg * np.sign(w)), np.maximum(np.abs(g) - reg, 0)).max()


def test_smooth_fits_have_no_gradient_left(spark, small, data):
    assert np.abs(logistic(data, weights(jobs.fit_logistic(spark, small)))).max() < 1e-6
    w = weights(jobs.fit_l2(spark, small))
    assert np.abs(logistic(data, w) + 0.2 * w).max() < 1e-6
    free = np.array([0.0] + [1.0] * 8)
    w = weights(jobs.fit_unpenalized_intercept(spark, small))
    assert np.abs(logistic(data, w) + 0.2 * free * w).max() < 1e-6


def test_least_squares_fit_solves_the_normal_equations(spark, small, data):
    a, y = data["amount"]
    want = np.linalg.solve(a.T @ a / len(y) + 0.1 * np.eye(9), a.T @ y / len(y))
    assert np.allclose(weights(jobs.fit_least_squares(spark, small)), want, atol=1e-6)


def test_lasso_and_nonnegative_fits_are_optimal(spark, small, data):
    w = weights(jobs.fit_l1(spark, small))
    reg = Tables(spark, small).setting("lasso_binary").reg
    assert lasso_gap(w, logistic(data, w), reg) < 1e-4
    w = weights(jobs.fit_lasso_regression(spark, small))
    assert lasso_gap(w, squares(data, w), 0.5) < 1e-5
    w = weights(jobs.fit_nonnegative(spark, small))
    g = squares(data, w)
    assert w.min() >= 0 and np.abs(g[w > 1e-6]).max() < 1e-4 and g.min() > -1e-4


def test_hinge_objective_is_near_that_of_long_descent(spark, small, data):
    a, y = data["label"]
    reg = Tables(spark, small).setting("svm").reg
    value = lambda w: Hinge().batch(a, y, w)[0] / len(y) + reg / 2 * w @ w
    w = best = np.zeros(9)
    for k in range(1, 20_000):
        w = w - (Hinge().batch(a, y, w)[1] / len(y) + reg * w) / (reg * k + 20)
        best = min(best, w, key=value)
    assert value(weights(jobs.fit_hinge(spark, small))) <= 1.02 * value(best)


def test_multinomial_fit_has_no_gradient_left(spark, small, data):
    a, y = data["grade"]
    w = np.array([r["weight"] for r in jobs.fit_multinomial(spark, small).orderBy("class_idx", "feature_idx").collect()])
    g = Multinomial(3).batch(a, y, w)[1] / len(y) + Tables(spark, small).setting("grade_ridge").reg * w
    assert np.abs(g).max() < 1e-3


def test_default_run_and_its_summary_agree(spark, small, data):
    w, summary = weights(jobs.fit_accelerated(spark, small)), jobs.fit_summary(spark, small).first()
    a, y = data["label"]
    assert summary["n_rows"] == len(y) and summary["objective"] == pytest.approx(np.mean(np.logaddexp(0, a @ w) - y * (a @ w)))


def test_explicit_ridge_shrinks_by_its_own_step(spark, small):
    assert len(weights(jobs.fit_l2_explicit(spark, small))) == 9
    assert np.allclose(L2Explicit().update(np.array([2.0]), np.array([1.0]), 0.5, 0.2), (1 - 0.1) * 2 - 0.5)


def test_weaker_penalties_keep_more_features(spark, small):
    path = jobs.regularization_path(spark, small, regs=(0.1, 0.01)).toPandas()
    used = path[path["weight"].abs() > 1e-9].groupby("reg").size()
    assert used.get(0.1, 0) <= used[0.01]


def test_refit_on_new_rows_reaches_the_full_fit(spark, small):
    new = jobs.refit_new_rows(spark, small)
    assert np.allclose(weights(new), weights(jobs.fit_l2(spark, small)), atol=1e-6)
    r = new.first()
    assert r["snapshot_rows"] < r["all_rows"]
