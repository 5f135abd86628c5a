"""How often fits read their rows, and that fewer scans lead to the same minimum."""

import threading

import numpy as np
import pytest

from helpers import dense_frame, regression_points
from proxfit import L1, L2, LeastSquares, Logistic, Pass, jobs, studies
from proxfit.plans.quasi import fit_smooth
from proxfit.sources import examples


@pytest.fixture
def scans(monkeypatch):
    """A list that grows by one with every scan."""
    made, sums = [], Pass.sums
    monkeypatch.setattr(Pass, "sums", lambda self, *args: made.append(1) or sums(self, *args))
    return made


@pytest.mark.parametrize("job, most", [
    (studies.fit_feed_choice, 80),
    (jobs.regularization_path, 50),
    (jobs.fit_sparse_features, 80),
    (jobs.fit_high_precision, 0),
    (jobs.fit_multinomial, 50),
    (jobs.fit_custom_penalty, 0),
    (jobs.fit_least_squares, 0),
])
def test_a_minimum_is_found_in_few_scans(spark, small, scans, job, most):
    job(spark, small)
    assert len(scans) <= most


def test_quasi_newton_weights_meet_the_optimality_condition(spark):
    A, y = regression_points()
    data = Pass(dense_frame(spark, A, (y > 1).astype(float)).cache(), "dense", A.shape[1])
    r = fit_smooth(data, Logistic(), L2(np.array([0.0, 1.0, 1.0, 1.0])), 0.1)
    gradient = data.evaluate(r.weights, Logistic())[1] + 0.1 * np.array([0, 1, 1, 1]) * r.weights
    assert r.stop_reason == "converged" and np.linalg.norm(gradient) <= 1e-9
    with pytest.raises(ValueError, match="smooth loss and a ridge"):
        fit_smooth(data, Logistic(), L1(), 0.1)


def test_condensed_rows_keep_small_squared_errors(spark):
    A, _ = regression_points()
    w = np.array([1e6, 2.0, -3.0, 0.5])
    y = A @ w + 1e-3 * np.sin(np.arange(len(A)))
    data = Pass(dense_frame(spark, A, y, 3), "dense", 4)
    loss, gradient, n = data.evaluate(w, LeastSquares())
    r = A @ w - y
    assert n == len(A) and loss == pytest.approx(r @ r / 2 / n, rel=1e-5)
    assert np.allclose(gradient, A.T @ r / n, atol=1e-9)


def test_rows_that_are_read_once_are_not_stored(spark, small, monkeypatch):
    kept = []
    monkeypatch.setattr(examples, "stable_copy", lambda rows: kept.append(1) or rows)
    jobs.fit_least_squares(spark, small)
    jobs.fit_custom_penalty(spark, small)
    assert not kept


def test_copies_of_training_rows_are_found_by_hashing(spark, small):
    rows = examples.clean_rows(jobs.Tables(spark, small).examples(), "amount").select("target", "features")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
