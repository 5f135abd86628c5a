import numpy as np
import pytest

from proxfit import jobs
from proxfit.plans.training import Tables


def weights(df):
    return np.array([r["weight"] for r in df.orderBy("feature_idx").collect()])


def test_warm_start_estimator_and_saved_model_agree(spark, small):
    warm = weights(jobs.fit_warm_start(spark, small))
    assert np.array_equal(weights(jobs.estimator(spark, small)), warm)
    saved = jobs.save_load_model(spark, small)
    assert saved.count() == 9 and np.array_equal(weights(saved), warm)
    again = jobs.save_load_model(spark, small)
    assert again.count() == 9


def test_loss_history_has_one_row_per_iteration(spark, small):
    h = jobs.loss_history(spark, small).orderBy("iteration").collect()
    assert [r["iteration"] for r in h] == list(range(1, 11))


def test_nonfinite_guard_returns_the_start(spark, small):
    rows = jobs.fit_nonfinite_guard(spark, small).collect()
    assert len(rows) == 9 and all(r["weight"] == 1e200 and r["stop_reason"] == "non_finite" for r in rows)


def test_early_stop_reports_its_reason(spark, small):
    r = jobs.fit_early_stop(spark, small).first()
    assert r["stop_reason"] == "converged" and r["iterations"] >= 1
    z = jobs.fit_early_stop(spark, small, max_iter=0).first()
    assert z["iterations"] == 0 and z["stop_reason"] == "max_iter" and z["objective"] == pytest.approx(np.log(2))


def test_tolerance_sweep_laws(spark, small):
    runs = {r["run"]: r for r in jobs.tolerance_sweep(spark, small).collect()}
    assert runs["b"]["stop_reason"] == "max_iter" and runs["b"]["rel_diff_a"] < 0.1
    assert runs["c"]["iterations"] > runs["a"]["iterations"] and runs["a"]["rel_diff_a"] == 0.0


def test_line_search_and_bounded_histories(spark, small):
    ls = jobs.fit_line_search(spark, small).orderBy("iteration").collect()
    assert ls[0]["trials"] >= 2
    bounded = jobs.fit_bounded_curvature(spark, small).collect()
    assert all(r["lipschitz"] <= 8.0 for r in bounded)
    fixed = jobs.fit_fixed_step(spark, small).collect()
    assert len(fixed) == 50 and all(r["lipschitz"] == 25.0 and r["trials"] == 1 for r in fixed)


def test_restart_histories(spark, small):
    on = jobs.fit_adaptive_restart(spark, small).collect()
    off = jobs.fit_no_restart(spark, small).collect()
    assert len(on) == len(off) == 30 and not any(r["restarted"] for r in off)


def test_compare_to_gradient_descent(spark, small):
    rows = jobs.compare_to_gradient_descent(spark, small).collect()
    assert len(rows) == 9
    assert rows[0]["objective_accelerated"] <= 1.02 * rows[0]["objective_descent"]


def test_wide_iteration_keeps_tasks_small(spark, small):
    out = jobs.fit_wide_features(spark, small)
    assert out.count() == 200_001
    t = Tables(spark, small)
    start = t.model("sparse_prior_v1", 200_001)
    w = weights(out)
    assert np.any(w != start)


def test_custom_box_penalty_keeps_bounds(spark, small):
    cat = Tables(spark, small).catalog()
    w = weights(jobs.fit_custom_penalty(spark, small))
    assert np.all(w >= cat.lower) and np.all(w <= cat.upper)


def test_custom_loss_equals_built_in_huber(spark, small):
    from proxfit.plans.training import run_setting

    user = weights(jobs.fit_custom_loss(spark, small))
    built_in = run_setting(Tables(spark, small), "huber_amount").result.weights
    assert np.allclose(user, built_in, rtol=1e-9, atol=1e-9)
