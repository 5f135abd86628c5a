import numpy as np
import pytest

from helpers import dense_frame, logistic_points, regression_points
from proxfit import LeastSquares, Logistic, Multinomial, Pass
from proxfit.operators import passes
from proxfit.operators.passes import loss_gradient_columns


def column_result(spark, df, w, loss):
    rows = loss_gradient_columns(df, w, loss).collect()
    key = (lambda r: (r["class_idx"], r["feature_idx"])) if isinstance(loss, Multinomial) else (lambda r: r["feature_idx"])
    rows = sorted(rows, key=key)
    return rows[0]["mean_loss"], np.array([r["gradient"] for r in rows]), rows[0]["n_rows"]


@pytest.mark.parametrize("loss", [Logistic(), LeastSquares()])
def test_arrow_pass_equals_column_pass(spark, loss):
    A, y = logistic_points(500) if isinstance(loss, Logistic) else regression_points(500)
    df = dense_frame(spark, A, y, 3).cache()
    w = np.array([0.3, -0.7])[: A.shape[1]] if A.shape[1] == 2 else np.linspace(-1, 1, A.shape[1])
    f1, g1, n1 = Pass(df, "dense", A.shape[1]).evaluate(w, loss)
    f2, g2, n2 = column_result(spark, df, w, loss)
    assert n1 == n2 == 500
    assert f1 == pytest.approx(f2, rel=1e-12)
    assert np.allclose(g1, g2, rtol=1e-10, atol=1e-13)


def test_multinomial_arrow_pass_equals_column_pass(spark):
    rng = np.random.default_rng(5)
    A = np.column_stack([np.ones(300), rng.normal(size=(300, 2))])
    y = rng.integers(0, 3, 300).astype(float)
    df = dense_frame(spark, A, y, 2).cache()
    w = rng.normal(size=6)
    f1, g1, _ = Pass(df, "dense", 3).evaluate(w, Multinomial(3))
    f2, g2, _ = column_result(spark, df, w, Multinomial(3))
    assert f1 == pytest.approx(f2, rel=1e-12)
    assert np.allclose(g1, g2, rtol=1e-10, atol=1e-13)


def test_pass_ignores_partitioning_and_duplicates(spark):
    A, y = logistic_points(800)
    w = np.array([0.5, -0.25])
    f1, g1, _ = Pass(dense_frame(spark, A, y, 1), "dense", 2).evaluate(w, Logistic())
    f4, g4, _ = Pass(dense_frame(spark, A, y, 7), "dense", 2).evaluate(w, Logistic())
    twice = dense_frame(spark, np.vstack([A, A]), np.concatenate([y, y]), 3)
    f2, g2, n2 = Pass(twice, "dense", 2).evaluate(w, Logistic())
    assert n2 == 1600
    assert f1 == pytest.approx(f4, rel=1e-13) and np.allclose(g1, g4, rtol=1e-12)
    assert f1 == pytest.approx(f2, rel=1e-13) and np.allclose(g1, g2, rtol=1e-12)


def test_several_points_in_one_scan_equal_separate_scans(spark):
    A, y = regression_points(400)
    data = Pass(dense_frame(spark, A, y, 2).cache(), "dense", A.shape[1])
    ws = [np.zeros(4), np.ones(4), np.linspace(-2, 2, 4)]
    together = data.evaluate_many(ws, LeastSquares())
    assert data.passes == 1
    for w, (f, g, n) in zip(ws, together):
        f1, g1, n1 = data.evaluate(w, LeastSquares())
        assert f == f1 and np.array_equal(g, g1) and n == n1


def test_executor_merge_equals_driver_merge(spark, monkeypatch):
    A, y = logistic_points(600)
    data = Pass(dense_frame(spark, A, y, 4).cache(), "dense", 2)
    w = np.array([0.1, 0.2])
    f1, g1, n1 = data.evaluate(w, Logistic())
    monkeypatch.setattr(passes, "COLLECT_BUDGET_BYTES", 0)
    f2, g2, n2 = data.evaluate(w, Logistic())
    assert n1 == n2 and f1 == pytest.approx(f2, rel=1e-12) and np.allclose(g1, g2, rtol=1e-12)


def test_sparse_pass_equals_dense_pass(spark):
    rng = np.random.default_rng(11)
    n, d = 200, 12
    dense = np.zeros((n, d))
    dense[:, 0] = 1.0
    rows = []
    for i in range(n):
        idx = sorted(rng.choice(np.arange(1, d), size=rng.integers(0, 5), replace=False).tolist())
        vals = rng.normal(size=len(idx)).tolist()
        dense[i, idx] = vals
        rows.append((float(rng.random() < 0.5), [0] + [int(j) for j in idx], [1.0] + vals))
    labels = np.array([r[0] for r in rows])
    sparse_df = spark.createDataFrame(rows, "target double, indices array<int>, vals array<double>").repartition(3)
    w = rng.normal(size=d)
    fs, gs, _ = Pass(sparse_df, "sparse", d).evaluate(w, Logistic())
    fd, gd, _ = Pass(dense_frame(spark, dense, labels, 2), "dense", d).evaluate(w, Logistic())
    assert fs == pytest.approx(fd, rel=1e-12)
    assert np.allclose(gs, gd, rtol=1e-10, atol=1e-14)


def test_empty_table_is_an_error(spark):
    empty = spark.createDataFrame([], "target double, features array<double>")
    with pytest.raises(ValueError, match="no rows"):
        Pass(empty, "dense", 2).evaluate(np.zeros(2), Logistic())


def test_wrong_weight_length_is_an_error(spark):
    A, y = logistic_points(10)
    with pytest.raises(ValueError, match="weights given"):
        Pass(dense_frame(spark, A, y), "dense", 2).evaluate(np.zeros(3), Logistic())
