import numpy as np
import pytest
from pyspark.sql import functions as F

from proxfit import Hinge, Huber, LeastSquares, Logistic, MarginLoss, Multinomial
from proxfit.functions.losses import sigmoid


def finite_difference(loss, A, b, w, h=1e-6):
    grad = np.zeros_like(w)
    for j in range(len(w)):
        e = np.zeros_like(w)
        e[j] = h
        grad[j] = (loss.batch(A, b, w + e)[0] - loss.batch(A, b, w - e)[0]) / (2 * h)
    return grad


@pytest.mark.parametrize("loss", [Logistic(), LeastSquares(), Huber(0.7), Multinomial(3)])
def test_gradient_matches_finite_differences(loss):
    rng = np.random.default_rng(1)
    A = rng.normal(size=(50, 4))
    if isinstance(loss, Multinomial):
        b = rng.integers(0, 3, 50).astype(float)
        w = rng.normal(size=8)
    else:
        b = (rng.random(50) < 0.5).astype(float) if isinstance(loss, Logistic) else rng.normal(size=50)
        w = rng.normal(size=4)
    _, g = loss.batch(A, b, w)
    assert np.allclose(g, finite_difference(loss, A, b, w), atol=1e-5)


def test_logistic_is_finite_for_huge_margins():
    m = np.array([-800.0, -40.0, 0.0, 40.0, 800.0])
    b = np.array([1.0, 0.0, 1.0, 1.0, 0.0])
    loss, slope = Logistic().pointwise(m, b)
    assert np.all(np.isfinite(loss)) and np.all(np.isfinite(slope))
    assert loss[0] == pytest.approx(800.0) and loss[-1] == pytest.approx(800.0)
    assert sigmoid(np.array([800.0]))[0] == 1.0 and sigmoid(np.array([-800.0]))[0] == 0.0


def test_multinomial_is_finite_for_huge_margins():
    A = np.array([[1.0, 800.0], [1.0, -800.0]])
    total, g = Multinomial(3).batch(A, np.array([0.0, 2.0]), np.array([0.0, 1.0, 0.0, -1.0]))
    assert np.isfinite(total) and np.all(np.isfinite(g))


def test_hinge_slope():
    loss, slope = Hinge().pointwise(np.array([2.0, 0.5, -0.5]), np.array([1.0, 1.0, 0.0]))
    assert list(loss) == [0.0, 0.5, 0.5]
    assert list(slope) == [0.0, -1.0, 1.0]


def test_user_margin_loss_equals_built_in():
    def squared(m, b):
        return 0.5 * (m - b) ** 2, m - b

    rng = np.random.default_rng(2)
    A, b, w = rng.normal(size=(30, 3)), rng.normal(size=30), rng.normal(size=3)
    f1, g1 = MarginLoss(squared).batch(A, b, w)
    f2, g2 = LeastSquares().batch(A, b, w)
    assert f1 == pytest.approx(f2) and np.allclose(g1, g2)


@pytest.mark.parametrize("loss", [Logistic(), LeastSquares(), Hinge(), Huber(0.5)])
def test_column_form_equals_numpy_form(spark, loss):
    rng = np.random.default_rng(3)
    m = np.concatenate([rng.normal(size=40) * 3, [800.0, -800.0, 0.0]])
    b = (rng.random(len(m)) < 0.5).astype(float)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(m, b)], "m double, b double")
    value, slope = loss.columns(F.col("m"), F.col("b"))
    got = np.array([(r[0], r[1]) for r in df.select(value, slope).collect()])
    want_v, want_s = loss.pointwise(m, b)
    assert np.allclose(got[:, 0], want_v, rtol=1e-12, atol=1e-12)
    assert np.allclose(got[:, 1], want_s, rtol=1e-12, atol=1e-12)
