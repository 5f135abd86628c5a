import numpy as np


def dense_frame(spark, A, b, partitions=2):
    """A training table ``(target, features)`` from NumPy arrays."""
    rows = [(float(y), [float(v) for v in a]) for a, y in zip(A, b)]
    return spark.createDataFrame(rows, "target double, features array<double>").repartition(partitions)


def logistic_points(n=10_000, a=2.0, b=-1.5, seed=42):
    """Features ``[1, x]`` with ``x ~ N(0, 1)`` and label 1 with probability σ(a + b·x)."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    p = 1.0 / (1.0 + np.exp(-(a + b * x)))
    y = (rng.random(n) < p).astype(float)
    return np.column_stack([np.ones(n), x]), y


def regression_points(n=2_000, d=4, scale=1.0, seed=7):
    """Least-squares data with an intercept column and features of the given scale."""
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, d - 1)) * scale
    A = np.column_stack([np.ones(n), X])
    w = np.arange(1, d + 1, dtype=float) / d
    return A, A @ w + 0.1 * rng.normal(size=n)
