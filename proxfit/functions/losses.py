"""Losses: what one labelled row contributes to the training objective and its gradient.

Each loss offers two equivalent forms:

- ``batch(A, b, w)``: NumPy over a block of rows (``A`` n×d features, ``b`` targets), giving the
  loss sum and gradient sum. Passes run it on executors, one Arrow batch at a time.
- ``columns(margin, target)``: Spark Column expressions for the per-row loss and slope, used by
  the lazy one-shot aggregates, which stay inside whole-stage code generation.

Losses of a single margin ``m = a·w`` only need ``pointwise(m, b) -> (loss, slope)``; the
gradient of the row is then ``slope · a``. Users add losses the same way (:class:`MarginLoss`).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Loss:
    """Base class. ``blocks`` is the number of weight blocks of size d (K − 1 for K classes)."""

    name = "loss"
    blocks = 1
    smooth = True

    def pointwise(self, m: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def curvature(self, m: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The second derivative of each row's loss in the margin."""
        raise NotImplementedError(f"{self.name} has no curvature")

    def batch(self, A: np.ndarray, b: np.ndarray, w: np.ndarray) -> tuple[float, np.ndarray]:
        m = A @ w
        loss, slope = self.pointwise(m, b)
        return float(loss.sum()), A.T @ slope

    def columns(self, margin: Column, target: Column) -> tuple[Column, Column]:
        raise NotImplementedError(f"{self.name} has no Column form")

    def __repr__(self) -> str:
        return f"{type(self).__name__}()"


def log1p_exp(m: np.ndarray) -> np.ndarray:
    """log(1 + e^m) without overflow."""
    return np.logaddexp(0.0, m)


def sigmoid(m: np.ndarray) -> np.ndarray:
    """1 / (1 + e^−m) without overflow."""
    return np.exp(-np.logaddexp(0.0, -m))


def sigmoid_column(m: Column) -> Column:
    """1 / (1 + e^−m) as a Column, stable for large margins of either sign."""
    return F.when(m >= 0, 1.0 / (1.0 + F.exp(-m))).otherwise(F.exp(m) / (1.0 + F.exp(m)))


class Logistic(Loss):
    """Binary logistic loss, target in {0, 1}: ``log(1 + e^m) − b·m``, slope ``σ(m) − b``."""

    name = "logistic"

    def pointwise(self, m, b):
        return log1p_exp(m) - b * m, sigmoid(m) - b

    def curvature(self, m, b):
        return sigmoid(m) * sigmoid(-m)

    def columns(self, margin, target):
        loss = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - target * margin
        return loss, sigmoid_column(margin) - target


class LeastSquares(Loss):
    """Squared error ``(m − b)² / 2``, slope ``m − b``."""

    name = "least_squares"

    def pointwise(self, m, b):
        r = m - b
        return 0.5 * r * r, r

    def curvature(self, m, b):
        return np.ones_like(m)

    def columns(self, margin, target):
        r = margin - target
        return 0.5 * r * r, r


class Hinge(Loss):
    """Linear SVM loss with ``t = 2b − 1``: ``max(0, 1 − t·m)``, slope ``−t`` where ``t·m < 1``.

    Not smooth, so line search has no curvature to find; fit it with fixed steps.
    """

    name = "hinge"
    smooth = False

    def pointwise(self, m, b):
        t = 2.0 * b - 1.0
        tm = t * m
        return np.maximum(0.0, 1.0 - tm), np.where(tm < 1.0, -t, 0.0)

    def columns(self, margin, target):
        t = 2.0 * target - 1.0
        tm = t * margin
        return F.greatest(F.lit(0.0), 1.0 - tm), F.when(tm < 1.0, -t).otherwise(F.lit(0.0))


class Huber(Loss):
    """Huber loss on ``r = m − b``: ``r²/2`` when ``|r| ≤ δ``, else ``δ·(|r| − δ/2)``."""

    name = "huber"

    def __init__(self, delta: float = 5.0):
        self.delta = float(delta)

    def pointwise(self, m, b):
        r = m - b
        a = np.abs(r)
        d = self.delta
        inside = a <= d
        return np.where(inside, 0.5 * r * r, d * (a - 0.5 * d)), np.where(inside, r, d * np.sign(r))

    def columns(self, margin, target):
        r = margin - target
        d = self.delta
        inside = F.abs(r) <= d
        return (
            F.when(inside, 0.5 * r * r).otherwise(d * (F.abs(r) - 0.5 * d)),
            F.when(inside, r).otherwise(d * F.signum(r)),
        )

    def __repr__(self):
        return f"Huber(delta={self.delta})"


class MarginLoss(Loss):
    """A user's loss of one margin, given as a vectorised per-row function.

    ``fn(m, b)`` takes NumPy arrays of margins and targets and returns per-row losses and
    slopes (the derivative of the loss in the margin). It runs on executors inside each pass,
    so it must be picklable and must not touch the session.
    """

    def __init__(
        self,
        fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
        name: str = "custom",
        smooth: bool = True,
        column_fn: Callable[[Column, Column], tuple[Column, Column]] | None = None,
    ):
        self.fn = fn
        self.name = name
        self.smooth = smooth
        self.column_fn = column_fn

    def pointwise(self, m, b):
        loss, slope = self.fn(m, b)
        return np.asarray(loss, dtype=float), np.asarray(slope, dtype=float)

    def columns(self, margin, target):
        if self.column_fn is None:
            return super().columns(margin, target)
        return self.column_fn(margin, target)

    def __repr__(self):
        return f"MarginLoss({self.name})"


class Multinomial(Loss):
    """K-class logistic loss. Class 0 has margin 0; weights are K − 1 blocks of d, class by class.

    Row loss ``log Σ_k e^{m_k} − m_b``; gradient block k is ``(p_k − [b = k])·a``.
    """

    name = "multinomial"

    def __init__(self, n_classes: int = 3):
        if n_classes < 2:
            raise ValueError("a multinomial loss needs at least 2 classes")
        self.n_classes = int(n_classes)
        self.blocks = self.n_classes - 1

    def pointwise(self, m, b):
        """Losses and slopes of rows from their margins, n × (K − 1)."""
        M = np.zeros((len(m), self.n_classes))
        M[:, 1:] = m
        top = M.max(axis=1, keepdims=True)
        E = np.exp(M - top)
        total = E.sum(axis=1, keepdims=True)
        lse = top[:, 0] + np.log(total[:, 0])
        cls = b.astype(np.int64)
        loss = lse - M[np.arange(len(cls)), cls]
        P = E / total
        P[np.arange(len(cls)), cls] -= 1.0
        return loss, P[:, 1:]

    def batch(self, A, b, w):
        loss, slopes = self.pointwise(A @ w.reshape(self.blocks, -1).T, b)
        return float(loss.sum()), (slopes.T @ A).ravel()

    def margins_columns(self, features: Column, blocks: list[Column]) -> list[Column]:
        return [F.lit(0.0)] + [dot_column(features, wk) for wk in blocks]

    def __repr__(self):
        return f"Multinomial({self.n_classes})"


def dot_column(features: Column, weights: Column) -> Column:
    """``features · weights`` for two array columns of equal length."""
    return F.aggregate(F.zip_with(features, weights, lambda a, w: a * w), F.lit(0.0), lambda acc, x: acc + x)


BUILT_IN = {
    "logistic": Logistic,
    "least_squares": LeastSquares,
    "hinge": Hinge,
    "huber": Huber,
    "multinomial": Multinomial,
}


def get_loss(loss: str | Loss) -> Loss:
    """A loss object from a built-in name, or the object itself."""
    if isinstance(loss, Loss):
        return loss
    if loss not in BUILT_IN:
        raise ValueError(f"unknown loss {loss!r}; expected one of {', '.join(BUILT_IN)}")
    return BUILT_IN[loss]()
