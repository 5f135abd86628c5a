"""Penalties and constraints, each given by its proximity operator.

A training step moves from ``z`` along the mean gradient ``g`` with step ``s`` and then applies
the penalty: ``z ← update(z, g, s, λ)``, by default ``prox(z − s·g, s, λ)``. ``value(w, λ)`` is
the penalty's contribution to the objective. All of this is O(d) work on the driver's copy of
the weights; none of it touches the data.
"""

from __future__ import annotations

import numpy as np


class Penalty:
    name = "penalty"

    def prox(self, v: np.ndarray, step: float, reg: float) -> np.ndarray:
        raise NotImplementedError

    def update(self, z: np.ndarray, g: np.ndarray, step: float, reg: float) -> np.ndarray:
        return self.prox(z - step * g, step, reg)

    def value(self, w: np.ndarray, reg: float) -> float:
        raise NotImplementedError

    def at(self, positions: np.ndarray) -> Penalty:
        """This penalty for some of the weights only. Penalties that differ by position override it."""
        return self

    def __repr__(self) -> str:
        return f"{type(self).__name__}()"


class NoPenalty(Penalty):
    name = "none"

    def prox(self, v, step, reg):
        return v

    def value(self, w, reg):
        return 0.0


class _Masked(Penalty):
    """Penalties that may leave some positions (such as the intercept) unpenalised."""

    def __init__(self, penalized: np.ndarray | None = None):
        self.penalized = None if penalized is None else np.asarray(penalized, dtype=float)

    def at(self, positions):
        return self if self.penalized is None else type(self)(np.resize(self.penalized, positions.max(initial=-1) + 1)[positions])

    def _mask(self, w):
        if self.penalized is None:
            return 1.0
        reps = len(w) // len(self.penalized)
        return np.tile(self.penalized, reps)


class L2(_Masked):
    """Ridge ``λ/2·Σ w_j²`` with its exact proximal step ``v / (1 + s·λ)``."""

    name = "l2"

    def prox(self, v, step, reg):
        return v / (1.0 + step * reg * self._mask(v))

    def value(self, w, reg):
        return 0.5 * reg * float(np.sum(self._mask(w) * w * w))


class L2Explicit(L2):
    """Ridge applied as an explicit shrink step, ``(1 − s·λ)·z − s·g``.

    Same minimiser as :class:`L2` but different iterates; it amplifies once ``s·λ > 2``.
    """

    name = "l2_explicit"

    def update(self, z, g, step, reg):
        return (1.0 - step * reg * self._mask(z)) * z - step * g


class L1(_Masked):
    """Lasso ``λ·Σ|w_j|``: soft-thresholding by ``s·λ``."""

    name = "l1"

    def prox(self, v, step, reg):
        t = step * reg * self._mask(v)
        return np.sign(v) * np.maximum(np.abs(v) - t, 0.0)

    def value(self, w, reg):
        return reg * float(np.sum(self._mask(w) * np.abs(w)))


class Box(Penalty):
    """Per-weight bounds ``lower_j ≤ w_j ≤ upper_j`` (infinite for none): projection onto the box."""

    name = "box"

    def __init__(self, lower: np.ndarray, upper: np.ndarray):
        self.lower = np.asarray(lower, dtype=float)
        self.upper = np.asarray(upper, dtype=float)
        if np.any(self.lower > self.upper):
            raise ValueError("a lower bound lies above its upper bound")

    def prox(self, v, step, reg):
        return np.minimum(np.maximum(v, self.lower), self.upper)

    def value(self, w, reg):
        inside = np.all((w >= self.lower) & (w <= self.upper))
        return 0.0 if inside else float("inf")

    def at(self, positions):
        return Box(self.lower[positions], self.upper[positions])

    def __repr__(self):
        return f"Box(lower={self.lower.tolist()}, upper={self.upper.tolist()})"


class NonNegative(Penalty):
    """The constraint ``w_j ≥ 0`` for every weight."""

    name = "nonnegative"

    def prox(self, v, step, reg):
        return np.maximum(v, 0.0)

    def value(self, w, reg):
        return 0.0 if np.all(w >= 0) else float("inf")


BUILT_IN = {"none": NoPenalty, "l2": L2, "l2_explicit": L2Explicit, "l1": L1, "nonnegative": NonNegative}


def get_penalty(penalty: str | Penalty) -> Penalty:
    """A penalty object from a built-in name, or the object itself. ``box`` needs bounds: use :class:`Box`."""
    if isinstance(penalty, Penalty):
        return penalty
    if penalty not in BUILT_IN:
        raise ValueError(f"unknown penalty {penalty!r}; expected one of {', '.join(BUILT_IN)} or a Penalty")
    return BUILT_IN[penalty]()
