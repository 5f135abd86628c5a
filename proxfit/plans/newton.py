"""Training by proximal Newton steps: few scans, each of which also measures the loss's curvature.

A scan at the current weights gives loss, gradient and curvature (:mod:`proxfit.operators.curvature`).
The next weights minimise the quadratic model of the loss plus the penalty, which is O(d³) work on the
Spark driver. A step that does not lower the objective is halved.

Wide sparse models are fitted on few positions: those that are non-zero or that the gradient pulls
away from zero. When these are settled, a scan with the whole gradient checks all others, and those that
break the optimality conditions join. So curvature stays small however wide the model is.

Many models that differ in penalty or in the rows they learn from are fitted side by side, and each scan
serves all that are not done.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from proxfit.functions.losses import Loss, get_loss
from proxfit.functions.penalties import NoPenalty, Penalty, get_penalty
from proxfit.operators.curvature import Point, second_order
from proxfit.operators.passes import Pass
from proxfit.plans.solver import FitResult

# Models up to this width are fitted on all positions at once.
NARROW = 256
# At most so many positions join between two checks.
JOINING = 256
# Positions that a sweep moves together.
SWEPT = 16


def quadratic_minimum(h: np.ndarray, c: np.ndarray, penalty: Penalty, reg: float, start: np.ndarray,
                      sweeps: int = 2000, relative: float = 0.0) -> np.ndarray:
    """The minimiser of ``½·uᵀHu − c·u + penalty(u)`` for a penalty that treats each position by itself.

    Sweeps over the positions come close. The minimiser is a fixed point of the proximal step, which is
    linear around it for the usual penalties, so Newton steps on the fixed point then give it exactly.
    ``relative`` is the share of the gap at ``start`` at which to stop early.
    """
    u = np.array(start, dtype=float)
    if not len(u):
        return u
    step = 1.0 / np.maximum(np.diag(h), max(float(np.diag(h).max()), 1.0) * 1e-12)

    def gap(u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        v = u - step * (h @ u - c)
        return u - penalty.prox(v, step, reg), v

    def size(r: np.ndarray) -> float:
        return float(np.abs(r / step).max())

    blocks = [np.arange(at, min(at + SWEPT, len(u))) for at in range(0, len(u), SWEPT)]
    proxes = [penalty.at(own).prox if len(blocks) > 1 else penalty.prox for own in blocks]
    safe = np.concatenate([step[own] / max(1.0, np.linalg.eigvalsh(h[np.ix_(own, own)] * np.sqrt(np.outer(step[own], step[own])))[-1])
                           for own in blocks])

    def value(u: np.ndarray) -> float:
        return float(u @ (h @ u / 2 - c)) + penalty.value(u, reg)

    enough = max(1e-13 * max(1.0, float(np.abs(c).max())), relative * size(gap(u)[0]))
    for _ in range(max(1, sweeps // 10)):
        best = size(gap(u)[0])
        for _ in range(20):  # exact steps while they help
            r, v = gap(u)
            if size(r) <= enough:
                return u - r  # what the penalty's own step returns: exact zeros, and inside all bounds
            small = 1e-7 * np.maximum(np.abs(v), 1e-3)
            bend = (penalty.prox(v + small, step, reg) - penalty.prox(v - small, step, reg)) / (2 * small)
            jacobian = np.eye(len(u)) - bend[:, None] * (np.eye(len(u)) - step[:, None] * h)
            try:
                moved = u - np.linalg.solve(jacobian, r)
            except np.linalg.LinAlgError:
                break
            moved = moved - gap(moved)[0]
            now = size(gap(moved)[0])
            if not (now < best and value(moved) <= value(u - r) + enough):
                break
            u, best = moved, now
        u = u - gap(u)[0] if not np.isfinite(value(u)) else u
        for _ in range(10):
            for own, prox in zip(blocks, proxes):  # positions of a block move together, by a step that is safe for it
                u[own] = prox(u[own] - safe[own] * (h[own] @ u - c[own]), safe[own], reg)
    return u - gap(u)[0]


class Search:
    """One model's way to its minimiser. ``trial`` is the point to evaluate next and :meth:`take` reads the result.

    ``active`` holds the positions that may move and ``whole`` tells whether the next scan must return the
    gradient of all positions.
    """

    def __init__(self, start: np.ndarray, penalty: Penalty, reg: float, tol: float):
        self.penalty, self.reg, self.tol = penalty, reg, tol
        self.trial, self.narrow = np.array(start, dtype=float), len(start) <= NARROW
        self.active = np.arange(len(start)) if self.narrow else np.flatnonzero(self.trial)
        self.whole = not self.narrow
        self.weights, self.objective, self.step, self.fraction = self.trial, np.inf, None, 1.0
        self.stop_reason: str | None = None
        self.history: list[dict] = []
        self.trials = 0

    def take(self, point: Point) -> None:
        objective = point.loss + self.penalty.value(self.trial, self.reg)
        self.trials += 1
        rounding = 1e-13 * max(1.0, abs(objective))
        if not objective <= self.objective + rounding:
            self.fraction /= 4
            if self.step is None or self.fraction < 1e-9:
                self.stop_reason = "line_search_failed" if self.step is not None else "non_finite"
                return
            self.trial = self.weights + self.fraction * self.step
            return
        self.weights, self.objective = self.trial, objective
        self.history.append({"iteration": len(self.history) + 1, "objective": objective, "lipschitz": 1 / self.fraction,
                             "trials": self.trials, "gradient_form": False, "restarted": False})
        self.trials = 0
        of, w, own = self.active, self.weights[self.active], self.penalty.at(self.active)
        residual = np.abs(w - own.prox(w - point.gradient, 1.0, self.reg)).max(initial=0.0)
        still = self.step is not None and self.fraction == 1 and np.abs(self.step).max() <= 1e-13 * max(1.0, np.abs(w).max(initial=0.0))
        if self.whole and not self.narrow:
            # Positions outside the active ones that would leave zero, the strongest first.
            pull = np.abs(self.weights - self.penalty.prox(self.weights - point.whole, 1.0, self.reg))
            pull[of] = 0.0
            joining = np.argsort(-pull, kind="stable")[:JOINING]
            joining = joining[pull[joining] > self.tol]
            if len(joining):
                self.active = np.sort(np.concatenate([of[self.weights[of] != 0], joining]))
                self.step, self.whole = None, False
                return  # the same point again, now with the curvature of the new positions
        if residual <= self.tol or still:
            if self.narrow or self.whole:
                self.stop_reason = "converged"
            self.whole = not self.narrow
            if self.stop_reason or residual <= self.tol:
                return
        best = quadratic_minimum(point.hessian, point.hessian @ w - point.gradient, own, self.reg, w, relative=1e-4)
        self.step, self.fraction = np.zeros_like(self.weights), 1.0
        self.step[of] = best - w
        self.trial = self.weights.copy()
        self.trial[of] = best  # not a sum, which would blur exact zeros


@dataclass
class Problem:
    """One of several models: its penalty and, where the pass has a part column, the parts it learns from."""

    penalty: str | Penalty = "none"
    reg: float = 0.0
    parts: np.ndarray | None = None
    start: np.ndarray | None = None


def fit_side_by_side(data: Pass, loss: str | Loss, problems: list[Problem], tol: float = 1e-10,
                     max_scans: int = 200) -> list[FitResult]:
    """Fit all ``problems`` to their minimisers; each scan of ``data`` evaluates every model that is not done.

    The loss needs one margin and a curvature. ``tol`` bounds the change that a proximal step of length 1 would still make.
    """
    loss, before = get_loss(loss), data.passes
    if loss.blocks != 1:
        raise ValueError("Newton steps need a loss of one margin")
    searches = [Search(np.zeros(data.width) if p.start is None else p.start, get_penalty(p.penalty), p.reg, tol) for p in problems]
    rows = [0] * len(problems)
    for _ in range(max_scans):
        going = [i for i, s in enumerate(searches) if s.stop_reason is None]
        if not going:
            break
        points = second_order(data, loss, [searches[i].trial for i in going], [searches[i].active for i in going],
                              [problems[i].parts for i in going], [searches[i].whole for i in going])
        for i, point in zip(going, points):
            rows[i] = point.n
            searches[i].take(point)
    return [FitResult(s.weights, s.history, n, data.passes - before, s.stop_reason or "max_iter", s.objective)
            for s, n in zip(searches, rows)]


def fit_newton(data: Pass, loss: str | Loss = "logistic", penalty: str | Penalty | None = None, reg: float = 0.0,
               initial_weights=None, tol: float = 1e-10, max_scans: int = 200) -> FitResult:
    """Fit one model by proximal Newton steps; see :func:`fit_side_by_side`."""
    start = None if initial_weights is None else np.asarray(initial_weights, dtype=float)
    return fit_side_by_side(data, loss, [Problem(penalty or NoPenalty(), reg, None, start)], tol, max_scans)[0]
