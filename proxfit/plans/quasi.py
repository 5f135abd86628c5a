"""Training by a limited-memory quasi-Newton method, for smooth losses with a ridge penalty or none.

The method is L-BFGS (Nocedal, "Updating quasi-Newton matrices with limited storage", 1980). What the last
steps told about the curvature makes the next one nearly as good as a Newton step, also for models of many
classes or very many weights, whose curvature is too large to hold. A step nearly always costs one scan of
the rows, and far fewer steps are needed than with the accelerated method.
"""

from __future__ import annotations

from collections import deque

import numpy as np

from proxfit.functions.losses import Loss, get_loss
from proxfit.functions.penalties import L2, NoPenalty, Penalty, get_penalty
from proxfit.operators.passes import Pass
from proxfit.plans.solver import FitResult, first_state

# Steps that are remembered.
MEMORY = 30
# Relative difference of two objectives that is no more than rounding.
ROUNDING = 1e-13


def direction(gradient: np.ndarray, steps: deque) -> np.ndarray:
    """The next step by what ``steps``, pairs of a move and the change of the gradient over it, tell of the curvature."""
    q, used = -gradient, []
    for s, y in reversed(steps):
        used.append((s @ q) / (s @ y))
        q = q - used[-1] * y
    if steps:
        s, y = steps[-1]
        q = q * ((s @ y) / (y @ y))
    for (s, y), a in zip(steps, reversed(used)):
        q = q + (a - (y @ q) / (s @ y)) * s
    return q


def fit_smooth(data: Pass, loss: str | Loss, penalty: str | Penalty = "none", reg: float = 0.0, initial_weights=None,
               tol: float = 1e-9, max_iter: int = 1000, max_trials: int = 40, first_class: int = 0) -> FitResult:
    """Minimise mean loss + ridge penalty until the gradient of both together is no longer than ``tol``.

    With a ridge of strength λ on all weights, these are then within ``tol / λ`` of the minimiser.
    """
    loss, penalty, before = get_loss(loss), get_penalty(penalty), data.passes
    if type(penalty) not in (L2, NoPenalty) or not loss.smooth:
        raise ValueError("quasi-Newton steps need a smooth loss and a ridge penalty or none")
    ridge = reg * penalty.at(np.arange(data.width))._mask(np.zeros(loss.blocks * data.width)) if type(penalty) is L2 else 0.0

    def look(w: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient, _ = data.evaluate(w, loss)
        return value + penalty.value(w, reg), gradient + ridge * w

    w = first_state(loss.blocks * data.width, initial_weights, 1.0).x
    (value, gradient), steps, history, stop = look(w), deque(maxlen=MEMORY), [], None
    if not (np.isfinite(value) and np.isfinite(gradient).all()):
        stop = "non_finite"
    while stop is None and len(history) < max_iter:
        if np.linalg.norm(gradient) <= tol:
            stop = "converged"
            break
        way = direction(gradient, steps)
        slope, low, high = float(way @ gradient), 0.0, np.inf
        length = 1.0 if steps else min(1.0, 1.0 / np.linalg.norm(gradient))
        for trials in range(1, max_trials + 1):
            at = w + length * way
            there, bend = look(at)
            end = float(way @ bend)
            # Along a line a convex objective falls until its slope turns, so only steps past that can be too long.
            if not np.isfinite(there) or (end > 0 and there > value + ROUNDING * abs(value)):
                high = length
            elif end < 0.9 * slope:
                low = length
            else:
                break
            length = (low + high) / 2 if np.isfinite(high) else 4 * length
        else:
            stop = "line_search_failed"
            break
        if (change := float((at - w) @ (bend - gradient))) > 0:
            steps.append((at - w, bend - gradient))
        w, value, gradient = at, there, bend
        history.append({"iteration": len(history) + 1, "objective": float(value), "lipschitz": change / max(float(length**2 * (way @ way)), 1e-300),
                        "trials": trials, "gradient_form": False, "restarted": False})
    return FitResult(w, history, int(data.n_rows or 0), data.passes - before, stop or "max_iter", float(value), loss.blocks, first_class)
