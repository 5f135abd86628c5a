"""Series of fits over one stored table: penalty paths and tolerance sweeps.

Every fit of a series scans the same stored rows, so the table is built and stored once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from proxfit.functions.losses import Loss
from proxfit.functions.penalties import L1, Penalty
from proxfit.operators.passes import Pass
from proxfit.plans.solver import FitResult, fit


def regularization_path(
    data: Pass,
    loss: Loss,
    regs,
    penalty: Penalty | None = None,
    initial_weights=None,
    method: Callable[..., FitResult] = fit,
    **options,
) -> list[tuple[float, FitResult]]:
    """Fit for each penalty strength in order, each warm-started from the previous result.

    Ordering the strengths from large to small keeps every start close to its solution, which
    is what makes a path cheaper than independent fits. ``method`` fits one model and takes the
    ``options``; with :func:`~proxfit.plans.newton.fit_newton` a fit takes a few scans.
    """
    penalty = penalty or L1()
    start = initial_weights
    out = []
    for reg in regs:
        result = method(data, loss, penalty, reg=float(reg), initial_weights=start, **options)
        out.append((float(reg), result))
        start = result.weights
    return out


def tolerance_sweep(data: Pass, loss: Loss, penalty: Penalty, reg: float = 0.0, **options):
    """Three runs showing how the stopping tolerance trades iterations for accuracy.

    Run a stops at tolerance 0.1 (cap 1,000); run b has no tolerance and one iteration fewer
    than a; run c uses tolerance 0.01 (cap 100). Returns ``[(run, result, rel_diff_a)]`` with
    ``rel_diff_a = ‖w − w_a‖ / ‖w_a‖``.
    """
    a = fit(data, loss, penalty, reg=reg, tol=0.1, max_iter=1000, **options)
    b = fit(data, loss, penalty, reg=reg, tol=0.0, max_iter=max(a.iterations - 1, 0), **options)
    c = fit(data, loss, penalty, reg=reg, tol=0.01, max_iter=100, **options)
    norm_a = float(np.linalg.norm(a.weights))

    def rel(r):
        diff = float(np.linalg.norm(r.weights - a.weights))
        return diff / norm_a if norm_a > 0 else (0.0 if diff == 0 else float("inf"))

    return [("a", a, rel(a)), ("b", b, rel(b)), ("c", c, rel(c))]
