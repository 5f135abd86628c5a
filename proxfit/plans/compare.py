"""Plain full-batch gradient descent, for comparison with the accelerated method.

Each descent iteration is one pass over the stored rows: ``w_k = w_(k−1) − g(w_(k−1))/√k``
with ``g`` the mean gradient, the same penalty-free update MLlib's mini-batch descent makes
with step 1 and the whole table as its batch.
"""

from __future__ import annotations

import math

import numpy as np

from proxfit.functions.losses import Loss, get_loss
from proxfit.operators.passes import Pass


def gradient_descent(data: Pass, loss: str | Loss, initial_weights, iterations: int, step: float = 1.0):
    """Run ``iterations`` descent steps; return ``(weights, mean loss at the weights)``."""
    loss = get_loss(loss)
    w = np.array(initial_weights, dtype=float)
    for k in range(1, iterations + 1):
        _, g, _ = data.evaluate(w, loss)
        w = w - (step / math.sqrt(k)) * g
    f, _, _ = data.evaluate(w, loss)
    return w, f
