"""Second-order scans: loss, gradient and curvature of many models in one pass over the stored rows.

The curvature of a model is the mean of ``c·a·aᵀ`` over its rows, ``a`` being a row's features and ``c`` the
second derivative of its loss in the margin. It is gathered for chosen positions only, so that it stays small for
wide models. A model may learn from some parts of the rows only: with a ``part`` column of small whole numbers,
each model names the parts it uses. Cross-validation folds and months of arrival are such parts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from proxfit.functions.losses import Loss
from proxfit.operators.passes import Pass, dense_block, sparse_block

ROWS = 4096  # rows whose features at the chosen positions are held as a dense block


@dataclass
class Point:
    """Means over a model's rows at one weight vector. ``whole`` is the gradient of all positions, where asked for."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    n: int
    whole: np.ndarray | None = None


def _sizes(active: list[np.ndarray], whole: list[bool], width: int) -> list[int]:
    return [2 + len(a) + len(a) ** 2 + w * width for a, w in zip(active, whole)]


def _fold(loss: Loss, layout: str, width: int, whole: list[bool], parted: bool):
    """Fold batches into each model's loss, row count, gradient, curvature and whole gradient, laid end to end."""
    k = len(whole)

    def fold(batches, held):
        ws, active, parts = held[:k], [a.astype(np.int64) for a in held[k : 2 * k]], held[2 * k :]
        sums = [np.zeros(n) for n in _sizes(active, whole, width)]
        places = []
        for a in active if layout == "sparse" else []:
            places.append(np.full(width, -1, np.int32))
            places[-1][a] = np.arange(len(a))
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            n, target = batch.num_rows, batch.column(0).to_numpy(zero_copy_only=False)
            part = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False) if parted else None
            if layout == "dense":
                features = dense_block(batch.column(1), width)
            else:
                rows, idx, vals = sparse_block(batch.column(1), batch.column(2))
            for i, (w, a, out) in enumerate(zip(ws, active, sums)):
                if layout == "dense":
                    block, margin = features if len(a) == width else features[:, a], features @ w
                else:
                    margin = np.bincount(rows, vals * w[idx], n)
                    block, at = np.zeros((n, len(a))), places[i][idx]
                    block[rows[at >= 0], at[at >= 0]] = vals[at >= 0]
                value, slope = loss.pointwise(margin, target)
                bend, used = loss.curvature(margin, target), np.ones(n)
                if parted and len(parts[i]):
                    used = parts[i][part]
                    value, slope, bend = value * used, slope * used, bend * used
                out[0] += value.sum()
                out[1] += used.sum()
                out[2 : 2 + len(a)] += block.T @ slope
                out[2 + len(a) : 2 + len(a) + len(a) ** 2] += ((block * bend[:, None]).T @ block).ravel()
                if whole[i]:
                    out[-width:] += features.T @ slope if layout == "dense" else np.bincount(idx, vals * slope[rows], width)
        return np.concatenate(sums)

    return fold


def second_order(data: Pass, loss: Loss, ws: list[np.ndarray], active: list[np.ndarray] | None = None,
                 parts: list[np.ndarray | None] | None = None, whole: list[bool] | None = None) -> list[Point]:
    """Loss, gradient and curvature at each weight vector, all in one scan.

    ``active`` gives the positions of gradient and curvature (all when None), ``parts`` marks the parts that
    count for each model (all rows when None), and ``whole`` asks for the gradient of all positions too.
    Raises when a model has no rows.
    """
    active = [np.arange(data.width) for _ in ws] if active is None else active
    parts = [None] * len(ws) if parts is None else parts
    whole = [False] * len(ws) if whole is None else whole
    if any(p is not None for p in parts) and not data.parted:
        raise ValueError("the pass has no part column")
    held = [*ws, *active, *[np.zeros(0) if p is None else np.asarray(p, dtype=float) for p in parts]]
    sizes = _sizes(active, whole, data.width)
    sums = data.sums(_fold(loss, data.layout, data.width, whole, data.parted), held, sum(sizes))
    found = []
    for own, a, w in zip(np.split(sums, np.cumsum(sizes)[:-1]), active, whole):
        n, k = int(own[1]), len(a)
        if n == 0:
            raise ValueError("a model has no training rows")
        found.append(Point(float(own[0] / n), own[2 : 2 + k] / n, own[2 + k : 2 + k + k * k].reshape(k, k) / n, n,
                           own[-data.width :] / n if w else None))
    return found
