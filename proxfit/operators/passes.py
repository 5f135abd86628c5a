"""The distributed pass: mean loss and mean gradient of the whole table at given weights.

Every training iteration is one or two of these passes over the stored training rows. A pass
is a single Spark job over the cached rows:

1. The weights go to executors inside the task closure when small, or as a broadcast
   variable when wide, so the serialised task does not grow with the number of weights.
2. ``mapInArrow`` folds each partition's Arrow batches with NumPy (a matrix–vector product
   per batch for dense rows; gather and scatter-add by index for sparse rows) into one partial
   ``(loss sum, gradient sum, row count)``.
3. Partials are cut into slices of ``SLICE`` values and added up slice by slice, in the order of
   the partitions, so that a result is repeatable to the last bit. While all partials together
   are small the driver does that. Beyond a size budget executors do, one group per slice, and
   the driver receives one vector, never one per partition. Both ways give the same bits.

The driver only ever holds O(d) numbers: the weights, the gradient and the solver state.

The squared error needs a single pass. Every partition's features and targets are condensed to d + 1
rows by a QR decomposition, and so are these. The loss and gradient of what is left equal those of the
whole table at any weights, to the last digits, as no large sums cancel.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxfit.functions.losses import LeastSquares, Loss, Multinomial, dot_column

# Weights up to this many values travel in the task closure; wider ones are broadcast.
CLOSURE_WEIGHTS_MAX = 1024
# Collect per-partition gradients only while they total less than this many bytes.
COLLECT_BUDGET_BYTES = 4 << 20
# Dense tables up to this width are condensed for the squared error.
CONDENSED_WIDTH_MAX = 64
# Partitions in which executors put condensed rows together.
TRIANGLES = 4

# Values of a partial that are added up together.
SLICE = 1024

_SLICES = pa.schema([("slice", pa.int32()), ("part", pa.int32()), ("sums", pa.list_(pa.float64()))])
_SLICES_SPARK = "slice int, part int, sums array<double>"


class _Weights:
    """Weight vectors as seen by a task: inline when small, a broadcast handle when wide."""

    def __init__(self, sc, ws: list[np.ndarray]):
        small = sum(len(w) for w in ws) <= CLOSURE_WEIGHTS_MAX
        self._inline = ws if small else None
        self._bc = None if small else sc.broadcast(ws)

    def value(self) -> list[np.ndarray]:
        return self._inline if self._inline is not None else self._bc.value

    def release(self) -> None:
        if self._bc is not None:
            self._bc.destroy()


def dense_block(col: pa.Array, width: int) -> np.ndarray:
    """An Arrow list column whose rows all hold ``width`` doubles, as an n×width matrix."""
    values = col.flatten().to_numpy(zero_copy_only=False)
    if len(values) != len(col) * width:
        raise ValueError(f"feature lists of unequal length; expected {width} values per row")
    return values.reshape(len(col), width)


def sparse_block(idx_col: pa.Array, val_col: pa.Array):
    """Arrow list columns of indices and values as (row ids, flat indices, flat values)."""
    lengths = pc.list_value_length(idx_col).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(idx_col)), lengths)
    idx = idx_col.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    vals = val_col.flatten().to_numpy(zero_copy_only=False)
    return rows, idx, vals


def _fold_dense(loss: Loss, width: int):
    """Fold a partition's batches into loss and gradient sums at each of several weight vectors."""

    def fold(batches, ws):
        totals, n, grads = [0.0] * len(ws), 0, [np.zeros_like(w) for w in ws]
        for rb in batches:
            if rb.num_rows == 0:
                continue
            b = rb.column(0).to_numpy(zero_copy_only=False)
            A = dense_block(rb.column(1), width)
            for i, w in enumerate(ws):
                part_loss, part_grad = loss.batch(A, b, w)
                totals[i] += part_loss
                grads[i] += part_grad
            n += rb.num_rows
        return np.concatenate([totals, [n], *grads])

    return fold


def _fold_sparse(loss: Loss):
    """As :func:`_fold_dense` for sparse rows: gather weights by index, scatter-add the gradient."""

    def fold(batches, ws):
        totals, n, grads = [0.0] * len(ws), 0, [np.zeros_like(w) for w in ws]
        for rb in batches:
            if rb.num_rows == 0:
                continue
            b = rb.column(0).to_numpy(zero_copy_only=False)
            rows, idx, vals = sparse_block(rb.column(1), rb.column(2))
            for i, w in enumerate(ws):
                blocks = w.reshape(loss.blocks, -1)
                m = np.stack([np.bincount(rows, weights=vals * wk[idx], minlength=rb.num_rows) for wk in blocks], axis=1)
                row_loss, slope = loss.pointwise(m[:, 0] if loss.blocks == 1 else m, b)
                totals[i] += float(row_loss.sum())
                grads[i] += np.concatenate([np.bincount(idx, weights=vals * sk[rows], minlength=len(wk))
                                            for sk, wk in zip(slope.reshape(rb.num_rows, -1).T, blocks)])
            n += rb.num_rows
        return np.concatenate([totals, [n], *grads])

    return fold


def _partials(fold, weights: _Weights):
    """A partition's sums laid end to end, one row per slice."""

    def run(batches):
        flat = fold(batches, weights.value())
        ends = np.append(np.arange(0, len(flat), SLICE), len(flat)).astype(np.int32)
        part = np.full(len(ends) - 1, TaskContext.get().partitionId(), np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(part), dtype=np.int32)), pa.array(part),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], schema=_SLICES)

    return run


def _add_up(slices: pa.Table) -> pa.Table:
    """The rows of each slice summed in the order of their partitions."""
    slices = slices.sort_by([("slice", "ascending"), ("part", "ascending")]).combine_chunks()
    numbers, starts = np.unique(slices["slice"].to_numpy(), return_index=True)
    sums = []
    for start, end in zip(starts, [*starts[1:], len(slices)]):
        values = pc.list_flatten(slices["sums"].slice(start, end - start)).to_numpy()
        sums.append(values.reshape(end - start, -1).sum(0))
    return pa.table([pa.array(numbers, pa.int32()), pa.array(np.zeros(len(numbers), np.int32)),
                     pa.array(sums, pa.list_(pa.float64()))], schema=_SLICES)


def _triangle(block: np.ndarray) -> np.ndarray:
    """At most as many rows as ``block`` has columns, with the same length under every combination of columns."""
    return np.linalg.qr(block, mode="r") if len(block) > block.shape[1] else block


def _condense(width: int):
    """A partition's row count and its features and targets condensed to a triangle, row after row."""

    def run(batches):
        n, held = 0, np.zeros((0, width + 1))
        for rb in batches:
            if rb.num_rows:
                own = np.column_stack([dense_block(rb.column(1), width), rb.column(0).to_numpy(zero_copy_only=False)])
                n, held = n + rb.num_rows, _triangle(np.vstack([held, own]))
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([held.ravel()], pa.list_(pa.float64()))],
                                         names=["n", "held"])

    return run


def _join_triangles(width: int):
    """The results of :func:`_condense` of many partitions put together."""

    def run(batches):
        n, held = 0, np.zeros((0, width + 1))
        for rb in batches:
            n += pc.sum(rb.column("n")).as_py() or 0
            held = _triangle(np.vstack([held, pc.list_flatten(rb.column("held")).to_numpy().reshape(-1, width + 1)]))
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([held.ravel()], pa.list_(pa.float64()))],
                                         names=["n", "held"])

    return run


class Pass:
    """Mean loss and gradient over stored training rows, one Spark job per call.

    ``layout`` is ``"dense"`` (columns target, features) or ``"sparse"`` (columns target,
    indices, vals); ``width`` is the number of feature positions. ``passes`` counts the scans
    of the table made so far. Where the rows have a column ``part`` of small whole numbers, second-order
    scans can leave parts out.
    """

    def __init__(self, rows: DataFrame, layout: str, width: int, n_rows: int | None = None):
        if layout not in ("dense", "sparse"):
            raise ValueError("layout is 'dense' or 'sparse'")
        self.layout = layout
        self.width = int(width)
        cols = ["target", "features"] if layout == "dense" else ["target", "indices", "vals"]
        self.parted = "part" in rows.columns
        self.rows = rows.select(*cols, *["part"] * self.parted)
        self.n_rows = n_rows
        self.passes = 0
        self._condensed: tuple[int, np.ndarray] | None = None

    @cached_property
    def n_partitions(self) -> int:
        return self.rows.rdd.getNumPartitions()

    def reads_once(self, loss: Loss) -> bool:
        """Whether one scan of the rows serves every evaluation of ``loss``, so that they need not be stored."""
        return type(loss) is LeastSquares and self.layout == "dense" and self.width <= CONDENSED_WIDTH_MAX

    def _merge_on_executors(self, n_values: int) -> bool:
        return self.n_partitions * n_values * 8 > COLLECT_BUDGET_BYTES

    def sums(self, fold, held: list[np.ndarray], n_values: int) -> np.ndarray:
        """One scan: ``fold(batches, held)`` gives each partition's sums, about ``n_values`` numbers, which are added up.

        Where they are added up on executors, neighbouring partitions are folded by one task, so that what is
        shuffled does not grow with the number of partitions.
        """
        sc, rows = self.rows.sparkSession.sparkContext, self.rows
        weights = _Weights(sc, held)
        try:
            if merge := self._merge_on_executors(n_values):
                rows = rows.coalesce(max(2, sc.defaultParallelism))
            slices = rows.mapInArrow(_partials(fold, weights), _SLICES_SPARK)
            if merge:
                slices = slices.groupBy("slice").applyInArrow(_add_up, _SLICES_SPARK)
            sums = pc.list_flatten(_add_up(slices.toArrow())["sums"]).to_numpy()
        finally:
            weights.release()
        self.passes += 1
        return sums

    def condensed(self) -> tuple[int, np.ndarray]:
        """The row count, and at most d + 1 rows (features, target) with the same sum of squared errors at any weights."""
        if self._condensed is None:
            schema = "n long, held array<double>"
            parts = self.rows.mapInArrow(_condense(self.width), schema)
            # The driver gets a few triangles, however many partitions there are. Their order makes results repeatable.
            parts = parts.repartition(TRIANGLES).sortWithinPartitions("n", "held").mapInArrow(_join_triangles(self.width), schema).toArrow()
            held = pc.list_flatten(parts["held"]).to_numpy().reshape(-1, self.width + 1)
            self._condensed = int(pc.sum(parts["n"]).as_py() or 0), _triangle(held)
            self.passes += 1
        return self._condensed

    def evaluate(self, w: np.ndarray, loss: Loss) -> tuple[float, np.ndarray, int]:
        """``(mean loss, mean gradient, rows)`` at ``w``; raises on an empty table."""
        return self.evaluate_many([w], loss)[0]

    def evaluate_many(self, ws: list[np.ndarray], loss: Loss) -> list[tuple[float, np.ndarray, int]]:
        """``(mean loss, mean gradient, rows)`` at each weight vector, all in one scan.

        Every point gets exactly the arithmetic a single evaluation would give it, so
        evaluating points together never changes a result.
        """
        ws = [np.ascontiguousarray(w, dtype=float) for w in ws]
        size = loss.blocks * self.width
        for w in ws:
            if len(w) != size:
                raise ValueError(f"{len(w)} weights given; the loss needs {loss.blocks} × {self.width}")
        if self.reads_once(loss):
            n, held = self.condensed()
            found = [loss.batch(held[:, :-1], held[:, -1], w) for w in ws]
            totals, grad = [f for f, _ in found], np.concatenate([g for _, g in found])
        else:
            fold = _fold_dense(loss, self.width) if self.layout == "dense" else _fold_sparse(loss)
            sums = self.sums(fold, ws, size * len(ws))
            totals, n, grad = sums[: len(ws)], int(sums[len(ws)]) if len(sums) else 0, sums[len(ws) + 1 :]
        if n == 0:
            raise ValueError("the training table has no rows")
        if self.n_rows is None:
            self.n_rows = n
        return [(float(totals[i]) / n, grad[i * size : (i + 1) * size] / n, n) for i in range(len(ws))]


def loss_gradient_columns(rows: DataFrame, w: np.ndarray, loss: Loss) -> DataFrame:
    """Lazy one-shot mean loss and gradient with Spark expressions only (small dense weights).

    Returns one row per weight: ``(feature_idx, gradient, mean_loss, n_rows)``, plus
    ``class_idx`` (1..K−1) for a multinomial loss. One global aggregate, inside whole-stage
    code generation; the weights are literals, so keep this to models of modest width.
    """
    w = np.asarray(w, dtype=float)
    a = F.col("features")
    b = F.col("target")
    if isinstance(loss, Multinomial):
        d = len(w) // loss.blocks
        blocks = [F.array(*[F.lit(float(v)) for v in w[k * d : (k + 1) * d]]) for k in range(loss.blocks)]
        margins = [F.lit(0.0)] + [dot_column(a, wk) for wk in blocks]
        top = F.greatest(*margins)
        lse = top + F.log(sum((F.exp(m - top) for m in margins[1:]), F.exp(margins[0] - top)))
        picked = F.lit(0.0)
        for k in range(1, loss.n_classes):
            picked = F.when(b == float(k), margins[k]).otherwise(picked)
        row_loss = lse - picked
        slopes = [F.exp(margins[k] - lse) - F.when(b == float(k), 1.0).otherwise(0.0) for k in range(1, loss.n_classes)]
        grads = [F.avg(a[j] * slopes[k]) for k in range(loss.blocks) for j in range(d)]
        agg = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(row_loss).alias("mean_loss"), F.array(*grads).alias("g"))
        out = agg.select("n_rows", "mean_loss", F.posexplode("g").alias("pos", "gradient"))
        return out.select(
            (F.floor(F.col("pos") / d) + 1).cast("int").alias("class_idx"),
            (F.col("pos") % d).cast("int").alias("feature_idx"),
            "gradient",
            "mean_loss",
            "n_rows",
        )
    d = len(w)
    wcol = F.array(*[F.lit(float(v)) for v in w])
    margin = dot_column(a, wcol)
    row_loss, slope = loss.columns(margin, b)
    scored = rows.select(a.alias("features"), row_loss.alias("row_loss"), slope.alias("slope"))
    s = F.col("slope")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("row_loss").alias("mean_loss"),
        F.array(*[F.avg(F.col("features")[j] * s) for j in range(d)]).alias("g"),
    )
    out = agg.select("n_rows", "mean_loss", F.posexplode("g").alias("feature_idx", "gradient"))
    return out.select(F.col("feature_idx").cast("int"), "gradient", "mean_loss", "n_rows")
