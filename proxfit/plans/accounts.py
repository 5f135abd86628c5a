"""A model of its own for every group of rows, such as every account, in one job.

Groups of up to ``block`` rows are each fitted by one task from their own rows. A larger group is spread over
tasks: every scan adds up loss, gradient and curvature of all large groups at once, and the Spark driver takes a
Newton step for each. There are at most (rows / block) of them, whatever the number of groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxfit.functions.losses import Loss
from proxfit.functions.penalties import Penalty
from proxfit.operators.curvature import Point
from proxfit.operators.passes import Pass, dense_block
from proxfit.plans.newton import Search
from proxfit.sources.storage import stable_copy

BLOCK = 10_000
SCANS = 100


def _sums(loss: Loss, features: np.ndarray, target: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Loss, row count, gradient and curvature summed over rows, laid end to end."""
    margin = features @ w
    value, slope = loss.pointwise(margin, target)
    bent = features * loss.curvature(margin, target)[:, None]
    return np.concatenate([[value.sum(), len(target)], features.T @ slope, (bent.T @ features).ravel()])


def _point(sums: np.ndarray, width: int) -> Point:
    means = sums / sums[1]
    return Point(means[0], means[2 : 2 + width], means[2 + width :].reshape(width, width), int(sums[1]))


def _small_groups(loss: Loss, penalty: Penalty, reg: float, width: int, tol: float):
    def solve(table: pa.Table) -> pa.Table:
        features = dense_block(table["features"].combine_chunks(), width)
        target = table["target"].to_numpy()
        search = Search(np.zeros(width), penalty, reg, tol)
        while search.stop_reason is None and len(search.history) < SCANS:
            search.take(_point(_sums(loss, features, target, search.trial), width))
        return pa.table({"of": table["of"].combine_chunks().take(pa.array(np.zeros(width, int))), "feature_idx": pa.array(range(width), pa.int32()),
                         "weight": search.weights, "n_rows": np.full(width, len(table))})

    return solve


def _large_groups(rows: DataFrame, k: int, loss: Loss, penalty: Penalty, reg: float, width: int, tol: float) -> np.ndarray:
    """The weights of ``k`` groups, k × width; ``rows`` have the group's number in ``part``."""
    each = 2 + width + width**2

    def fold(batches, held):
        ws, sums = held[0].reshape(k, width), np.zeros((k, each))
        for batch in batches:
            part, target = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 0))
            features = dense_block(batch.column(1), width)
            for p in np.unique(part):
                sums[p] += _sums(loss, features[part == p], target[part == p], ws[p])
        return sums.ravel()

    data, searches = Pass(rows, "dense", width), [Search(np.zeros(width), penalty, reg, tol) for _ in range(k)]
    for _ in range(SCANS):
        if all(s.stop_reason for s in searches):
            break
        sums = data.sums(fold, [np.concatenate([s.trial for s in searches])], k * each).reshape(k, each)
        for search, own in zip(searches, sums):
            if search.stop_reason is None:
                search.take(_point(own, width))
    return np.array([s.weights for s in searches])


def fit_per_group(rows: DataFrame, group: str, width: int, loss: Loss, penalty: Penalty, reg: float, tol: float = 1e-10,
                  block: int = BLOCK) -> DataFrame:
    """``(group, feature_idx, weight, n_rows)``: the minimiser of mean loss + penalty over each group's rows.

    ``rows`` have ``target``, ``features`` and the column ``group``; rows without a group are left out.
    """
    spark, kind = rows.sparkSession, rows.schema[group].dataType.simpleString()
    stored = stable_copy(rows.select(F.col(group).alias("of"), "target", "features").where("of is not null"))
    large = stored.groupBy("of").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block).orderBy("of").collect()
    numbers = spark.createDataFrame([(r["of"], i) for i, r in enumerate(large)], f"of {kind}, part int")
    small = stored.join(numbers, "of", "left_anti") if large else stored
    fitted = small.groupBy("of").applyInArrow(_small_groups(loss, penalty, reg, width, tol),
                                              f"of {kind}, feature_idx int, weight double, n_rows long")
    if large:
        ws = _large_groups(stable_copy(stored.join(numbers, "of")), len(large), loss, penalty, reg, width, tol)
        fitted = fitted.unionByName(spark.createDataFrame(
            [(r["of"], j, float(w), r["n"]) for r, own in zip(large, ws) for j, w in enumerate(own)], fitted.schema))
    return fitted.withColumnRenamed("of", group)
