"""Least-squares models refreshed from stored moments, so that old rows are never read again.

A batch of rows enters a least-squares fit only through its row count and the sums of its products of features
and target. These sums add up, so each month's are stored once, and a refresh adds the stored ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxfit.functions.penalties import Penalty
from proxfit.plans.newton import quadratic_minimum


def moments(rows: DataFrame, batch: Column, width: int) -> DataFrame:
    """One row per ``batch``: ``n``, ``xx`` (sums of products of two features, row by row) and ``xy`` (with the target)."""
    a, y = F.col("features"), F.col("target")
    pairs = [F.sum(a[i] * a[j]) for i in range(width) for j in range(i, width)]
    return rows.groupBy(batch.alias("batch")).agg(F.count(F.lit(1)).alias("n"), F.array(*pairs).alias("xx"),
                                                  F.array(*[F.sum(a[i] * y) for i in range(width)]).alias("xy"))


def add_moments(rows: DataFrame, batch: Column, width: int, path: str) -> DataFrame:
    """Add the moments of batches that the table at ``path`` lacks, and return the whole table.

    Rows of batches that are stored already are filtered out before anything is summed.
    """
    spark = rows.sparkSession
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    if there.getFileSystem(spark._jsc.hadoopConfiguration()).exists(there):
        known = [r["batch"] for r in spark.read.parquet(path).select("batch").collect()]
        rows = rows.where(~batch.isin(known)) if known else rows
    moments(rows, batch, width).coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def fit_from_moments(stored: DataFrame, width: int, models: dict[str, tuple[Penalty, float]]) -> list[tuple]:
    """(batch, position, weight of each model, rows) after each batch, over all rows up to it in order of ``batch``."""
    out, h, c, n = [], np.zeros((width, width)), np.zeros(width), 0
    upper = np.triu_indices(width)
    starts = {name: np.zeros(width) for name in models}
    for row in stored.orderBy("batch").collect():  # one row for each batch
        new = np.zeros((width, width))
        new[upper] = row["xx"]
        h, c, n = h + new + np.triu(new, 1).T, c + row["xy"], n + row["n"]
        for name, (penalty, reg) in models.items():
            starts[name] = quadratic_minimum(h / n, c / n, penalty, reg, starts[name])
        out += [(row["batch"], j, *[float(starts[name][j]) for name in models], n) for j in range(width)]
    return out
