"""Backtests: models as they would have been trained at the start of each month, scored on what came after."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxfit.functions.losses import Logistic, dot_column
from proxfit.functions.penalties import L2
from proxfit.operators.passes import Pass
from proxfit.operators.ranks import numbered
from proxfit.plans.newton import Problem, fit_side_by_side
from proxfit.sources.storage import stable_copy


def utc_date(column: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(column) / 86_400).cast("int"))


def exact_auc(scored: DataFrame, group: str) -> DataFrame:
    """``(group, auc)`` of ``scored`` (group, target, margin): the share of pairs that are in order, equal margins counting half.

    Rows are counted per distinct margin first. The rows before a margin are then summed over ranges, never in one task.
    Null where a class is missing.
    """
    tied = scored.groupBy(group, "margin").agg(F.sum("target").alias("pos"), F.sum(1 - F.col("target")).alias("neg"))
    ranges = numbered(tied, "margin", within=group).withColumn("block", F.floor(F.col("place") / 4096))
    below = ranges.groupBy(group, "block").agg(F.sum("neg").alias("block_neg"))
    inside = Window.partitionBy(group, "block").orderBy("margin")
    blocks = below.withColumn("before", F.sum("block_neg").over(Window.partitionBy(group).orderBy("block")) - F.col("block_neg"))
    lower = F.col("before") + F.sum("neg").over(inside) - F.col("neg") / 2
    return ranges.join(blocks, [group, "block"]).withColumn("lower", lower).groupBy(group).agg(
        F.try_divide(F.sum(F.col("pos") * F.col("lower")), F.sum("pos") * F.sum("neg")).alias("auc"))


def backtest_monthly(rows: DataFrame, width: int, reg: float) -> DataFrame:
    """``(month, train_rows, test_rows, mean_loss, auc)`` for each UTC month in which rows were observed.

    ``rows`` have ``target``, ``features``, ``observed_at`` and ``ingested_at``. A month's ridge logistic model learns
    from rows ingested before it began; months without such rows are left out. All models are fitted side by side
    on one stored table, which each scan reads once.
    """
    spark = rows.sparkSession
    number = lambda c: (F.year(utc_date(c)) * 12 + F.month(utc_date(c)) - 1).cast("int")
    stored = stable_copy(rows.select("target", "features", number("observed_at").alias("month"), number("ingested_at").alias("known")))
    first = stored.agg(F.min("known")).first()[0]
    months = sorted(r[0] for r in stored.select("month").distinct().collect() if r[0] > first)
    data = Pass(stored.withColumn("part", F.col("known") - first), "dense", width)
    parts = np.arange((stored.agg(F.max("known")).first()[0] or 0) - first + 1)
    fits = fit_side_by_side(data, Logistic(), [Problem(L2(), reg, parts < m - first) for m in months])
    models = spark.createDataFrame([(m, f"{m // 12:04d}-{m % 12 + 1:02d}", f.n_rows, f.weights.tolist()) for m, f in zip(months, fits)],
                                   "month int, name string, train_rows long, weights array<double>")
    margin = dot_column(F.col("features"), F.col("weights"))
    scored = stored.join(F.broadcast(models), "month").select("month", "name", "train_rows", "target", margin.alias("margin"))
    loss, _ = Logistic().columns(F.col("margin"), F.col("target"))
    table = scored.groupBy("month", "name", "train_rows").agg(F.count(F.lit(1)).alias("test_rows"), F.avg(loss).alias("mean_loss"))
    return table.join(exact_auc(scored, "month"), "month", "left").select(
        F.col("name").alias("month"), "train_rows", "test_rows", "mean_loss", "auc")
