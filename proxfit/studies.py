"""Larger jobs over a folder of the standard tables: many models at once, model choice, backtests and reports.

Like those of :mod:`proxfit.jobs`, each takes a Spark session and the folder, and returns a DataFrame.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxfit.functions.losses import LeastSquares, Logistic, MarginLoss, Multinomial
from proxfit.functions.penalties import L1, L2, Box, NoPenalty, Penalty
from proxfit.jobs import huber_rows
from proxfit.ml import ProximalTrainer, Standardizer
from proxfit.operators import scoring
from proxfit.operators.curvature import second_order
from proxfit.operators.passes import Pass
from proxfit.operators.ranks import numbered
from proxfit.plans import accounts, backtest, moments
from proxfit.plans.newton import Problem, fit_newton, fit_side_by_side
from proxfit.plans.training import GRADE_CLASSES, SPARSE_WEIGHTS, Tables, dense_pass, run_setting, sparse_pass
from proxfit.sources import examples as ex
from proxfit.sources import models as md
from proxfit.sources import sparse as sp
from proxfit.sources.settings import DENSE_WEIGHTS
from proxfit.sources.storage import new_run_dir, output_root, stable_copy


def fit_newton_logistic(spark: SparkSession, folder: str, reg: float = 0.2) -> DataFrame:
    """Ridge and unpenalised logistic regression by Newton steps: the same minimisers in a handful of scans.

    ``(model, feature_idx, weight, scans)``; ``scans`` is how often the stored rows were read for both models.
    """
    rows = ex.training_table(Tables(spark, folder).examples(), "label")
    try:
        fits = fit_side_by_side(dense_pass(rows), Logistic(), [Problem("none"), Problem("l2", reg)])
    finally:
        rows.unpersist()
    found = [(name, j, float(w), r.passes) for name, r in zip(("logistic", "l2"), fits) for j, w in enumerate(r.weights)]
    return spark.createDataFrame(found, "model string, feature_idx int, weight double, scans int")


def fit_active_set(spark: SparkSession, folder: str, reg: float = 0.002) -> DataFrame:
    """L1 logistic model of the sparse rows, fitted on the few positions that can be non-zero.

    ``(feature_idx, weight, scans)`` of the non-zero weights.
    """
    rows = sp.sparse_training_table(Tables(spark, folder).sparse_examples())
    try:
        result = fit_newton(sparse_pass(rows), Logistic(), L1(), reg)
    finally:
        rows.unpersist()
    kept = np.flatnonzero(result.weights)
    return spark.createDataFrame([(int(j), float(result.weights[j]), result.passes) for j in kept],
                                 "feature_idx int, weight double, scans int")


def coefficient_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each weight of the unpenalised logistic model with its standard error, z value and 95 % confidence interval.

    The errors come from the inverse of the information matrix. Raises when it has none, as with a constant or
    repeated feature.
    """
    rows = ex.training_table(Tables(spark, folder).examples(), "label")
    try:
        data = dense_pass(rows)
        result = fit_newton(data, Logistic(), NoPenalty(), tol=1e-11)
        point = second_order(data, Logistic(), [result.weights])[0]
    finally:
        rows.unpersist()
    if result.stop_reason != "converged":
        raise ValueError("the labels can be told apart without error, so the weights have no finite optimum")
    information = point.hessian * point.n
    scale = np.sqrt(np.diag(information))
    if not scale.all() or np.linalg.cond(information / np.outer(scale, scale)) > 1e12:
        raise ValueError("the information matrix has no inverse: a feature is constant or a combination of others")
    error = np.sqrt(np.diag(np.linalg.inv(information / np.outer(scale, scale)))) / scale
    return spark.createDataFrame(
        [(j, float(w), float(e), float(w / e), float(w - 1.959964 * e), float(w + 1.959964 * e))
         for j, (w, e) in enumerate(zip(result.weights, error))],
        "feature_idx int, weight double, std_error double, z_value double, lower_95 double, upper_95 double")


def fit_per_account(spark: SparkSession, folder: str, reg: float = 0.1, block: int = accounts.BLOCK) -> DataFrame:
    """A ridge logistic model for every account, from its own training rows."""
    rows = ex.clean_rows(Tables(spark, folder).examples(), "label", "account_id")
    return accounts.fit_per_group(rows, "account_id", DENSE_WEIGHTS, Logistic(), L2(), reg, block=block)


def backtest_monthly(spark: SparkSession, folder: str, reg: float = 0.01) -> DataFrame:
    """How well a monthly retrained ridge logistic model would have predicted each following month."""
    rows = ex.clean_rows(Tables(spark, folder).examples(), "label", "observed_at")
    return backtest.backtest_monthly(rows, DENSE_WEIGHTS, reg)


def fit_from_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge, lasso and bounded spend models after each month, from stored moments and that month's new rows."""
    t = Tables(spark, folder)
    catalog = t.catalog()
    rows = ex.clean_rows(t.examples(), "amount").where(F.abs("target") < float("inf"))
    month = F.date_format(backtest.utc_date("ingested_at"), "yyyy-MM")
    stored = moments.add_moments(rows, month, DENSE_WEIGHTS, new_run_dir(spark, "moments"))
    found = moments.fit_from_moments(stored, DENSE_WEIGHTS, {
        "ridge": (L2(), 0.1), "lasso": (L1(), 0.5), "bounded": (Box(catalog.lower, catalog.upper), 0.0)})
    return spark.createDataFrame(found, "month string, feature_idx int, ridge double, lasso double, bounded double, n_rows long")


PENALTY_STRENGTHS = (0.02, 0.01, 0.005, 0.003)


def choose_penalty_strength(spark: SparkSession, folder: str, regs=PENALTY_STRENGTHS, folds: int = 5) -> DataFrame:
    """Held-out loss of the sparse L1 model for each penalty strength, and the strength that wins.

    The models of all strengths and folds are fitted side by side, so that each scan serves them all. The winner is
    then refitted on all rows and saved as model ``sparse_chosen``.
    """
    rows = sp.sparse_training_table(Tables(spark, folder).sparse_examples())
    try:
        data = sparse_pass(rows.withColumn("part", F.pmod("example_id", F.lit(folds)).cast("int")))
        there = {r[0] for r in data.rows.select("part").distinct().collect()}
        every = np.arange(folds)
        tried = [(reg, k) for reg in regs for k in every if k in there and there - {k}]
        fits = fit_side_by_side(data, Logistic(), [Problem(L1(), reg, every != k) for reg, k in tried])
        none = [np.zeros(0, int) for _ in tried]
        points = second_order(data, Logistic(), [f.weights for f in fits], none, [every == k for _, k in tried])
        total, n = dict.fromkeys(regs, 0.0), dict.fromkeys(regs, 0)
        for (reg, _), p in zip(tried, points):
            total[reg], n[reg] = total[reg] + p.loss * p.n, n[reg] + p.n
        losses = {reg: total[reg] / n[reg] for reg in regs}
        best = min(regs, key=lambda reg: (losses[reg], -reg))
        final = fit_newton(data, Logistic(), L1(), best)
    finally:
        rows.unpersist()
    md.save_model(spark, f"{output_root(spark)}/models", "sparse_chosen", final.weights)
    return spark.createDataFrame([(reg, losses[reg], reg == best) for reg in regs], "reg double, heldout_loss double, chosen boolean")


# ---------------------------------------------------------------- models as workflow stages

FEEDS = ("web", "app_ios", "app_android", "partner_feed", "batch_import")


def feed_numbers(rows: DataFrame, source: str = "source") -> DataFrame:
    """``rows`` of known feeds with ``feed``, the place in FEEDS. Case, outer white space and full-width letters don't matter."""
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plain = batch["spelled"].map(lambda s: unicodedata.normalize("NFKC", s).strip().lower())
            yield batch.assign(feed=plain.map({f: i for i, f in enumerate(FEEDS)}))[plain.isin(FEEDS)].astype({"feed": "int32"})

    spelled = rows.select(F.col(source).alias("spelled")).dropna().distinct().mapInPandas(name, "spelled string, feed int")
    return rows.join(spelled, F.col(source) == F.col("spelled")).drop("spelled")


def feed_rows(examples: DataFrame) -> DataFrame:
    """``(example_id, account_id, feed, features, place)``: usable rows of known feeds; ``place`` numbers their accounts."""
    rows = stable_copy(feed_numbers(ex.distinct_examples(examples).where(ex.usable_features()).select(
        "example_id", "account_id", "source", ex.with_intercept(F.col("features")).alias("features"))).drop("source"))
    return rows.join(numbered(rows.select("account_id").distinct(), "account_id"), "account_id")


def fit_feed_choice(spark: SparkSession, folder: str, reg: float = 0.01) -> DataFrame:
    """Which feed an observation comes through: a five-class ridge model of its features and its account.

    Every account is a 0/1 indicator, so the rows are sparse vectors.
    """
    rows = stable_copy(feed_rows(Tables(spark, folder).examples()).withColumn("values", array_to_vector("features")))
    stages = [OneHotEncoder(inputCol="place", outputCol="account", dropLast=False),
              VectorAssembler(inputCols=["values", "account"], outputCol="inputs"),
              ProximalTrainer(labelCol="feed", featuresCol="inputs", loss=Multinomial(len(FEEDS)), penalty="l2", reg=reg,
                              tol=1e-9, maxIter=5000, solver="quasi_newton")]
    model = Pipeline(stages=stages).fit(rows).stages[-1]
    ws = model.weights_array().reshape(len(FEEDS) - 1, -1)
    width = ws.shape[1]
    table = spark.createDataFrame(pd.DataFrame({
        "source": np.repeat(FEEDS[1:], width), "feature_idx": np.tile(np.arange(width, dtype="int32"), len(ws)), "weight": ws.ravel()}),
        "source string, feature_idx int, weight double")
    owners = rows.select((F.col("place") + DENSE_WEIGHTS).cast("int").alias("feature_idx"), "account_id").distinct()
    return table.join(owners, "feature_idx", "left").select("source", "feature_idx", "account_id", "weight")


class HalfLasso(Penalty):
    """A user's penalty: half lasso, half ridge, ``λ·Σ(|w|/2 + w²/4)`` over the penalised positions."""

    def __init__(self, penalized: np.ndarray):
        self.penalized = np.asarray(penalized, dtype=float)

    def prox(self, v, step, reg):
        half = step * reg * self.penalized / 2
        return np.sign(v) * np.maximum(np.abs(v) - half, 0.0) / (1 + half)

    def value(self, w, reg):
        return reg * float(np.sum(self.penalized * (np.abs(w) / 2 + w * w / 4)))


def fit_spend_workflow(spark: SparkSession, folder: str, reg: float = 0.5) -> DataFrame:
    """A robust, sparse spend model on standardised features, with the user's own loss and penalty.

    The fitted workflow is saved, and the weights are those of the one read back: ``weight`` for standardised
    features and ``raw_weight`` for features as they are delivered.
    """
    t = Tables(spark, folder)
    catalog = t.catalog()
    trainer = ProximalTrainer(labelCol="target", featuresCol="scaled", loss=MarginLoss(huber_rows, name="huber_user"),
                              penalty=HalfLasso(catalog.penalized), reg=reg, tol=1e-10, maxIter=5000, restart="composite")
    fitted = Pipeline(stages=[Standardizer("features", "scaled", unchanged=[0]), trainer]).fit(ex.clean_rows(t.examples(), "amount"))
    path = new_run_dir(spark, "spend_workflow")
    fitted.write().save(path)
    scales, model = PipelineModel.load(path).stages
    w, mean, sd = model.weights_array(), *(np.array(scales.getOrDefault(p)) for p in ("means", "deviations"))
    w[np.abs(w) < 1e-6] = 0.0
    raw = np.divide(w, sd, out=np.zeros_like(w), where=sd > 0)
    raw[0] = w[0] - raw[1:] @ mean[1:]
    raw[np.abs(raw) < 1e-6] = 0.0
    table = spark.createDataFrame([(j, float(a), float(b)) for j, (a, b) in enumerate(zip(w, raw))], "feature_idx int, weight double, raw_weight double")
    return table.join(t.feature_catalog().select("feature_idx", "feature_name"), "feature_idx").select(
        "feature_idx", "feature_name", "weight", "raw_weight")


# ---------------------------------------------------------------- checks and scores


def score_examples_at_fit(spark: SparkSession, folder: str, setting_id: str = "ridge_t2") -> DataFrame:
    """Score every usable example with a model just fitted by a named setting."""
    t = Tables(spark, folder)
    setting = t.setting(setting_id)
    w = run_setting(t, setting_id).result.weights
    rows = ex.intercept_rows(t.examples())
    if setting.loss == "multinomial":
        return scoring.score_multiclass(rows, w, GRADE_CLASSES).select("example_id", "predicted_class", "p0", "p1", "p2")
    scored = scoring.score_dense(rows, w)
    probability = F.col("probability") if setting.loss == "logistic" else F.lit(None).cast("double")
    return scored.select("example_id", "margin", probability.alias("probability"))


def sparse_kkt_residual(spark: SparkSession, folder: str, weights: np.ndarray | None = None, reg: float = 0.002,
                        zero_below: float = 0.0) -> DataFrame:
    """How far a sparse model (``sparse_prior_v1`` unless ``weights`` are given) is from optimal, position by position."""
    t = Tables(spark, folder)
    w = t.model("sparse_prior_v1", SPARSE_WEIGHTS) if weights is None else np.asarray(weights, dtype=float)
    rows = sp.sparse_training_table(t.sparse_examples())
    try:
        _, g, _ = sparse_pass(rows).evaluate(w, Logistic())
    finally:
        rows.unpersist()
    violation = np.where(np.abs(w) > zero_below, np.abs(g + reg * np.sign(w)), np.maximum(np.abs(g) - reg, 0.0))
    return spark.createDataFrame(pd.DataFrame({"feature_idx": np.arange(len(w), dtype="int32"), "weight": w, "gradient": g, "violation": violation}),
                                 "feature_idx int, weight double, gradient double, violation double")


def sparse_class_gradient(rows: DataFrame, weights: np.ndarray, n_classes: int) -> DataFrame:
    """Mean K-class logistic loss and gradient over sparse rows ``(target, indices, vals)`` at ``weights``, K − 1 blocks."""
    spark, width = rows.sparkSession, len(weights) // (n_classes - 1)
    loss, g, n = Pass(rows, "sparse", width).evaluate(weights, Multinomial(n_classes))
    frame = md.weights_frame(spark, g, n_classes - 1, 1)
    return frame.select("class_idx", "feature_idx", F.col("weight").alias("gradient"), F.lit(float(loss)).alias("mean_loss"),
                        F.lit(int(n)).cast("long").alias("n_rows"))


def sparse_multinomial_gradient(spark: SparkSession, folder: str, n_classes: int = 4) -> DataFrame:
    """Mean loss and gradient of the stored topic model over the sparse examples with a known topic."""
    t = Tables(spark, folder)
    topics = spark.read.parquet(t.path("sparse_topics")).where(F.col("topic").between(0, n_classes - 1)).dropDuplicates(["example_id"])
    rows = sp.sparse_rows(t.sparse_examples(), check_label=False).join(topics, "example_id").select(
        F.col("topic").cast("double").alias("target"), "indices", "vals")
    stored = spark.read.parquet(t.path("topic_weights")).where(F.col("class_idx").between(1, n_classes - 1)).toPandas()
    w = np.zeros((n_classes - 1, SPARSE_WEIGHTS))
    w[stored["class_idx"] - 1, stored["feature_idx"]] = stored["weight"]
    return sparse_class_gradient(rows, w.ravel(), n_classes)
