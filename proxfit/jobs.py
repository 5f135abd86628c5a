"""Ready-made jobs over a folder of the standard tables.

Each job takes a Spark session and the folder holding ``examples``, ``sparse_examples``,
``start_weights``, ``feature_catalog`` and ``fit_settings`` (one Parquet file each) and returns
a DataFrame. They are the everyday uses of the library: checking and cleaning feeds, loading
stored models, scoring, evaluating a model's loss and gradient, and training with the
accelerated proximal method under its many settings. Result tables that a job writes go under
the session's output folder (see :func:`proxfit.sources.storage.output_root`).
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxfit.functions.losses import LeastSquares, Logistic, MarginLoss, Multinomial
from proxfit.functions.penalties import L1, L2, NonNegative, NoPenalty, Penalty
from proxfit.ml import ProximalTrainer
from proxfit.operators import scoring
from proxfit.operators.passes import loss_gradient_columns
from proxfit.plans import batch, compare, sweeps
from proxfit.plans.newton import fit_newton
from proxfit.plans.resume import StateStore
from proxfit.plans.solver import fit
from proxfit.plans.training import (
    GRADE_CLASSES,
    SPARSE_WEIGHTS,
    Tables,
    default_options,
    dense_pass,
    run_dense,
    run_setting,
    run_sparse,
    setting_parts,
    sparse_pass,
)
from proxfit.sources import examples as ex
from proxfit.sources import models as md
from proxfit.sources import settings as st
from proxfit.sources import sparse as sp
from proxfit.sources.storage import new_run_dir, output_root
from proxfit.streaming.refresh import refresh_model

log = logging.getLogger(__name__)

WEIGHTS_SCHEMA = "feature_idx int, weight double"


def _weights(spark: SparkSession, w: np.ndarray) -> DataFrame:
    return md.weights_frame(spark, w).select("feature_idx", "weight")


# ---------------------------------------------------------------- feeds and tables


def validate_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per problem, the examples that cannot be used for training."""
    return ex.validate_examples(Tables(spark, folder).examples())


def quarantine_examples(spark: SparkSession, folder: str, target: str = "label") -> DataFrame:
    """Set aside the examples unusable for ``target``, each with its first reason.

    The rejected rows are written whole to a quarantine table; the counts per reason are
    logged, and the returned ``(example_id, reason)`` rows are read back from that table.
    """
    rejected = ex.quarantine_examples(Tables(spark, folder).examples(), target)
    path = new_run_dir(spark, f"quarantine/target={target}")
    counts = ex.write_quarantine(rejected, path)
    log.info("quarantined for %s: %s", target, {r["reason"]: r["n_rows"] for r in counts.collect()})
    return spark.read.parquet(path).select("example_id", "reason")


def training_table(spark: SparkSession, folder: str, target: str = "label") -> DataFrame:
    """Clean labelled rows for ``target`` with the intercept feature in front, stored for reuse.

    Rejected rows go whole to a quarantine table; an empty result raises with the counts.
    """
    path = new_run_dir(spark, f"quarantine/target={target}")
    return ex.training_table(Tables(spark, folder).examples(), target, quarantine_path=path)


def training_snapshot(
    spark: SparkSession, folder: str, target: str = "label", cutoff: str = "2026-05-01 00:00:00"
) -> DataFrame:
    """The training rows as known at ``cutoff``, written as a table named by the cutoff."""
    rows = ex.training_snapshot(Tables(spark, folder).examples(), cutoff, target)
    path = ex.write_snapshot(rows, new_run_dir(spark, f"snapshots/target={target}"), cutoff)
    return spark.read.parquet(path).select("example_id", "target", "features", "ingested_at")


def sparse_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sparse labelled rows over 200,001 positions, intercept at 0, stored for reuse."""
    path = new_run_dir(spark, "quarantine/sparse")
    return sp.sparse_training_table(Tables(spark, folder).sparse_examples(), quarantine_path=path)


def with_intercept(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct examples with usable features, the constant 1.0 prepended."""
    return ex.intercept_rows(Tables(spark, folder).examples())


def load_start_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Stored models as complete weight vectors; invalid models are reported and left out."""
    models = Tables(spark, folder).start_weights()
    for r in md.model_problems(models).where(F.size("reasons") > 0).collect():
        log.warning("model %s is invalid: %s", r["model_id"], ", ".join(r["reasons"]))
    return md.load_start_weights(models)


def validate_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Every named training configuration with the rules it breaks."""
    t = Tables(spark, folder)
    return st.validate_settings(t.fit_settings(), t.start_weights())


# ---------------------------------------------------------------- evaluating a model


def loss_gradient(spark: SparkSession, folder: str, loss: str = "logistic", model_id: str = "binary_prior_v3") -> DataFrame:
    """Mean loss and mean gradient over the training rows at a stored model, in one scan.

    ``logistic`` uses the binary label, ``least_squares`` the amount.
    """
    if loss not in ("logistic", "least_squares"):
        raise ValueError(f"unknown loss {loss!r}; expected logistic or least_squares")
    t = Tables(spark, folder)
    target = "label" if loss == "logistic" else "amount"
    w = t.model(model_id)
    rows = ex.clean_rows(t.examples(), target)
    return loss_gradient_columns(rows, w, Logistic() if loss == "logistic" else LeastSquares())


def multiclass_loss_gradient(spark: SparkSession, folder: str, model_id: str = "grade_prior_v2") -> DataFrame:
    """Mean three-class logistic loss and its gradient over the grade rows at a stored model."""
    t = Tables(spark, folder)
    w = t.model(model_id, classes=(1, 2))
    rows = ex.clean_rows(t.examples(), "grade")
    return loss_gradient_columns(rows, w, Multinomial(GRADE_CLASSES))


def sparse_loss_gradient(spark: SparkSession, folder: str, model_id: str = "sparse_prior_v1") -> DataFrame:
    """Mean logistic loss and dense mean gradient over the sparse rows at a sparse stored model.

    One pass over the stored sparse rows; rows stay sparse and the gradient is merged from
    per-partition partials.
    """
    t = Tables(spark, folder)
    w = t.model(model_id, SPARSE_WEIGHTS)
    rows = sp.sparse_training_table(t.sparse_examples())
    try:
        f, g, n = sparse_pass(rows).evaluate(w, Logistic())
    finally:
        rows.unpersist()
    frame = md.weights_frame(spark, g).select("feature_idx", F.col("weight").alias("gradient"))
    return frame.select("feature_idx", "gradient", F.lit(float(f)).alias("mean_loss"),
                        F.lit(int(n)).cast("bigint").alias("n_rows"))


def objective(
    spark: SparkSession,
    folder: str,
    penalty: str = "l2",
    reg: float = 0.2,
    model_id: str = "binary_prior_v3",
) -> DataFrame:
    """Mean logistic loss plus penalty at a stored model over the whole training table."""
    t = Tables(spark, folder)
    w = t.model(model_id)
    rows = ex.clean_rows(t.examples(), "label")
    pen = {"l2": L2(), "l2_explicit": L2(), "l1": L1(), "none": NoPenalty()}[penalty]
    return scoring.objective_frame(rows, w, Logistic(), pen, reg)


def kkt_residual(spark: SparkSession, folder: str, model_id: str = "binary_prior_v3", reg: float = 0.01) -> DataFrame:
    """How far a stored model is from optimal for L1-penalised logistic regression, per weight."""
    t = Tables(spark, folder)
    w = t.model(model_id)
    return scoring.kkt_residual(ex.clean_rows(t.examples(), "label"), w, reg)


def score_examples(spark: SparkSession, folder: str, model_id: str = "binary_prior_v3") -> DataFrame:
    """Margin and probability of a stored binary model for every example with usable features.

    The scores are written to a table and read back from it.
    """
    t = Tables(spark, folder)
    w = t.model(model_id)
    scored = scoring.score_dense(ex.intercept_rows(t.examples()), w).select("example_id", "margin", "probability")
    path = new_run_dir(spark, f"scores/model_id={model_id}")
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def score_sparse_examples(spark: SparkSession, folder: str, model_id: str = "sparse_prior_v1") -> DataFrame:
    """Margin and probability of a sparse stored model for every sparse example with a usable vector."""
    t = Tables(spark, folder)
    w = t.model(model_id, SPARSE_WEIGHTS)
    return scoring.score_sparse(sp.sparse_rows(t.sparse_examples(), check_label=False), w)


def score_multiclass(spark: SparkSession, folder: str, model_id: str = "grade_prior_v2") -> DataFrame:
    """Class probabilities and predicted class of the stored three-class model."""
    t = Tables(spark, folder)
    w = t.model(model_id, classes=(1, 2))
    scored = scoring.score_multiclass(ex.intercept_rows(t.examples()), w, GRADE_CLASSES)
    return scored.select("example_id", "predicted_class", "p0", "p1", "p2")


# ---------------------------------------------------------------- model families


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised logistic regression of the binary label."""
    run = run_dense(Tables(spark, folder), "label", Logistic(), NoPenalty(),
                    default_options(tol=1e-10, max_iter=5000, restart="composite"), job="fit_logistic")
    return _weights(spark, run.result.weights)


def fit_l2(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge logistic regression, λ = 0.2, intercept penalised, run to convergence."""
    run = run_dense(Tables(spark, folder), "label", Logistic(), L2(),
                    default_options(reg=0.2, tol=1e-10, max_iter=5000, restart="composite"), job="fit_l2")
    return _weights(spark, run.result.weights)


def fit_l2_explicit(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge applied as an explicit shrink step (setting ridge_explicit)."""
    return _weights(spark, run_setting(Tables(spark, folder), "ridge_explicit", job="fit_l2_explicit").result.weights)


def fit_l1(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse logistic model with an L1 penalty (setting lasso_binary)."""
    return _weights(spark, run_setting(Tables(spark, folder), "lasso_binary", job="fit_l1", restart="composite").result.weights)


def fit_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge linear regression of amount, λ = 0.1, intercept penalised."""
    run = run_dense(Tables(spark, folder), "amount", LeastSquares(), L2(),
                    default_options(reg=0.1, tol=1e-12, max_iter=5000, restart="composite"), job="fit_least_squares")
    return _weights(spark, run.result.weights)


def fit_lasso_regression(spark: SparkSession, folder: str) -> DataFrame:
    """L1-penalised least squares of amount, λ = 0.5."""
    run = run_dense(Tables(spark, folder), "amount", LeastSquares(), L1(),
                    default_options(reg=0.5, tol=1e-10, max_iter=5000, restart="composite"), job="fit_lasso_regression")
    return _weights(spark, run.result.weights)


def fit_hinge(spark: SparkSession, folder: str) -> DataFrame:
    """Linear support vector machine with ridge penalty, fixed steps (setting svm)."""
    return _weights(spark, run_setting(Tables(spark, folder), "svm", job="fit_hinge").result.weights)


def fit_multinomial(spark: SparkSession, folder: str) -> DataFrame:
    """Three-class ridge logistic regression of grade, warm-started (setting grade_ridge)."""
    run = run_setting(Tables(spark, folder), "grade_ridge", job="fit_multinomial", smooth=True)
    return md.weights_frame(spark, run.result.weights, 2, 1)


def fit_sparse_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge logistic model over 200,001 weights on sparse rows, λ = 0.01."""
    run = run_sparse(Tables(spark, folder), Logistic(), L2(), default_options(reg=0.01, tol=1e-9, max_iter=5000),
                     job="fit_sparse_features", smooth=True)
    return _weights(spark, run.result.weights)


def fit_wide_features(spark: SparkSession, folder: str) -> DataFrame:
    """One training iteration over 200,001 weights from a stored sparse model.

    The weights reach executors as a broadcast, so the serialised task does not grow with
    the number of weights.
    """
    t = Tables(spark, folder)
    start = t.model("sparse_prior_v1", SPARSE_WEIGHTS)
    run = run_sparse(t, Logistic(), L2(), default_options(reg=1.0, tol=1e-12, max_iter=1), start,
                     job="fit_wide_features")
    return _weights(spark, run.result.weights)


def fit_sparse_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """L1 logistic model on the sparse rows, λ = 0.002; only the non-zero weights are returned."""
    rows = sp.sparse_training_table(Tables(spark, folder).sparse_examples())
    try:
        result = fit_newton(sparse_pass(rows), Logistic(), L1(), 0.002)
    finally:
        rows.unpersist()
    result.write(spark, new_run_dir(spark, "fit_sparse_lasso"))
    return _weights(spark, result.weights).where(F.col("weight") != 0.0)


# ---------------------------------------------------------------- the solver and its options


def _history(spark, result, *cols):
    return result.history_frame(spark).select(*cols)


def fit_accelerated(spark: SparkSession, folder: str) -> DataFrame:
    """Default training run (setting default): logistic, tolerance 1e-4, at most 100 iterations."""
    return _weights(spark, run_setting(Tables(spark, folder), "default", job="fit_accelerated").result.weights)


def fit_fixed_step(spark: SparkSession, folder: str) -> DataFrame:
    """Line search off and constant curvature: one fixed step per iteration (setting fixed_step)."""
    run = run_setting(Tables(spark, folder), "fixed_step", job="fit_fixed_step")
    return _history(spark, run.result, "iteration", "objective", "lipschitz", "trials")


def fit_line_search(spark: SparkSession, folder: str) -> DataFrame:
    """Step sizes found from the data by backtracking line search (setting line_search)."""
    run = run_setting(Tables(spark, folder), "line_search", job="fit_line_search")
    return _history(spark, run.result, "iteration", "objective", "lipschitz", "trials")


def fit_high_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge least squares to near machine precision, where the curvature test switches form."""
    run = run_dense(Tables(spark, folder), "amount", LeastSquares(), L2(),
                    default_options(reg=0.1, tol=1e-13, max_iter=2000), job="fit_high_precision")
    return _weights(spark, run.result.weights)


def fit_bounded_curvature(spark: SparkSession, folder: str) -> DataFrame:
    """Line search under a known curvature bound of 8 (setting bounded)."""
    run = run_setting(Tables(spark, folder), "bounded", job="fit_bounded_curvature")
    return _history(spark, run.result, "iteration", "objective", "lipschitz", "trials")


def fit_adaptive_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Momentum dropped after each uphill move (setting no_restart with restarts on)."""
    run = run_setting(Tables(spark, folder), "no_restart", job="fit_adaptive_restart", restart=True)
    return _history(spark, run.result, "iteration", "objective", "restarted")


def fit_no_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Momentum kept through uphill moves (setting no_restart)."""
    run = run_setting(Tables(spark, folder), "no_restart", job="fit_no_restart")
    return _history(spark, run.result, "iteration", "objective", "restarted")


def fit_early_stop(spark: SparkSession, folder: str, tol: float = 0.1, max_iter: int = 1000) -> DataFrame:
    """Stop on a small relative weight change or at the cap, and say which."""
    run = run_dense(Tables(spark, folder), "label", Logistic(), L2(),
                    default_options(tol=tol, max_iter=max_iter), job="fit_early_stop")
    r = run.result
    return spark.createDataFrame([(r.iterations, r.stop_reason, float(r.objective))],
                                 "iterations int, stop_reason string, objective double")


def fit_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge logistic training continued from a stored model (setting ridge_t2)."""
    return _weights(spark, run_setting(Tables(spark, folder), "ridge_t2", job="fit_warm_start").result.weights)


def loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Penalised objective after each iteration of the ridge_t2 run."""
    run = run_setting(Tables(spark, folder), "ridge_t2", job="loss_history")
    return _history(spark, run.result, "iteration", "objective")


def fit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the default run: rows, iterations, passes, objective, stop reason."""
    return run_setting(Tables(spark, folder), "default", job="fit_summary").result.summary_frame(spark)


def fit_nonfinite_guard(spark: SparkSession, folder: str) -> DataFrame:
    """A run whose loss is infinite at the start stops cleanly and returns the start."""
    r = run_setting(Tables(spark, folder), "huge_start", job="fit_nonfinite_guard").result
    return _weights(spark, r.weights).withColumn("stop_reason", F.lit(r.stop_reason))


# ---------------------------------------------------------------- extension points


def huber_rows(m: np.ndarray, b: np.ndarray, delta: float = 5.0):
    """A user's per-row Huber loss of the margin: value and slope, vectorised with NumPy."""
    r = m - b
    inside = np.abs(r) <= delta
    value = np.where(inside, 0.5 * r * r, delta * (np.abs(r) - 0.5 * delta))
    slope = np.where(inside, r, delta * np.sign(r))
    return value, slope


def fit_custom_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Train with a user-supplied per-row loss (Huber, δ = 5) on amount (setting huber_amount)."""
    t = Tables(spark, folder)
    setting = t.setting("huber_amount")
    _, penalty, options, start = setting_parts(t, setting)
    run = run_dense(t, setting.target, MarginLoss(huber_rows, name="huber_user"), penalty, options, start,
                    job="fit_custom_loss")
    return _weights(spark, run.result.weights)


class CatalogBounds(Penalty):
    """A user's constraint given by its proximity operator: each weight is moved into the catalog's bounds."""

    def __init__(self, catalog):
        self.catalog = catalog

    def prox(self, v, step, reg):
        return np.clip(v, self.catalog.lower, self.catalog.upper)

    def value(self, w, reg):
        return 0.0


def fit_custom_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of amount within the feature catalog's per-weight bounds (setting box_amount)."""
    t = Tables(spark, folder)
    setting = t.setting("box_amount")
    run = run_dense(t, setting.target, LeastSquares(), CatalogBounds(t.catalog()),
                    setting.fit_options() | {"restart": "composite"}, job="fit_custom_penalty")
    return _weights(spark, run.result.weights)


def fit_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of amount with every weight constrained to be non-negative."""
    run = run_dense(Tables(spark, folder), "amount", LeastSquares(), NonNegative(),
                    default_options(tol=1e-10, max_iter=5000, restart="composite"), job="fit_nonnegative")
    return _weights(spark, run.result.weights)


def fit_unpenalized_intercept(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge logistic regression leaving unpenalised the positions the catalog marks so."""
    t = Tables(spark, folder)
    run = run_dense(t, "label", Logistic(), L2(t.catalog().penalized),
                    default_options(reg=0.2, tol=1e-10, max_iter=5000, restart="composite"), job="fit_unpenalized_intercept")
    return _weights(spark, run.result.weights)


# ---------------------------------------------------------------- workflows


def estimator(spark: SparkSession, folder: str) -> DataFrame:
    """A ``pyspark.ml`` trainer configured with setting ridge_t2 and fitted on the label rows."""
    t = Tables(spark, folder)
    s = t.setting("ridge_t2")
    trainer = ProximalTrainer(
        labelCol="target", loss=s.loss, penalty=s.penalty, reg=s.reg, tol=s.tol, maxIter=s.max_iter,
        lipschitzInit=s.lipschitz_init, lipschitzMax=s.lipschitz_max, backtrack=s.backtrack,
        lipschitzDecay=s.lipschitz_decay, restart=s.restart,
    ).setInitialWeights(t.model(s.start_model))
    rows = ex.clean_rows(t.examples(), s.target)
    model = trainer.fit(rows)
    return _weights(spark, model.weights_array())


def compare_to_gradient_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Ten accelerated iterations against fifty of plain descent on the same stored rows."""
    t = Tables(spark, folder)
    rows = ex.training_table(t.examples(), "label")
    try:
        data = dense_pass(rows)
        acc = fit(data, Logistic(), NoPenalty(), **default_options(tol=1e-12, max_iter=10))
        w_gd, f_gd = compare.gradient_descent(data, Logistic(), np.zeros(data.width), 50)
    finally:
        rows.unpersist()
    pdf = {
        "feature_idx": np.arange(len(w_gd), dtype="int32"),
        "weight_accelerated": acc.weights,
        "weight_descent": w_gd,
    }
    import pandas as pd

    frame = spark.createDataFrame(pd.DataFrame(pdf), "feature_idx int, weight_accelerated double, weight_descent double")
    return frame.select("*", F.lit(float(acc.objective)).alias("objective_accelerated"),
                        F.lit(float(f_gd)).alias("objective_descent"))


def batch_fit_settings(spark: SparkSession, folder: str) -> DataFrame:
    """One training run per valid named setting; invalid settings are marked, not trained."""
    return batch.batch_fit_settings(Tables(spark, folder))


REGULARIZATION_PATH = (0.1, 0.05, 0.02, 0.01, 0.005, 0.002, 0.001)


def regularization_path(spark: SparkSession, folder: str, regs=REGULARIZATION_PATH) -> DataFrame:
    """L1 logistic fits over decreasing penalty strengths, each warm-started from the last."""
    rows = ex.training_table(Tables(spark, folder).examples(), "label")
    try:
        path = sweeps.regularization_path(dense_pass(rows), Logistic(), regs, L1(), method=fit_newton, tol=1e-9,
                                          max_scans=2000)
    finally:
        rows.unpersist()
    import pandas as pd

    parts = [
        pd.DataFrame({"reg": reg, "feature_idx": np.arange(len(r.weights), dtype="int32"), "weight": r.weights})
        for reg, r in path
    ]
    return spark.createDataFrame(pd.concat(parts, ignore_index=True), "reg double, feature_idx int, weight double")


def tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Iterations and accuracy of three stopping tolerances on the same logistic fit."""
    rows = ex.training_table(Tables(spark, folder).examples(), "label")
    try:
        runs = sweeps.tolerance_sweep(dense_pass(rows), Logistic(), L2(), 0.0)
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(name, r.iterations, r.stop_reason, float(rel)) for name, r, rel in runs],
        "run string, iterations int, stop_reason string, rel_diff_a double",
    )


def resume_fit(spark: SparkSession, folder: str, stop_after: int = 40) -> DataFrame:
    """A run stopped after ``stop_after`` iterations and resumed from its saved state.

    The state is saved after every iteration; the resumed run continues from the last saved
    one, and the whole history equals that of one uninterrupted run.
    """
    t = Tables(spark, folder)
    setting = t.setting("lasso_binary")
    loss, penalty, options, start = setting_parts(t, setting)
    store = StateStore(spark, new_run_dir(spark, "resume_fit/state"))
    rows = ex.training_table(t.examples(), setting.target)
    try:
        data = dense_pass(rows)
        first = dict(options, max_iter=min(stop_after, options["max_iter"]))
        fit(data, loss, penalty, initial_weights=start, on_iteration=store.save, **first)
        saved = store.latest()
        result = fit(data, loss, penalty, initial_weights=start, state=saved, on_iteration=store.save, **options)
    finally:
        rows.unpersist()
    return _history(spark, result, "iteration", "objective")


def save_load_model(spark: SparkSession, folder: str, model_id: str = "ridge_t2_fit") -> DataFrame:
    """Fit setting ridge_t2, save it in start_weights layout and read it back.

    Saving a model id again supersedes the earlier version: readers of the model table see
    only the latest version of each model.
    """
    w = run_setting(Tables(spark, folder), "ridge_t2").result.weights
    table = f"{output_root(spark)}/models"
    md.save_model(spark, table, model_id, w)
    return md.read_model(spark, table, model_id).select("model_id", "feature_idx", "weight")


def refit_new_rows(spark: SparkSession, folder: str, cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    """Refresh the ridge logistic model when late and new rows arrive, warm-started from a snapshot fit."""
    t = Tables(spark, folder)
    options = default_options(reg=0.2, tol=1e-10, max_iter=5000, restart="composite")
    refreshed = refresh_model(t.examples(), "label", cutoff, Logistic(), L2(), options,
                              model_table=f"{output_root(spark)}/models", model_id="ridge_snapshot")
    return _weights(spark, refreshed.result.weights).select(
        "*",
        F.lit(refreshed.snapshot_rows).cast("bigint").alias("snapshot_rows"),
        F.lit(refreshed.all_rows).cast("bigint").alias("all_rows"),
    )
