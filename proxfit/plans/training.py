"""Training runs over the standard tables: settings in, stored rows, fit, result tables out.

A run reads a named setting (or explicit options), checks it before any example is scanned,
builds and stores the training rows for the setting's target once, runs the solver, writes
weights, history and summary, and releases the stored rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from proxfit.functions.losses import Huber, Loss, Multinomial, get_loss
from proxfit.functions.penalties import L1, L2, Box, L2Explicit, NoPenalty, Penalty
from proxfit.operators.passes import Pass
from proxfit.plans.quasi import fit_smooth
from proxfit.plans.solver import FitResult, fit
from proxfit.sources.examples import clean_rows, fail_if_empty, read_examples, training_table
from proxfit.sources.models import model_vector, read_start_weights
from proxfit.sources.settings import (
    DENSE_WEIGHTS,
    FeatureCatalog,
    NamedSetting,
    load_feature_catalog,
    load_setting,
    read_feature_catalog,
    read_fit_settings,
)
from proxfit.sources.sparse import read_sparse_examples, sparse_training_table
from proxfit.sources.storage import new_run_dir

# Width of the Huber loss's quadratic zone used by named settings.
HUBER_DELTA = 5.0
# Classes of the three-class target.
GRADE_CLASSES = 3
# Weights of a sparse model: the intercept and 200,000 stored positions.
SPARSE_WEIGHTS = 200_001


class Tables:
    """The standard tables of one folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def examples(self) -> DataFrame:
        return read_examples(self.spark, self.path("examples"))

    def sparse_examples(self) -> DataFrame:
        return read_sparse_examples(self.spark, self.path("sparse_examples"))

    def start_weights(self) -> DataFrame:
        return read_start_weights(self.spark, self.path("start_weights"))

    def fit_settings(self) -> DataFrame:
        return read_fit_settings(self.spark, self.path("fit_settings"))

    def feature_catalog(self) -> DataFrame:
        return read_feature_catalog(self.spark, self.path("feature_catalog"))

    def catalog(self) -> FeatureCatalog:
        return load_feature_catalog(self.feature_catalog())

    def setting(self, setting_id: str) -> NamedSetting:
        """A named setting, refused with every broken rule before any example is read."""
        return load_setting(self.fit_settings(), self.start_weights(), setting_id)

    def model(self, model_id: str, n_features: int = DENSE_WEIGHTS, classes=(0,)) -> np.ndarray:
        return model_vector(self.start_weights(), model_id, n_features, classes)


def loss_for(name: str) -> Loss:
    """The loss object for a setting's loss name."""
    if name == "huber":
        return Huber(HUBER_DELTA)
    if name == "multinomial":
        return Multinomial(GRADE_CLASSES)
    return get_loss(name)


def penalty_for(name: str, catalog: FeatureCatalog | None = None) -> Penalty:
    """The penalty object for a setting's penalty name; ``box`` takes the catalog's bounds."""
    if name == "box":
        if catalog is None:
            raise ValueError("a box penalty needs the feature catalog's bounds")
        return Box(catalog.lower, catalog.upper)
    return {"none": NoPenalty, "l2": L2, "l2_explicit": L2Explicit, "l1": L1}[name]()


def classes_for(loss: Loss) -> tuple[int, ...]:
    """The class blocks a model for ``loss`` stores: 1..K−1 for multinomial, else 0."""
    if isinstance(loss, Multinomial):
        return tuple(range(1, loss.n_classes))
    return (0,)


@dataclass
class Run:
    """A finished run: its result, the rows it scanned and where its tables went."""

    result: FitResult
    n_rows: int
    location: str | None


def dense_pass(rows: DataFrame) -> Pass:
    """A pass over stored dense training rows ``(target, features)`` of 9 positions."""
    return Pass(rows, "dense", DENSE_WEIGHTS)


def sparse_pass(rows: DataFrame) -> Pass:
    """A pass over stored sparse training rows ``(label, indices, vals)`` of 200,001 positions."""
    return Pass(rows.withColumnRenamed("label", "target"), "sparse", SPARSE_WEIGHTS)


def run_on_rows(
    spark: SparkSession,
    data: Pass,
    loss: Loss,
    penalty: Penalty,
    options: dict,
    initial_weights=None,
    job: str | None = None,
    smooth: bool = False,
    **solver_args,
) -> Run:
    """Fit on an existing pass and, when ``job`` is named, write the result tables.

    With ``smooth`` the minimiser is found by quasi-Newton steps, which use only the options ``reg``, ``tol`` and ``max_iter``.
    """
    if smooth:
        options = {name: options[name] for name in ("reg", "tol", "max_iter")}
    result = (fit_smooth if smooth else fit)(data, loss, penalty, initial_weights=initial_weights,
                                             first_class=classes_for(loss)[0], **options, **solver_args)
    location = None
    if job is not None:
        location = new_run_dir(spark, job)
        result.write(spark, location)
    return Run(result, result.n_rows, location)


def run_dense(
    tables: Tables,
    target: str,
    loss: Loss,
    penalty: Penalty,
    options: dict,
    initial_weights=None,
    job: str | None = None,
    **solver_args,
) -> Run:
    """Store the training rows for ``target``, fit, write the result tables, release the rows.

    Rows that the fit reads only once are not stored.
    """
    data = dense_pass(clean_rows(tables.examples(), target))
    if data.reads_once(loss):
        fail_if_empty(data.condensed()[0], tables.examples(), target)
        return run_on_rows(tables.spark, data, loss, penalty, options, initial_weights, job, **solver_args)
    rows = training_table(tables.examples(), target)
    try:
        return run_on_rows(tables.spark, dense_pass(rows), loss, penalty, options, initial_weights, job,
                           **solver_args)
    finally:
        rows.unpersist()


def run_sparse(
    tables: Tables,
    loss: Loss,
    penalty: Penalty,
    options: dict,
    initial_weights=None,
    job: str | None = None,
    **solver_args,
) -> Run:
    """As :func:`run_dense` over the sparse training rows."""
    rows = sparse_training_table(tables.sparse_examples())
    try:
        return run_on_rows(tables.spark, sparse_pass(rows), loss, penalty, options, initial_weights, job,
                           **solver_args)
    finally:
        rows.unpersist()


def setting_parts(tables: Tables, setting: NamedSetting):
    """Loss, penalty, solver options and start weights of a checked setting."""
    loss = loss_for(setting.loss)
    catalog = tables.catalog() if setting.penalty == "box" else None
    penalty = penalty_for(setting.penalty, catalog)
    start = None
    if setting.start_model is not None:
        start = tables.model(setting.start_model, DENSE_WEIGHTS, classes_for(loss))
    return loss, penalty, setting.fit_options(), start


def run_setting(tables: Tables, setting_id: str, job: str | None = None, smooth: bool = False, **overrides) -> Run:
    """Fit one named setting on the training rows of its target.

    The setting is checked (and its start model loaded) before any example is scanned.
    ``overrides`` replace solver options such as ``tol`` or ``max_iter``; for ``smooth`` see :func:`run_on_rows`.
    """
    setting = tables.setting(setting_id)
    loss, penalty, options, start = setting_parts(tables, setting)
    options.update(overrides)
    return run_dense(tables, setting.target, loss, penalty, options, start, job, smooth=smooth)


def default_options(**changes) -> dict:
    """Solver options with their defaults, changed as given."""
    options = {
        "reg": 0.0,
        "tol": 1e-4,
        "max_iter": 100,
        "lipschitz_init": 1.0,
        "lipschitz_max": math.inf,
        "backtrack": 0.5,
        "lipschitz_decay": 0.9,
        "restart": True,
    }
    options.update(changes)
    return options
