"""Named training configurations and the feature catalog.

Settings are checked before any example is scanned: a broken configuration should fail in
milliseconds, not after a cleaning job over the whole table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxfit.sources.examples import check_schema
from proxfit.sources.models import latest_weights, model_problems

FIT_SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("setting_id", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("loss", T.StringType()),
        T.StructField("penalty", T.StringType()),
        T.StructField("reg", T.DoubleType()),
        T.StructField("tol", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("lipschitz_init", T.DoubleType()),
        T.StructField("lipschitz_max", T.DoubleType()),
        T.StructField("backtrack", T.DoubleType()),
        T.StructField("lipschitz_decay", T.DoubleType()),
        T.StructField("restart", T.BooleanType()),
        T.StructField("start_model", T.StringType()),
    ]
)

FEATURE_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("feature_idx", T.IntegerType()),
        T.StructField("feature_name", T.StringType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("penalized", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]
)

# Names accepted in a setting, spelled exactly.
TARGET_NAMES = ("label", "amount", "grade")
LOSS_NAMES = ("logistic", "least_squares", "hinge", "multinomial", "huber")
PENALTY_NAMES = ("none", "l2", "l2_explicit", "l1", "box")
# Losses that suit each target.
LOSSES_FOR_TARGET = {
    "label": ("logistic", "hinge"),
    "amount": ("least_squares", "huber"),
    "grade": ("multinomial",),
}
# Weights per class of a dense model: the intercept and the 8 stored features.
DENSE_WEIGHTS = 9


def read_fit_settings(spark: SparkSession, path: str) -> DataFrame:
    return check_schema(spark.read.parquet(path), FIT_SETTINGS_SCHEMA, "fit_settings")


def read_feature_catalog(spark: SparkSession, path: str) -> DataFrame:
    return check_schema(spark.read.parquet(path), FEATURE_CATALOG_SCHEMA, "feature_catalog")


def _not_above_zero(c: Column) -> Column:
    return c.isNull() | F.isnan(c) | (c <= 0)


def validate_settings(settings: DataFrame, models: DataFrame) -> DataFrame:
    """One row per setting: ``(setting_id, valid, problems array<string>)``, rules in fixed order."""
    classes = (
        latest_weights(models)
        .groupBy("model_id")
        .agg(F.array_sort(F.collect_set("class_idx")).alias("classes"))
    )
    usable = (
        model_problems(models)
        .where((F.size("reasons") == 0) & (F.col("n_features") == DENSE_WEIGHTS))
        .join(classes, "model_id")
        .select(F.col("model_id").alias("start_model"), "classes")
    )
    s = settings.join(usable, "start_model", "left")
    target_ok = F.col("target").isin(*TARGET_NAMES)
    loss_ok = F.col("loss").isin(*LOSS_NAMES)
    pair_ok = F.lit(False)
    for target, losses in LOSSES_FOR_TARGET.items():
        pair_ok = pair_ok | ((F.col("target") == target) & F.col("loss").isin(*losses))
    wanted = F.when(F.col("loss") == "multinomial", F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(0)))
    reg = F.col("reg")
    rules = [
        ("target", ~F.coalesce(target_ok, F.lit(False))),
        ("loss", ~F.coalesce(loss_ok, F.lit(False))),
        ("penalty", ~F.coalesce(F.col("penalty").isin(*PENALTY_NAMES), F.lit(False))),
        ("target_loss", F.coalesce(target_ok & loss_ok & ~pair_ok, F.lit(False))),
        ("reg", reg.isNull() | F.isnan(reg) | (reg < 0) | (F.abs(reg) == F.lit(float("inf")))),
        ("tol", F.col("tol").isNull() | F.isnan("tol") | (F.col("tol") < 0)),
        ("max_iter", F.col("max_iter").isNull() | (F.col("max_iter") < 0)),
        ("lipschitz_init", _not_above_zero(F.col("lipschitz_init"))),
        ("lipschitz_max", F.col("lipschitz_max").isNotNull() & _not_above_zero(F.col("lipschitz_max"))),
        ("backtrack", _not_above_zero(F.col("backtrack"))),
        ("lipschitz_decay", _not_above_zero(F.col("lipschitz_decay"))),
        (
            "start_model",
            F.col("start_model").isNotNull()
            & (F.col("classes").isNull() | (F.coalesce(F.col("classes") != wanted, F.lit(True)))),
        ),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda p: p.isNotNull())
    return s.select(
        "setting_id",
        (F.size(problems) == 0).alias("valid"),
        problems.alias("problems"),
    )


@dataclass(frozen=True)
class NamedSetting:
    """One row of fit_settings, as plain Python values."""

    setting_id: str
    target: str
    loss: str
    penalty: str
    reg: float
    tol: float
    max_iter: int
    lipschitz_init: float
    lipschitz_max: float
    backtrack: float
    lipschitz_decay: float
    restart: bool
    start_model: str | None

    def fit_options(self) -> dict:
        """Keyword arguments for :func:`proxfit.plans.solver.fit`."""
        return {
            "reg": self.reg,
            "tol": self.tol,
            "max_iter": self.max_iter,
            "lipschitz_init": self.lipschitz_init,
            "lipschitz_max": self.lipschitz_max,
            "backtrack": self.backtrack,
            "lipschitz_decay": self.lipschitz_decay,
            "restart": self.restart,
        }


def _named(row) -> NamedSetting:
    d = row.asDict()
    bound = d["lipschitz_max"]
    d["lipschitz_max"] = math.inf if bound is None or (isinstance(bound, float) and math.isnan(bound)) else bound
    return NamedSetting(**d)


def load_setting(settings: DataFrame, models: DataFrame, setting_id: str) -> NamedSetting:
    """One named setting, checked; raises ``ValueError`` listing every rule it breaks."""
    one = settings.where(F.col("setting_id") == setting_id)
    checked = validate_settings(one, models).collect()
    if not checked:
        raise ValueError(f"no setting named {setting_id!r}")
    if not checked[0]["valid"]:
        raise ValueError(f"setting {setting_id!r} is invalid: {', '.join(checked[0]['problems'])}")
    return _named(one.first())


def load_settings(settings: DataFrame, models: DataFrame) -> list[tuple[NamedSetting, list[str]]]:
    """Every setting with the rules it breaks (an empty list when valid), in setting_id order."""
    checked = {r["setting_id"]: list(r["problems"]) for r in validate_settings(settings, models).collect()}
    return [(_named(r), checked[r["setting_id"]]) for r in settings.orderBy("setting_id").collect()]


@dataclass(frozen=True)
class FeatureCatalog:
    """Per-position bounds and penalty flags of the dense model, from the feature catalog."""

    lower: np.ndarray
    upper: np.ndarray
    penalized: np.ndarray


def load_feature_catalog(catalog: DataFrame) -> FeatureCatalog:
    """The catalog's nine rows as arrays; a null bound means unbounded."""
    rows = sorted(catalog.select("feature_idx", "lower_bound", "upper_bound", "penalized").collect())
    n = max(r["feature_idx"] for r in rows) + 1
    lower = np.full(n, -np.inf)
    upper = np.full(n, np.inf)
    penalized = np.ones(n, dtype=bool)
    for r in rows:
        j = r["feature_idx"]
        if r["lower_bound"] is not None and not math.isnan(r["lower_bound"]):
            lower[j] = r["lower_bound"]
        if r["upper_bound"] is not None and not math.isnan(r["upper_bound"]):
            upper[j] = r["upper_bound"]
        penalized[j] = bool(r["penalized"])
    return FeatureCatalog(lower, upper, penalized)


# Reference SQL (DuckDB dialect) over views ``fit_settings`` and ``start_weights``:
# every setting with the rules it breaks, in rule order (validate_settings).
VALIDATE_SETTINGS_SQL = """
WITH c AS (
  SELECT * FROM start_weights
  QUALIFY row_number() OVER (
    PARTITION BY model_id, class_idx, feature_idx ORDER BY trained_at DESC, weight DESC NULLS FIRST) = 1
),
sizes AS (
  SELECT model_id, min(n_features) AS n_features, count(DISTINCT n_features) AS n_sizes
  FROM start_weights GROUP BY model_id
),
usable AS (
  SELECT s.model_id, list_sort(list_distinct(list(c.class_idx))) AS classes
  FROM sizes s JOIN c USING (model_id)
  GROUP BY s.model_id, s.n_features, s.n_sizes
  HAVING s.n_sizes = 1 AND s.n_features = 9
     AND count(*) FILTER (WHERE c.weight IS NULL OR isnan(c.weight) OR isinf(c.weight)) = 0
     AND count(*) FILTER (WHERE c.feature_idx < 0 OR c.feature_idx >= c.n_features) = 0
     AND count(*) FILTER (WHERE c.class_idx < 0) = 0
),
checked AS (
  SELECT f.setting_id, list_filter([
    CASE WHEN f.target NOT IN ('label', 'amount', 'grade') THEN 'target' END,
    CASE WHEN f.loss NOT IN ('logistic', 'least_squares', 'hinge', 'multinomial', 'huber') THEN 'loss' END,
    CASE WHEN f.penalty NOT IN ('none', 'l2', 'l2_explicit', 'l1', 'box') THEN 'penalty' END,
    CASE WHEN f.target IN ('label', 'amount', 'grade')
          AND f.loss IN ('logistic', 'least_squares', 'hinge', 'multinomial', 'huber')
          AND NOT ((f.target = 'label' AND f.loss IN ('logistic', 'hinge'))
                OR (f.target = 'amount' AND f.loss IN ('least_squares', 'huber'))
                OR (f.target = 'grade' AND f.loss = 'multinomial')) THEN 'target_loss' END,
    CASE WHEN f.reg < 0 OR isnan(f.reg) OR isinf(f.reg) THEN 'reg' END,
    CASE WHEN f.tol < 0 OR isnan(f.tol) THEN 'tol' END,
    CASE WHEN f.max_iter < 0 THEN 'max_iter' END,
    CASE WHEN NOT (f.lipschitz_init > 0) OR isnan(f.lipschitz_init) THEN 'lipschitz_init' END,
    CASE WHEN f.lipschitz_max IS NOT NULL AND (NOT (f.lipschitz_max > 0) OR isnan(f.lipschitz_max))
         THEN 'lipschitz_max' END,
    CASE WHEN NOT (f.backtrack > 0) OR isnan(f.backtrack) THEN 'backtrack' END,
    CASE WHEN NOT (f.lipschitz_decay > 0) OR isnan(f.lipschitz_decay) THEN 'lipschitz_decay' END,
    CASE WHEN f.start_model IS NOT NULL AND (u.classes IS NULL OR u.classes <>
           (CASE WHEN f.loss = 'multinomial' THEN [1, 2] ELSE [0] END)) THEN 'start_model' END
  ], lambda p: p IS NOT NULL) AS problems
  FROM fit_settings f LEFT JOIN usable u ON u.model_id = f.start_model
)
SELECT setting_id, len(problems) = 0 AS valid, problems FROM checked
"""
