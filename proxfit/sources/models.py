"""Stored models in the ``start_weights`` layout: loading, checking, saving.

A model table has one row per ``(model_id, class_idx, feature_idx)`` weight. Positions a model
does not list are 0, so sparse models store only their non-zero weights. A position written
more than once counts with its latest ``trained_at``, which is how corrections are recorded.
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxfit.sources.examples import check_schema

START_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("class_idx", T.IntegerType()),
        T.StructField("feature_idx", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)


def read_start_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read a model table and check it against the declared layout."""
    return check_schema(spark.read.parquet(path), START_WEIGHTS_SCHEMA, "start_weights")


def latest_weights(models: DataFrame) -> DataFrame:
    """Keep, per ``(model_id, class_idx, feature_idx)``, the row with the latest trained_at."""
    w = Window.partitionBy("model_id", "class_idx", "feature_idx").orderBy(
        F.col("trained_at").desc(), F.col("weight").desc_nulls_first()
    )
    return models.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def model_problems(models: DataFrame) -> DataFrame:
    """One row per stored model: ``(model_id, n_features, reasons array<string>)``; empty when valid."""
    counted = latest_weights(models)
    finite = (~F.isnan("weight")) & (F.abs("weight") != F.lit(float("inf")))
    sizes = models.groupBy("model_id").agg(
        F.min("n_features").alias("n_features"),
        F.countDistinct("n_features").alias("n_sizes"),
    )
    per_model = counted.groupBy("model_id").agg(
        F.count(F.when(F.col("weight").isNull() | ~finite, True)).alias("bad_weights"),
        F.count(
            F.when((F.col("feature_idx") < 0) | (F.col("feature_idx") >= F.col("n_features")), True)
        ).alias("outside"),
        F.count(F.when(F.col("class_idx") < 0, True)).alias("negative_class"),
    ).join(sizes, "model_id")
    reasons = F.filter(
        F.array(
            F.when(F.col("n_sizes") > 1, F.lit("n_features_disagree")),
            F.when(F.col("bad_weights") > 0, F.lit("nonfinite_weight")),
            F.when(F.col("outside") > 0, F.lit("feature_idx_out_of_range")),
            F.when(F.col("negative_class") > 0, F.lit("negative_class_idx")),
        ),
        lambda r: r.isNotNull(),
    )
    return per_model.select("model_id", "n_features", reasons.alias("reasons"))


def load_start_weights(models: DataFrame) -> DataFrame:
    """Complete weight vectors of the valid models: ``(model_id, class_idx, feature_idx, weight)``.

    Every position 0..n_features-1 of every class a valid model lists gets a row; unlisted
    positions are 0.0. Invalid models (see :func:`model_problems`) give no rows.
    """
    valid = model_problems(models).where(F.size("reasons") == 0).select("model_id", "n_features")
    counted = latest_weights(models).join(valid.select("model_id"), "model_id", "left_semi")
    classes = counted.select("model_id", "class_idx").distinct().join(valid, "model_id")
    # Each model's positions come from a range over its declared size, so the dense frame is
    # generated on executors and only stored (non-zero) weights travel through the join.
    positions = classes.withColumn("feature_idx", F.explode(F.sequence(F.lit(0), F.col("n_features") - 1)))
    return (
        positions.join(
            counted.select("model_id", "class_idx", "feature_idx", "weight"),
            ["model_id", "class_idx", "feature_idx"],
            "left",
        )
        .select(
            "model_id",
            "class_idx",
            F.col("feature_idx").cast("int").alias("feature_idx"),
            F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"),
        )
    )


def model_vector(models: DataFrame, model_id: str, n_features: int | None = None, classes=(0,)) -> np.ndarray:
    """The weights of one valid model as a flat NumPy vector, class blocks in order.

    Only the model's listed weights are fetched; the vector is filled in locally, so a
    200,001-weight model with 600 stored weights moves 600 rows. Raises ``ValueError`` for an
    unknown or invalid model, or one whose size or classes differ from those asked for.
    """
    problems = model_problems(models.where(F.col("model_id") == model_id)).collect()
    if not problems:
        raise ValueError(f"model {model_id!r} not found")
    row = problems[0]
    if row["reasons"]:
        raise ValueError(f"model {model_id!r} is invalid: {', '.join(row['reasons'])}")
    size = row["n_features"]
    if n_features is not None and size != n_features:
        raise ValueError(f"model {model_id!r} has {size} weights per class, expected {n_features}")
    listed = latest_weights(models.where(F.col("model_id") == model_id)).select(
        "class_idx", "feature_idx", "weight"
    )
    stored = listed.collect()
    present = {r["class_idx"] for r in stored}
    if set(classes) != present:
        raise ValueError(f"model {model_id!r} has classes {sorted(present)}, expected {sorted(classes)}")
    out = np.zeros(len(classes) * size)
    pos = {c: i for i, c in enumerate(classes)}
    for r in stored:
        out[pos[r["class_idx"]] * size + r["feature_idx"]] = r["weight"]
    return out


def weights_frame(spark: SparkSession, weights: np.ndarray, n_classes_blocks: int = 1, first_class: int = 0) -> DataFrame:
    """A weight vector as ``(class_idx, feature_idx, weight)`` rows, one per position.

    The vector is handed to Spark as one Arrow table, so even 200,001 weights cost a single
    columnar transfer rather than a Python object per row.
    """
    import pyarrow as pa

    w = np.asarray(weights, dtype=float)
    size = len(w) // n_classes_blocks
    table = pa.table(
        {
            "class_idx": pa.array(np.repeat(np.arange(first_class, first_class + n_classes_blocks), size), pa.int32()),
            "feature_idx": pa.array(np.tile(np.arange(size), n_classes_blocks), pa.int32()),
            "weight": pa.array(w, pa.float64()),
        }
    )
    return spark.createDataFrame(table)


def save_model(
    spark: SparkSession,
    path: str,
    model_id: str,
    weights: np.ndarray,
    n_classes_blocks: int = 1,
    first_class: int = 0,
) -> datetime:
    """Append a model to the model table at ``path`` in start_weights layout.

    A newer write of the same model_id supersedes the older one: readers of the table take,
    per position, the latest ``trained_at`` (see :func:`read_model`), and every saved version
    lists all of its positions. Nothing already in the table is deleted.
    """
    trained_at = datetime.now(timezone.utc)
    size = len(weights) // n_classes_blocks
    frame = weights_frame(spark, weights, n_classes_blocks, first_class).select(
        F.lit(model_id).alias("model_id"),
        F.lit(size).cast("int").alias("n_features"),
        "class_idx",
        "feature_idx",
        "weight",
        F.lit(trained_at).cast("timestamp").alias("trained_at"),
    )
    frame.write.mode("append").partitionBy("model_id").parquet(path)
    return trained_at


def read_model(spark: SparkSession, path: str, model_id: str) -> DataFrame:
    """The latest saved version of one model from a table written by :func:`save_model`."""
    table = spark.read.parquet(path).where(F.col("model_id") == model_id)
    newest = table.agg(F.max("trained_at")).first()[0]
    return table.where(F.col("trained_at") == F.lit(newest)).select(
        "model_id", "n_features", "class_idx", "feature_idx", "weight", "trained_at"
    )


# Reference SQL (DuckDB dialect) over a view named ``start_weights``.

# Counted weights: per (model_id, class_idx, feature_idx), the row with the latest trained_at.
_COUNTED_WEIGHTS_SQL = """
SELECT * FROM start_weights
QUALIFY row_number() OVER (
  PARTITION BY model_id, class_idx, feature_idx ORDER BY trained_at DESC, weight DESC NULLS FIRST) = 1
"""

# Complete weight vectors of the valid stored models (load_start_weights).
LOAD_START_WEIGHTS_SQL = f"""
WITH c AS ({_COUNTED_WEIGHTS_SQL}),
sizes AS (
  SELECT model_id, min(n_features) AS n_features, count(DISTINCT n_features) AS n_sizes
  FROM start_weights GROUP BY model_id
),
valid AS (
  SELECT s.model_id, s.n_features FROM sizes s JOIN c USING (model_id)
  GROUP BY s.model_id, s.n_features, s.n_sizes
  HAVING s.n_sizes = 1
     AND count(*) FILTER (WHERE c.weight IS NULL OR isnan(c.weight) OR isinf(c.weight)) = 0
     AND count(*) FILTER (WHERE c.feature_idx < 0 OR c.feature_idx >= c.n_features) = 0
     AND count(*) FILTER (WHERE c.class_idx < 0) = 0
),
classes AS (SELECT DISTINCT model_id, class_idx FROM c JOIN valid USING (model_id)),
positions AS (
  SELECT cl.model_id, cl.class_idx, CAST(p.feature_idx AS INTEGER) AS feature_idx
  FROM classes cl JOIN valid v USING (model_id), range(v.n_features) p(feature_idx)
)
SELECT p.model_id, p.class_idx, p.feature_idx, coalesce(c.weight, 0.0) AS weight
FROM positions p LEFT JOIN c USING (model_id, class_idx, feature_idx)
"""
