"""Sparse labelled examples over 200,000 stored positions, kept sparse end to end.

A stored position j is model feature 1 + j; position 0 is the intercept. Rows are never made
dense: they stay ``(indices, vals)`` pairs, and passes gather and scatter weights by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxfit.sources.examples import NoTrainingRows, check_schema, write_quarantine
from proxfit.sources.storage import stable_copy

SPARSE_SCHEMA = T.StructType(
    [
        T.StructField("example_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("dim", T.IntegerType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
        T.StructField("vals", T.ArrayType(T.DoubleType())),
    ]
)


def read_sparse_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read the sparse examples table and check it against the declared schema."""
    return check_schema(spark.read.parquet(path), SPARSE_SCHEMA, "sparse_examples")


def sparse_rejection_reason(check_label: bool = True) -> Column:
    """The first rule a sparse row breaks, or null when the row is usable.

    With ``check_label`` false only the vector is checked, as for scoring unlabelled rows.
    """
    idx, vals, dim, label = F.col("indices"), F.col("vals"), F.col("dim"), F.col("label")
    out_of_range = F.exists(idx, lambda i: i.isNull() | (i < 0) | (i >= dim))
    ascending = F.array_sort(F.array_distinct(idx)) == idx
    nonfinite = F.exists(
        vals,
        lambda v: v.isNull() | F.isnan(v) | (v == F.lit(float("inf"))) | (v == F.lit(float("-inf"))),
    )
    checks = []
    if check_label:
        checks += [(label.isNull(), "label_null"), (~((label == 0.0) | (label == 1.0)), "label_invalid")]
    checks += [(dim.isNull() | (dim < 0), "bad_dim"), (F.size(idx) != F.size(vals), "length_mismatch")]
    reason = None
    for cond, name in checks:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return (
        reason
        .when(out_of_range, F.lit("index_out_of_range"))
        .when(~ascending, F.lit("not_ascending"))
        .when(nonfinite, F.lit("nonfinite_value"))
    )


def sparse_rows(sparse_examples: DataFrame, check_label: bool = True) -> DataFrame:
    """Lazy clean sparse rows ``(example_id, label, size, indices, vals)`` with the intercept at 0."""
    return (
        sparse_examples.dropDuplicates(["example_id"])
        .where(sparse_rejection_reason(check_label).isNull())
        .select(
            "example_id",
            "label",
            (F.col("dim") + 1).alias("size"),
            F.concat(F.array(F.lit(0)), F.transform("indices", lambda i: i + 1)).alias("indices"),
            F.concat(F.array(F.lit(1.0)), F.col("vals")).alias("vals"),
        )
    )


def quarantine_sparse_examples(sparse_examples: DataFrame) -> DataFrame:
    """Distinct sparse rows that break a rule, whole, with the first reason."""
    return (
        sparse_examples.dropDuplicates(["example_id"])
        .withColumn("reason", sparse_rejection_reason())
        .where(F.col("reason").isNotNull())
    )


def sparse_training_table(sparse_examples: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Clean sparse rows, stored for repeated full scans; fails when no row is left.

    When ``quarantine_path`` is given the rejected rows are written there with their reason.
    """
    if quarantine_path is not None:
        write_quarantine(quarantine_sparse_examples(sparse_examples), quarantine_path)
    stored = stable_copy(sparse_rows(sparse_examples))
    if stored.count() == 0:
        counts = {
            r["reason"]: r["count"]
            for r in quarantine_sparse_examples(sparse_examples).groupBy("reason").count().collect()
        }
        raise NoTrainingRows(f"no usable sparse rows; rejected per reason: {counts}")
    return stored


# Reference SQL (DuckDB dialect) over a view named ``sparse_examples``: clean sparse rows with
# the intercept at position 0 (sparse_training_table).
SPARSE_TRAINING_TABLE_SQL = """
WITH d AS (
  SELECT * FROM sparse_examples
  QUALIFY row_number() OVER (PARTITION BY example_id ORDER BY ingested_at) = 1
)
SELECT example_id, label, dim + 1 AS size,
       list_concat([0], list_transform(indices, lambda i: i + 1)) AS indices,
       list_concat([1.0::DOUBLE], vals) AS vals
FROM d
WHERE label IS NOT NULL AND (label = 0.0 OR label = 1.0)
  AND dim >= 0
  AND len(indices) = len(vals)
  AND len(list_filter(indices, lambda i: i IS NULL OR i < 0 OR i >= dim)) = 0
  AND list_sort(list_distinct(indices)) = indices
  AND list_count(vals) = len(vals)
  AND len(list_filter(vals, lambda v: isnan(v) OR isinf(v))) = 0
"""
