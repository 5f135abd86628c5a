"""Dense labelled examples: schema checks, problem counts, quarantine and the training table.

Raw feeds deliver repeated copies, null or ragged feature lists, NaN and infinite values and
labels outside their range. Every fit scans its input many times, so these jobs turn the raw
table once into clean rows ``(example_id, target, features)`` with the intercept feature in
front, and keep them stored for the repeated full scans.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxfit.sources.storage import stable_copy

N_STORED_FEATURES = 8

EXAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("example_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

TARGETS = ("label", "amount", "grade")

# Reasons counted by validate_examples, in report order.
VALIDATION_REASONS = (
    "repeated_copy",
    "null_features",
    "wrong_length",
    "null_element",
    "nan_value",
    "infinite_value",
    "label_null",
    "label_out_of_range",
    "amount_null",
    "amount_nan",
    "grade_null",
    "grade_out_of_range",
)


class NoTrainingRows(ValueError):
    """Raised when validation leaves no row to train on."""


def check_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Fail on a missing column or a column of another type; return the declared columns."""
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif present[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read the examples table and check it against the declared schema."""
    return check_schema(spark.read.parquet(path), EXAMPLES_SCHEMA, "examples")


def distinct_examples(examples: DataFrame) -> DataFrame:
    """One row per example_id. Rows sharing an example_id are exact copies, so any one will do.

    The shuffle on example_id also hash-partitions the result, which later passes reuse.
    """
    return examples.dropDuplicates(["example_id"])


def _is_infinite(x: Column) -> Column:
    return (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))


def feature_problem_columns(features: str = "features") -> dict[str, Column]:
    """Boolean columns, one per feature-list problem, in the order rows are ruled out."""
    f = F.col(features)
    return {
        "null_features": f.isNull(),
        "wrong_length": f.isNotNull() & (F.size(f) != N_STORED_FEATURES),
        "null_element": F.coalesce(F.exists(f, lambda x: x.isNull()), F.lit(False)),
        "nan_value": F.coalesce(F.exists(f, lambda x: F.isnan(x)), F.lit(False)),
        "infinite_value": F.coalesce(F.exists(f, _is_infinite), F.lit(False)),
    }


def target_invalid(target: str) -> Column:
    """True for a non-null target value that the loss for this target cannot use."""
    c = F.col(target)
    if target == "label":
        return c.isNotNull() & ~((c == 0.0) | (c == 1.0))
    if target == "amount":
        return c.isNotNull() & F.isnan(c)
    if target == "grade":
        return c.isNotNull() & ~c.isin(0, 1, 2)
    raise ValueError(f"unknown target {target!r}; expected one of {', '.join(TARGETS)}")


def stored_features() -> dict[str, Column]:
    """The values of the stored list as columns with names of their own; null where the list is shorter."""
    return {f"features[{i}]": F.get("features", F.lit(i)) for i in range(N_STORED_FEATURES)}


def usable_features() -> Column:
    """True when the stored list holds exactly 8 finite, non-null values."""
    ok = F.size("features") == N_STORED_FEATURES
    for value in stored_features().values():
        ok = ok & (F.abs(value) < float("inf"))  # not true for null, and NaN is larger than infinity
    return F.coalesce(ok, F.lit(False))


def validate_examples(examples: DataFrame) -> DataFrame:
    """Count the unusable examples per problem, zero counts kept: ``(reason, n_rows)``.

    ``repeated_copy`` counts rows beyond the first of each example_id; every other reason
    counts distinct example_ids. One shuffle on example_id, then one global aggregate.
    """
    conds = dict(feature_problem_columns())
    conds.update(
        {
            "label_null": F.col("label").isNull(),
            "label_out_of_range": target_invalid("label"),
            "amount_null": F.col("amount").isNull(),
            "amount_nan": target_invalid("amount"),
            "grade_null": F.col("grade").isNull(),
            "grade_out_of_range": target_invalid("grade"),
        }
    )
    # Copies are equal, so only one whole number per row needs to meet its id.
    flags = sum((F.when(cond, 1 << i).otherwise(0) for i, cond in enumerate(conds.values())), F.lit(0))
    per_id = examples.select("example_id", flags.alias("flags")).groupBy("example_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("flags").alias("flags"))
    sums = [F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeated_copy")]
    sums += [F.count(F.when(F.col("flags").bitwiseAND(1 << i) != 0, True)).cast("bigint").alias(name) for i, name in enumerate(conds)]
    totals = per_id.agg(*sums)
    stack = ", ".join(f"'{r}', `{r}`" for r in VALIDATION_REASONS)
    return totals.selectExpr(f"stack({len(VALIDATION_REASONS)}, {stack}) as (reason, n_rows)")


def rejection_reason(target: str) -> Column:
    """The first reason that rules a row out for ``target``, or null when the row is usable."""
    problems = feature_problem_columns()
    expr = None
    checks = list(problems.items()) + [
        ("target_null", F.col(target).isNull()),
        ("target_invalid", target_invalid(target)),
    ]
    for name, cond in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def quarantine_examples(examples: DataFrame, target: str = "label") -> DataFrame:
    """The distinct examples unusable for ``target``, whole, with the first reason that applies."""
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}; expected one of {', '.join(TARGETS)}")
    return (
        distinct_examples(examples)
        .withColumn("reason", rejection_reason(target))
        .where(F.col("reason").isNotNull())
    )


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected rows to ``path`` and return the counts per reason read back from it."""
    rejected.write.mode("errorifexists").parquet(path)
    stored = rejected.sparkSession.read.parquet(path)
    return stored.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def with_intercept(features: Column) -> Column:
    """Prepend the constant 1.0 so that weight 0 acts as the intercept."""
    return F.concat(F.array(F.lit(1.0)), features)


def intercept_rows(examples: DataFrame) -> DataFrame:
    """Distinct examples with usable features, as ``(example_id, features)`` with the 1.0 in front."""
    return (
        distinct_examples(examples)
        .where(usable_features())
        .select("example_id", with_intercept(F.col("features")).alias("features"))
    )


def clean_rows(examples: DataFrame, target: str = "label", *more: str) -> DataFrame:
    """Lazy training rows ``(example_id, target, features, ingested_at, *more)``; see :func:`training_table`."""
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}; expected one of {', '.join(TARGETS)}")
    # Copies are equal, so filtering first keeps the same rows and shuffles fewer. Plain columns in
    # place of the list let Spark find copies by hashing; lists would have to be sorted twice.
    values = stored_features()
    usable = examples.where(usable_features() & F.col(target).isNotNull() & ~target_invalid(target))
    usable = usable.withColumns(values).drop("features")
    rows = distinct_examples(usable).withColumn("features", F.array(*[F.col(f"`{name}`") for name in values]))
    return _training_columns(rows, target, *more)


def _training_columns(rows: DataFrame, target: str, *more: str) -> DataFrame:
    return rows.select("example_id", F.col(target).cast("double").alias("target"),
                       with_intercept(F.col("features")).alias("features"), "ingested_at", *more)


def fail_if_empty(n: int, examples: DataFrame, target: str) -> None:
    """Raise :class:`NoTrainingRows` with the counts per reason when ``n``, the number of training rows, is 0."""
    if n == 0:
        counts = {
            r["reason"]: r["n_rows"]
            for r in distinct_examples(examples)
            .select(rejection_reason(target).alias("reason"))
            .groupBy("reason")
            .count()
            .withColumnRenamed("count", "n_rows")
            .collect()
        }
        raise NoTrainingRows(f"no usable training rows for target {target!r}; rejected per reason: {counts}")


def training_table(
    examples: DataFrame,
    target: str = "label",
    quarantine_path: str | None = None,
    keep_ingested_at: bool = False,
) -> DataFrame:
    """Clean labelled rows for ``target``, stored for repeated full scans.

    One row per distinct example_id that no feature or target problem rules out; ``target`` is
    the target as a double, ``features`` is 1.0 followed by the 8 stored values. When
    ``quarantine_path`` is given, the rejected rows are written there whole with their reason.
    The result is persisted (and checkpointed when the session names a checkpoint folder);
    an empty result raises :class:`NoTrainingRows` with the counts per reason.
    """
    marked = None
    if quarantine_path is None:
        rows = clean_rows(examples, target)
    else:
        marked = distinct_examples(examples).withColumn("reason", rejection_reason(target)).persist(StorageLevel.MEMORY_AND_DISK)
        write_quarantine(marked.where("reason is not null"), quarantine_path)
        rows = _training_columns(marked.where("reason is null"), target)
    if not keep_ingested_at:
        rows = rows.drop("ingested_at")
    stored = stable_copy(rows)
    fail_if_empty(stored.count(), examples, target)
    if marked is not None:
        marked.unpersist()
    return stored


def training_snapshot(
    examples: DataFrame,
    cutoff: str = "2026-05-01 00:00:00",
    target: str = "label",
) -> DataFrame:
    """Training rows as known at ``cutoff`` (UTC): only rows ingested at or before it.

    A row observed before the cutoff but ingested after it is left out, so the same cutoff
    gives the same rows however many rows arrive later.
    """
    known = examples.where(F.col("ingested_at") <= F.lit(utc_instant(cutoff)))
    return clean_rows(known, target)


def utc_instant(text: str) -> datetime:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as a UTC instant, whatever the session time zone."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_snapshot(snapshot: DataFrame, root: str, cutoff: str) -> str:
    """Write a snapshot as a table folder named by its cutoff; return the folder."""
    name = "cutoff=" + cutoff.replace(" ", "T").replace(":", "")
    path = f"{root.rstrip('/')}/{name}"
    snapshot.write.mode("errorifexists").parquet(path)
    return path


# Reference SQL (DuckDB dialect) over a view named ``examples``; tests compare the jobs above with it.

# One copy per example_id, shared by the statements below.
_DISTINCT_EXAMPLES_SQL = """
SELECT * FROM examples
QUALIFY row_number() OVER (PARTITION BY example_id ORDER BY ingested_at) = 1
"""

# Feature-list problems of one row, as SQL conditions over its ``features`` list.
_FEATURE_CONDITIONS_SQL = {
    "null_features": "features IS NULL",
    "wrong_length": "features IS NOT NULL AND len(features) <> 8",
    "null_element": "list_count(features) < len(features)",
    "nan_value": "len(list_filter(features, lambda x: isnan(x))) > 0",
    "infinite_value": "len(list_filter(features, lambda x: isinf(x))) > 0",
}

# Rows that cannot be used, counted per problem (validate_examples).
VALIDATE_EXAMPLES_SQL = f"""
WITH d AS ({_DISTINCT_EXAMPLES_SQL}),
counts AS (
  SELECT
    (SELECT count(*) - count(DISTINCT example_id) FROM examples) AS repeated_copy,
    count(*) FILTER (WHERE {_FEATURE_CONDITIONS_SQL['null_features']}) AS null_features,
    count(*) FILTER (WHERE {_FEATURE_CONDITIONS_SQL['wrong_length']}) AS wrong_length,
    count(*) FILTER (WHERE {_FEATURE_CONDITIONS_SQL['null_element']}) AS null_element,
    count(*) FILTER (WHERE {_FEATURE_CONDITIONS_SQL['nan_value']}) AS nan_value,
    count(*) FILTER (WHERE {_FEATURE_CONDITIONS_SQL['infinite_value']}) AS infinite_value,
    count(*) FILTER (WHERE label IS NULL) AS label_null,
    count(*) FILTER (WHERE label IS NOT NULL AND NOT (label = 0.0 OR label = 1.0)) AS label_out_of_range,
    count(*) FILTER (WHERE amount IS NULL) AS amount_null,
    count(*) FILTER (WHERE isnan(amount)) AS amount_nan,
    count(*) FILTER (WHERE grade IS NULL) AS grade_null,
    count(*) FILTER (WHERE grade IS NOT NULL AND grade NOT IN (0, 1, 2)) AS grade_out_of_range
  FROM d
)
UNPIVOT counts ON COLUMNS(*) INTO NAME reason VALUE n_rows
"""


def _target_invalid_sql(target: str) -> str:
    return {
        "label": "NOT (label = 0.0 OR label = 1.0)",
        "amount": "isnan(amount)",
        "grade": "grade NOT IN (0, 1, 2)",
    }[target]


def quarantine_examples_sql(target: str = "label") -> str:
    """Reference SQL for :func:`quarantine_examples`: ``(example_id, reason)``."""
    c = _FEATURE_CONDITIONS_SQL
    return f"""
WITH d AS ({_DISTINCT_EXAMPLES_SQL})
SELECT example_id, reason FROM (
  SELECT example_id, CASE
    WHEN {c['null_features']} THEN 'null_features'
    WHEN {c['wrong_length']} THEN 'wrong_length'
    WHEN {c['null_element']} THEN 'null_element'
    WHEN {c['nan_value']} THEN 'nan_value'
    WHEN {c['infinite_value']} THEN 'infinite_value'
    WHEN {target} IS NULL THEN 'target_null'
    WHEN {_target_invalid_sql(target)} THEN 'target_invalid'
  END AS reason
  FROM d
) WHERE reason IS NOT NULL
"""


def training_table_sql(target: str = "label") -> str:
    """Reference SQL for :func:`training_table`: ``(example_id, target, features)``."""
    return f"""
WITH q AS ({quarantine_examples_sql(target)}),
d AS ({_DISTINCT_EXAMPLES_SQL})
SELECT example_id, CAST({target} AS DOUBLE) AS target, list_concat([1.0::DOUBLE], features) AS features
FROM d ANTI JOIN q USING (example_id)
"""


# Reference SQL for the default quarantine and training table (target label).
QUARANTINE_EXAMPLES_SQL = quarantine_examples_sql("label")
TRAINING_TABLE_SQL = training_table_sql("label")

# Distinct examples with 8 finite, non-null feature values, 1.0 prepended (with_intercept).
WITH_INTERCEPT_SQL = f"""
WITH d AS ({_DISTINCT_EXAMPLES_SQL})
SELECT example_id, list_concat([1.0::DOUBLE], features) AS features
FROM d
WHERE features IS NOT NULL AND len(features) = 8 AND list_count(features) = 8
  AND len(list_filter(features, lambda x: isnan(x) OR isinf(x))) = 0
"""

# Training rows for label ingested at or before 2026-05-01 00:00:00 UTC (training_snapshot).
TRAINING_SNAPSHOT_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL})
SELECT t.example_id, t.target, t.features, e.ingested_at
FROM t JOIN ({_DISTINCT_EXAMPLES_SQL}) e USING (example_id)
WHERE e.ingested_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
"""
