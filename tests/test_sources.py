import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import same_as_sql
from proxfit import jobs
from proxfit.sources import examples as ex
from proxfit.sources import models as md
from proxfit.sources import settings as st
from proxfit.sources import sparse as sp


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_validate_examples_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    out = jobs.validate_examples(spark, d)
    assert [r["reason"] for r in out.collect()] == list(ex.VALIDATION_REASONS)
    same_as_sql(out, d, ex.VALIDATE_EXAMPLES_SQL)


@pytest.mark.parametrize("target", ["label", "amount", "grade"])
def test_quarantine_matches_sql(spark, odd, target):
    same_as_sql(jobs.quarantine_examples(spark, odd, target), odd, ex.quarantine_examples_sql(target))


@pytest.mark.parametrize("target", ["label", "amount", "grade"])
def test_training_table_matches_sql(spark, odd, target):
    rows = jobs.training_table(spark, odd, target)
    try:
        same_as_sql(rows, odd, ex.training_table_sql(target))
        assert rows.where(F.size("features") != 9).count() == 0
    finally:
        rows.unpersist()


def test_training_table_ignores_row_order(spark, small):
    examples = ex.read_examples(spark, f"{small}/examples.parquet")
    shuffled = examples.orderBy(F.rand(3)).repartition(5)
    a = ex.training_table(examples, "label")
    b = ex.training_table(shuffled, "label")
    assert sorted(a.collect()) == sorted(b.collect())
    a.unpersist()
    b.unpersist()


def test_empty_training_table_is_an_error_with_counts(spark, small):
    examples = ex.read_examples(spark, f"{small}/examples.parquet").where(F.col("features").isNull())
    with pytest.raises(ex.NoTrainingRows, match="null_features"):
        ex.training_table(examples, "label")


def test_missing_or_mistyped_column_is_an_error(spark, small):
    raw = spark.read.parquet(f"{small}/examples.parquet")
    with pytest.raises(ValueError, match="missing column label"):
        ex.check_schema(raw.drop("label"), ex.EXAMPLES_SCHEMA, "examples")
    with pytest.raises(ValueError, match="column grade is"):
        ex.check_schema(raw.withColumn("grade", F.col("grade").cast("string")), ex.EXAMPLES_SCHEMA, "examples")


def test_with_intercept_and_snapshot_match_sql(spark, odd):
    same_as_sql(jobs.with_intercept(spark, odd), odd, ex.WITH_INTERCEPT_SQL)
    same_as_sql(jobs.training_snapshot(spark, odd), odd, ex.TRAINING_SNAPSHOT_SQL)


def test_snapshot_does_not_change_when_later_rows_arrive(spark, small):
    examples = ex.read_examples(spark, f"{small}/examples.parquet")
    cutoff = "2026-05-01 00:00:00"
    early = examples.where(F.col("ingested_at") <= F.lit(ex.utc_instant("2026-06-01 00:00:00")))
    assert sorted(ex.training_snapshot(early, cutoff).collect()) == sorted(ex.training_snapshot(examples, cutoff).collect())


def test_sparse_training_table_matches_sql(spark, odd):
    rows = jobs.sparse_training_table(spark, odd)
    try:
        same_as_sql(rows, odd, sp.SPARSE_TRAINING_TABLE_SQL)
    finally:
        rows.unpersist()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_load_start_weights_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    same_as_sql(jobs.load_start_weights(spark, d), d, md.LOAD_START_WEIGHTS_SQL)


def test_model_corrections_and_rejections(spark):
    # Made-up model rows: a corrected weight, a null weight and a position outside the model.
    rows = [
        ("fixed", 2, 0, 0, 1.0, "2026-01-01 00:00:00"),
        ("fixed", 2, 0, 0, 5.0, "2026-01-02 00:00:00"),
        ("fixed", 2, 0, 1, None, "2026-01-01 00:00:00"),
        ("fixed", 2, 0, 1, 2.0, "2026-01-03 00:00:00"),
        ("holey", 2, 0, 0, None, "2026-01-01 00:00:00"),
        ("outside", 2, 0, 2, 1.0, "2026-01-01 00:00:00"),
        ("sparse", 4, 0, 2, 3.0, "2026-01-01 00:00:00"),
    ]
    models = spark.createDataFrame(rows, "model_id string, n_features int, class_idx int, feature_idx int, "
                                         "weight double, trained_at string").withColumn(
        "trained_at", F.to_timestamp("trained_at"))
    got = {(r[0], r[2]): r[3] for r in md.load_start_weights(models).collect()}
    assert got == {("fixed", 0): 5.0, ("fixed", 1): 2.0, ("sparse", 0): 0.0, ("sparse", 1): 0.0,
                   ("sparse", 2): 3.0, ("sparse", 3): 0.0}
    problems = {r["model_id"]: r["reasons"] for r in md.model_problems(models).collect()}
    assert problems["holey"] == ["nonfinite_weight"] and problems["outside"] == ["feature_idx_out_of_range"]
    assert list(md.model_vector(models, "sparse", 4)) == [0.0, 0.0, 3.0, 0.0]
    with pytest.raises(ValueError, match="invalid"):
        md.model_vector(models, "holey")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_validate_settings_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    out = jobs.validate_settings(spark, d)
    same_as_sql(out, d, st.VALIDATE_SETTINGS_SQL)
    bad = {r["setting_id"]: list(r["problems"]) for r in out.where(~F.col("valid")).collect()}
    assert bad["bad_iter"] == ["loss", "max_iter"] and bad["bad_start"] == ["start_model"]


def test_feature_catalog_bounds(spark, small):
    from proxfit.plans.training import Tables

    cat = Tables(spark, small).catalog()
    assert len(cat.lower) == 9 and not cat.penalized[0] and cat.penalized[1:].all()
    assert np.all(cat.lower <= cat.upper)
