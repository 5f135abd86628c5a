import numpy as np
import pytest
from proxfit import jobs


def test_unusable_stored_model_is_refused(spark, odd):
    with pytest.raises(ValueError, match="sparse_prior_v1"):
        jobs.score_sparse_examples(spark, odd)


def test_objective_penalties(spark, small):
    l1 = jobs.objective(spark, small, penalty="l1", reg=0.5).first()
    none = jobs.objective(spark, small, penalty="none").first()
    assert none["penalty"] == 0.0 and l1["mean_loss"] == pytest.approx(none["mean_loss"])
    assert l1["objective"] == pytest.approx(l1["mean_loss"] + l1["penalty"])


def test_kkt_residual_is_plain_gradient_without_penalty(spark, small):
    rows = jobs.kkt_residual(spark, small, reg=0.0).collect()
    assert all(r["violation"] == pytest.approx(abs(r["gradient"])) for r in rows)


def test_sparse_scoring_is_not_shuffled(spark, small):
    plan = jobs.score_sparse_examples(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    assert plan.count("Exchange") == 1
