"""The larger jobs against direct solutions of the same problems in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from proxfit import L1, L2, LeastSquares, Logistic, Multinomial, NonNegative, Pass, jobs, studies
from proxfit.functions.losses import sigmoid
from proxfit.jobs import huber_rows
from proxfit.plans.accounts import fit_per_group
from proxfit.plans.backtest import exact_auc
from proxfit.plans.moments import add_moments, fit_from_moments
from proxfit.plans.newton import fit_newton, quadratic_minimum
from proxfit.plans.training import Tables
from proxfit.sources import examples as ex
from proxfit.sources import sparse as sp


def clean(spark, folder, target, *more):
    """Training rows as pandas, with their features as a matrix."""
    rows = ex.clean_rows(Tables(spark, folder).examples(), target, *more).toPandas()
    return rows, np.array(rows["features"].tolist())


def ridge_logistic(a, y, reg):
    """The minimiser of mean logistic loss + reg/2·|w|², by plain Newton steps."""
    w = np.zeros(a.shape[1])
    for _ in range(50):
        p = sigmoid(a @ w)
        g = a.T @ (p - y) / len(y) + reg * w
        h = (a * (p * (1 - p))[:, None]).T @ a / len(y) + reg * np.eye(len(w))
        w = w - np.linalg.solve(h, g)
    return w


def weights(df, column="weight"):
    return np.array([r[column] for r in df.orderBy("feature_idx").collect()])


@pytest.mark.parametrize("penalty", [L1(), L2(), NonNegative(), L1(np.array([0.0, 1, 1, 1, 1]))])
def test_quadratic_minimum_meets_its_conditions(penalty):
    rng = np.random.default_rng(5)
    for _ in range(20):
        a = rng.normal(size=(30, 5)) * [1, 10, 0.1, 1, 100]
        h, c = a.T @ a / 30, rng.normal(size=5) * 3
        u = quadratic_minimum(h, c, penalty, 0.7, np.zeros(5))
        assert np.allclose(u, penalty.prox(u - 1e-3 * (h @ u - c), 1e-3, 0.7), atol=1e-12)


def test_newton_fits_in_few_scans(spark, small):
    got = studies.fit_newton_logistic(spark, small).toPandas()
    assert got["scans"].max() <= 12
    _, a = rows = clean(spark, small, "label")
    for name, reg in (("logistic", 0.0), ("l2", 0.2)):
        assert np.allclose(got[got["model"] == name]["weight"], ridge_logistic(a, rows[0]["target"].to_numpy(), reg), atol=1e-8)


def test_active_set_meets_the_lasso_conditions(spark, small):
    found = studies.fit_active_set(spark, small).toPandas()
    assert found["scans"].max() < 200 and len(found)
    w = np.zeros(200_001)
    w[found["feature_idx"]] = found["weight"]
    checked = studies.sparse_kkt_residual(spark, small, w, zero_below=1e-6)
    assert checked.count() == 200_001 and checked.agg(F.max("violation")).first()[0] < 1e-8


def test_standard_errors_equal_the_inverse_information(spark, small):
    got = studies.coefficient_table(spark, small).toPandas().sort_values("feature_idx")
    rows, a = clean(spark, small, "label")
    p = sigmoid(a @ got["weight"].to_numpy())
    assert np.abs(a.T @ (p - rows["target"])).max() / len(a) < 1e-8
    assert np.allclose(got["std_error"], np.sqrt(np.diag(np.linalg.inv((a * (p * (1 - p))[:, None]).T @ a))), rtol=1e-7)
    assert np.allclose(got["upper_95"] - got["lower_95"], 2 * 1.959964 * got["std_error"])


def test_every_account_has_its_own_minimiser(spark, small):
    rows, a = clean(spark, small, "label", "account_id")
    for block in (10_000, 30):  # without and with accounts that are spread over tasks
        got = studies.fit_per_account(spark, small, block=block).toPandas()
        assert len(got) == 9 * rows["account_id"].nunique() and got.drop_duplicates("account_id")["n_rows"].sum() == len(rows)
        for account in [*rows["account_id"].value_counts().index[:4], *rows["account_id"].unique()[-10:]]:
            own = (rows["account_id"] == account).to_numpy()
            want = ridge_logistic(a[own], rows["target"].to_numpy()[own], 0.1)
            assert np.allclose(got[got["account_id"] == account].sort_values("feature_idx")["weight"], want, atol=1e-7)


def test_groups_without_rows_and_null_groups(spark):
    rows = spark.createDataFrame([("a", 1.0, [1.0, 2.0]), (None, 0.0, [1.0, 1.0])], "g string, target double, features array<double>")
    assert {r["g"] for r in fit_per_group(rows, "g", 2, Logistic(), L2(), 0.1).collect()} == {"a"}
    assert fit_per_group(rows.limit(0), "g", 2, Logistic(), L2(), 0.1).count() == 0


def brute_auc(y, m):
    pos, neg = m[y == 1], m[y == 0]
    return (np.mean(pos[:, None] > neg) + np.mean(pos[:, None] == neg) / 2) if len(pos) and len(neg) else None


def test_backtest_uses_only_what_was_known(spark, small):
    got = {r["month"]: r for r in studies.backtest_monthly(spark, small).collect()}
    rows, a = clean(spark, small, "label", "observed_at")
    y, seen, known = rows["target"].to_numpy(), rows["observed_at"].dt.strftime("%Y-%m"), rows["ingested_at"].dt.strftime("%Y-%m")
    assert set(got) == {m for m in seen.unique() if (known < m).any()}
    for month, r in got.items():
        train, test = (known < month).to_numpy(), (seen == month).to_numpy()
        w = ridge_logistic(a[train], y[train], 0.01)
        margin = a[test] @ w
        assert (r["train_rows"], r["test_rows"]) == (train.sum(), test.sum())
        assert r["mean_loss"] == pytest.approx(np.mean(np.logaddexp(0, margin) - y[test] * margin), abs=1e-8)
        assert r["auc"] == pytest.approx(brute_auc(y[test], margin), abs=1e-9)


def test_auc_with_ties_and_a_missing_class(spark):
    rng = np.random.default_rng(1)
    rows = [(g, float(rng.integers(0, 2)) if g != 1 else 1.0, float(rng.integers(0, 9))) for g in (0, 1, 2) for _ in range(300)]
    got = {r["g"]: r["auc"] for r in exact_auc(spark.createDataFrame(
        [(g, y if g != 2 else float(i % 2), m) for i, (g, y, m) in enumerate(rows)], "g int, target double, margin double"), "g").collect()}
    held = np.array(rows)
    assert got[0] == pytest.approx(brute_auc(held[:300, 1], held[:300, 2])) and got[1] is None
    assert got[2] == pytest.approx(brute_auc(np.arange(600, 900) % 2, held[600:, 2]))


def test_moments_equal_the_full_fits_and_need_only_new_rows(spark, small, tmp_path):
    got = studies.fit_from_moments(spark, small).toPandas()
    last = got[got["month"] == got["month"].max()].sort_values("feature_idx")
    for name, job in (("ridge", jobs.fit_least_squares), ("lasso", jobs.fit_lasso_regression), ("bounded", jobs.fit_custom_penalty)):
        assert np.allclose(last[name], weights(job(spark, small)), atol=1e-5)
    rows = spark.createDataFrame([(m, float(i), [1.0, float(i * i % 7)]) for m in "ab" for i in range(9)], "m string, target double, features array<double>")
    path = str(tmp_path / "moments")
    add_moments(rows.where("m = 'a'"), F.col("m"), 2, path)
    both = add_moments(rows.where("m = 'b'"), F.col("m"), 2, path)  # the rows of the first month are gone
    again = add_moments(rows, F.col("m"), 2, path)
    assert both.count() == again.count() == 2
    w = [r[2] for r in fit_from_moments(again, 2, {"l2": (L2(), 0.1)})[2:]]
    assert np.allclose(w, fit_newton(Pass(rows, "dense", 2), LeastSquares(), L2(), 0.1).weights)


def test_penalty_choice_scores_each_row_by_the_model_without_its_fold(spark, small):
    got = {r["reg"]: r for r in studies.choose_penalty_strength(spark, small, regs=(0.02, 0.01)).collect()}
    rows = sp.sparse_training_table(Tables(spark, small).sparse_examples()).withColumnRenamed("label", "target")
    total = n = 0
    for fold in range(5):
        w = fit_newton(Pass(rows.where(F.pmod("example_id", F.lit(5)) != fold), "sparse", 200_001), Logistic(), L1(), 0.01).weights
        loss, _, k = Pass(rows.where(F.pmod("example_id", F.lit(5)) == fold), "sparse", 200_001).evaluate(w, Logistic())
        total, n = total + loss * k, n + k
    assert got[0.01]["heldout_loss"] == pytest.approx(total / n, abs=1e-9)
    assert [r["chosen"] for r in sorted(got.values(), key=lambda r: r["heldout_loss"])] == [True, False]


def test_feed_model_meets_its_conditions(spark, small):
    found = studies.fit_feed_choice(spark, small).toPandas().sort_values(["source", "feature_idx"])
    accounts = found.drop_duplicates("feature_idx").sort_values("feature_idx")
    assert accounts["account_id"][:9].isna().all() and accounts["account_id"][9:].is_monotonic_increasing
    w = np.concatenate([found[found["source"] == f]["weight"] for f in studies.FEEDS[1:]])
    rows = studies.feed_rows(Tables(spark, small).examples()).select(
        F.col("feed").cast("double").alias("target"), F.concat(F.expr("sequence(0, 8)"), F.array(F.col("place").cast("int") + 9)).alias("indices"),
        F.concat("features", F.array(F.lit(1.0))).alias("vals"))
    g = studies.sparse_class_gradient(rows, w, 5).orderBy("class_idx", "feature_idx").toPandas()["gradient"]
    assert np.abs(g + 0.01 * w).max() < 1e-8


def test_feed_spelling(spark):
    spelled = ["web", " WEB\t", "\uff57\uff45\uff42", "w\u00e9b", None, "", "App_iOS"]
    got = studies.feed_numbers(spark.createDataFrame([(i, s) for i, s in enumerate(spelled)], "i int, source string")).collect()
    assert {r["i"]: r["feed"] for r in got} == {0: 0, 1: 0, 2: 0, 6: 1}


def test_sparse_classes_equal_dense_ones(spark):
    rng = np.random.default_rng(2)
    a, y, w = rng.normal(size=(50, 6)) * (rng.random((50, 6)) < 0.5), rng.integers(0, 4, 50), rng.normal(size=18) * 300
    rows = spark.createDataFrame([(float(c), [int(i) for i in np.flatnonzero(v)], [float(x) for x in v[v != 0]]) for v, c in zip(a, y)],
                                 "target double, indices array<int>, vals array<double>")
    loss, g, _ = Pass(rows, "sparse", 6).evaluate(w, Multinomial(4))
    dense_loss, dense = Multinomial(4).batch(a, y.astype(float), w)
    assert np.isfinite(loss) and loss == pytest.approx(dense_loss / 50) and np.allclose(g, dense / 50)


def test_topic_gradient_has_a_row_for_each_class_and_position(spark, small):
    got = studies.sparse_multinomial_gradient(spark, small)
    assert got.count() == 3 * 200_001 and got.select("n_rows", "mean_loss").distinct().count() == 1


def test_scores_of_a_fresh_fit(spark, small):
    w = weights(jobs.fit_warm_start(spark, small))
    rows = {r["example_id"]: np.array(r["features"]) for r in jobs.with_intercept(spark, small).collect()}
    got = studies.score_examples_at_fit(spark, small).collect()
    assert len(got) == len(rows) and all(r["margin"] == pytest.approx(rows[r["example_id"]] @ w, abs=1e-9) for r in got)
    with pytest.raises(ValueError):
        studies.score_examples_at_fit(spark, small, "bad_reg")


def test_spend_workflow_is_optimal_in_both_units(spark, small):
    got = studies.fit_spend_workflow(spark, small).toPandas().sort_values("feature_idx")
    rows, a = clean(spark, small, "amount")
    w, y = got["weight"].to_numpy(), rows["target"].to_numpy()
    scaled = np.column_stack([a[:, 0], (a[:, 1:] - a[:, 1:].mean(0)) / a[:, 1:].std(0)])
    assert np.allclose(scaled @ w, a @ got["raw_weight"].to_numpy(), atol=1e-4)
    penalty = studies.HalfLasso(Tables(spark, small).catalog().penalized)
    gradient = scaled.T @ huber_rows(scaled @ w, y)[1] / len(y)
    assert np.allclose(w, penalty.prox(w - gradient, 1.0, 0.5), atol=1e-5)
