"""The churn model: split, scaling, weights, forest, metrics, persistence and scoring laws."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from cartlens.operators import churn
from cartlens.plans import jobs


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return jobs.trained(spark, sf001)


def test_split_keeps_class_shares_and_ignores_partitioning(spark, sf001):
    labels = jobs.churn_labels(spark, sf001)
    a = churn.stratified_split(labels)
    b = churn.stratified_split(labels.repartition(3))
    assert sorted(a.select("customer_id", "part").collect()) == sorted(b.select("customer_id", "part").collect())
    n = labels.count()
    assert a.filter(F.col("part") == "test").count() == math.ceil(0.2 * n)
    for c, k in labels.groupBy("churn_label").count().collect():
        t = a.filter((F.col("part") == "test") & (F.col("churn_label") == c)).count()
        assert math.floor(0.2 * k) <= t <= math.ceil(0.2 * k)


def test_standardized_train_columns_have_mean_zero(spark, sf001):
    z = jobs.standardize_features(spark, sf001).filter(F.col("part") == "train")
    means = z.agg(*[F.avg(c) for c in ("z_recency", "z_frequency", "z_monetary", "z_deal_count")]).first()
    assert all(abs(m) < 1e-9 for m in means)


def test_class_weights_sum_to_n_over_k(spark, sf001):
    w = jobs.balanced_class_weights(spark, sf001)
    n = w.count()
    for _, total in w.groupBy("churn_label").agg(F.sum("weight")).collect():
        assert abs(total - n / 2) < 1e-6


def test_classification_report_matches_counts(spark, sf001):
    labels = jobs.churn_labels(spark, sf001)
    scored = churn.stand_in_scores(labels).collect()
    report = {r.label: r for r in jobs.classification_report(spark, sf001).collect()}
    for c in (0, 1):
        tp = sum(1 for r in scored if r.churn_label == c and r.prediction == c)
        pred = sum(1 for r in scored if r.prediction == c)
        true = sum(1 for r in scored if r.churn_label == c)
        assert report[str(c)].support == true
        assert report[str(c)].precision == pytest.approx(tp / pred if pred else 0.0)
        assert report[str(c)].recall == pytest.approx(tp / true if true else 0.0)
    assert report["macro avg"].support == len(scored)


def test_training_meets_the_floors(trained):
    metrics = trained[1].first()
    assert metrics.accuracy >= 98 and metrics.roc_auc >= 0.99 and metrics.cv_mean >= 0.99
    assert metrics.n_test == math.ceil(0.2 * (metrics.n_train + metrics.n_test))


def test_folds_are_stratified_and_separate(trained):
    folds = trained[3].collect()
    assert [r.fold for r in folds] == [1, 2, 3, 4, 5]
    assert all(r.auc >= 0.99 for r in folds)
    sizes = [r.rows for r in folds]
    assert max(sizes) - min(sizes) <= 2


def test_importance_sums_to_one_and_recency_leads(spark, sf001, trained):
    rows = jobs.feature_importance(spark, sf001).collect()
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9
    assert rows[0].feature == "recency"


def test_reload_scores_identically(spark, sf001, trained):
    rows = jobs.churn_model_reload(spark, sf001).collect()
    assert rows and all(r.p_before == r.p_after for r in rows)


def test_missing_model_is_an_error(spark):
    with pytest.raises(Exception):
        churn.load_model(tempfile.mkdtemp(prefix="run-") + "/absent")


def test_whatif_laws(spark, sf001, trained):
    out = jobs.score_whatif(spark, sf001)
    requests = jobs.read_table(spark, sf001, "whatif_requests")
    assert out.count() == requests.count()
    rows = out.join(requests, "request_id").collect()
    for r in rows:
        if not r.valid:
            assert r.churn_probability is None and r.churn_label is None
        else:
            assert 0 <= r.churn_probability <= 1
    old = [r for r in rows if r.valid and r.recency > 120]
    young = [r for r in rows if r.valid and r.recency < 60]
    assert sum(r.churn_label for r in old) >= 0.9 * len(old)
    assert sum(1 - r.churn_label for r in young) >= 0.9 * len(young)


def test_scoring_run_laws(spark, sf001, trained):
    rows = jobs.churn_scoring_run(spark, sf001).collect()
    assert len(rows) == jobs.scoring_features(spark, sf001).count()
    churned = [r for r in rows if r.recency > 90]
    kept = [r for r in rows if r.recency <= 90]
    assert sum(r.churn_label for r in churned) >= 0.95 * len(churned)
    assert sum(1 - r.churn_label for r in kept) >= 0.95 * len(kept)
    for r in rows:
        tier = "High" if r.churn_probability > 0.7 else "Medium" if r.churn_probability > 0.4 else "Low"
        assert r.risk_category == tier


def test_model_selection_chooses_one(spark, sf001, trained):
    rows = jobs.select_churn_model(spark, sf001).collect()
    assert sum(r.chosen for r in rows) == 1
    assert all(r.cv_f1 > 0.9 for r in rows)
