"""Spark ML churn, spend and segment models: laws the results must obey."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import modelling
from orderlens.plans import jobs


@pytest.fixture(scope="module")
def feats(spark, mid_dir):
    return jobs.customer_features(spark, mid_dir).cache()


def test_churn_candidates(feats):
    metrics, best, _ = modelling.train_churn_model(feats)
    rows = {r.model: r for r in metrics.collect()}
    assert set(rows) == set(modelling.CHURN_MODELS)
    assert len({r.test_rows for r in rows.values()}) == 1
    assert sum(r.is_best for r in rows.values()) == 1
    assert rows["dummy"].roc_auc == pytest.approx(0.5)
    for r in rows.values():
        assert r.tp + r.fp + r.tn + r.fn == r.test_rows
        assert 0 <= r.roc_auc <= 1 and 0 <= r.brier <= 1
    assert max(r.roc_auc for r in rows.values()) > 0.5


def test_spend_candidates(feats):
    metrics, _, _ = modelling.train_spend_model(feats)
    rows = {r.model: r for r in metrics.collect()}
    assert set(rows) == set(modelling.SPEND_MODELS)
    for r in rows.values():
        assert r.rmse >= r.mae >= 0
    assert rows["mean_baseline"].r2 <= 1e-6
    assert sum(r.is_best for r in rows.values()) == 1


def test_segments(feats):
    segs, _, _ = modelling.segment_customers(feats)
    assert segs.count() == feats.count()
    named = segs.join(feats, "customer_id").groupBy("segment_name").agg(F.avg("monetary").alias("m")).collect()
    order = {n: i for i, n in enumerate(["Top VIP Customers", "At-Risk VIP Customers", "Active Customers",
                                         "Inactive / Dormant Customers"])}
    ranked = sorted(named, key=lambda r: order[r.segment_name])
    assert [r.m for r in ranked] == sorted([r.m for r in ranked], reverse=True)


def test_importance_and_pca(spark, small_dir):
    imp = jobs.feature_importance_report(spark, small_dir).collect()
    assert 0 < len(imp) <= 15 and all(r.importance >= 0 for r in imp)
    pca = jobs.rfm_pca_projection(spark, small_dir).first()
    assert pca.explained_1 >= pca.explained_2 and pca.explained_1 + pca.explained_2 <= 1.0000001


def test_stratified_split_takes_the_same_share_of_each_class(spark):
    from orderlens.operators import modelling

    rows = [(i, int(i % 10 == 0)) for i in range(1000)]
    train, test = modelling.split(spark.createDataFrame(rows, "customer_id long, churn_label int"), label="churn_label")
    assert {r.churn_label: r["count"] for r in test.groupBy("churn_label").count().collect()} == {0: 180, 1: 20}
    assert train.columns == ["customer_id", "churn_label"] and train.count() == 800
