"""Serving queries over fallback-scored customers, against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import customers, evaluation
from orderlens.plans import jobs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name,module", [
    ("executive_summary", customers), ("segment_summary", customers), ("revenue_risk_breakdown", customers),
    ("priority_matrix", customers), ("segment_profile", customers), ("churn_by_recency_bin", customers),
    ("repeat_buyer_split", customers), ("classifier_metrics", evaluation), ("regression_metrics", evaluation),
    ("top_k_business_metrics", evaluation), ("misclassification_by_frequency", evaluation),
    ("spend_lorenz_curve", evaluation), ("rfm_percentile_ranks", evaluation),
])
def test_matches_sql(spark, small_dir, con, name, module):
    assert_same(getattr(jobs, name)(spark, small_dir), con, getattr(module, name.upper() + "_SQL"))


def test_leakage_audit_clean(spark, small_dir):
    rows = jobs.leakage_audit(spark, small_dir).collect()
    assert len(rows) == 7
    assert all(r.violations == 0 for r in rows), rows


def test_correlation_symmetric(spark, small_dir):
    m = {(r.feature_a, r.feature_b): r.correlation for r in jobs.feature_correlation_matrix(spark, small_dir).collect()}
    assert len(m) == 26 * 26
    for (a, b), v in m.items():
        if v is not None:
            assert m[(b, a)] == pytest.approx(v)
            assert -1.0000001 <= v <= 1.0000001
    assert m[("monetary", "monetary")] == 1.0


def test_histograms_complete(spark, small_dir):
    h = jobs.value_histograms(spark, small_dir)
    assert h.count() == 5 * 2 * 20
    totals = {(r.variable, r.scale): r.c for r in h.groupBy("variable", "scale").agg(F.sum("count").alias("c")).collect()}
    assert totals[("price", "linear")] == totals[("price", "log")]


def test_future_revenue_distribution(spark, small_dir):
    rows = jobs.future_revenue_distribution(spark, small_dir).collect()
    assert len(rows) == 3
    for r in rows:
        assert 0 <= r.top1_share <= r.top5_share <= 100.0000001


def test_latest_purchases(spark, small_dir):
    out = jobs.latest_customer_purchases(spark, small_dir)
    assert out.groupBy("customer_id").agg(F.max("rank").alias("m")).where("m > 10").count() == 0


def test_page(spark, small_dir):
    scores = jobs.customer_scores(spark, small_dir)
    p1 = customers.customer_list_page(scores, page=1, limit=5).collect()
    p2 = customers.customer_list_page(scores, page=2, limit=5).collect()
    assert [r.position for r in p1] == [1, 2, 3, 4, 5]
    assert [r.position for r in p2] == [6, 7, 8, 9, 10]
    assert p1[-1].revenue_at_risk >= p2[0].revenue_at_risk
    assert p1[0].total == scores.count()


def test_future_revenue_distribution_brute_force(spark, small_dir):
    import math

    import numpy as np
    multi = jobs.build_multi_cutoff_features(spark, small_dir).collect()
    rows = {r.cutoff: r for r in jobs.future_revenue_distribution(spark, small_dir).collect()}
    for cutoff, r in rows.items():
        ys = [m.future_revenue_90d for m in multi if m.cutoff == cutoff]
        ys_desc = sorted(ys, reverse=True)
        n = len(ys)
        assert r.customers == n
        assert r.median == pytest.approx(float(np.percentile(ys, 50)))
        assert r.p95 == pytest.approx(float(np.percentile(ys, 95)))
        assert r.p99 == pytest.approx(float(np.percentile(ys, 99)))
        total = sum(ys)
        k1, k5 = math.ceil(n * 0.01), math.ceil(n * 0.05)
        if total:
            assert r.top1_share == pytest.approx(sum(ys_desc[:k1]) / total * 100)
            assert r.top5_share == pytest.approx(sum(ys_desc[:k5]) / total * 100)
