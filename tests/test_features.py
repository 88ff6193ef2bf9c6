"""Customer features, multi-cutoff features and fallback scores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning, features, scoring
from orderlens.plans import jobs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_features_match_sql(spark, small_dir, con):
    n = assert_same(jobs.build_customer_features(spark, small_dir), con,
                    features.BUILD_CUSTOMER_FEATURES_SQL)
    assert n > 0


def test_scores_match_sql(spark, small_dir, con):
    assert_same(jobs.customer_risk_scores(spark, small_dir), con, scoring.CUSTOMER_RISK_SCORES_SQL)


def test_multi_cutoff_equals_single_runs(spark, small_dir):
    clean = jobs.clean_lines(spark, small_dir)
    multi = features.build_multi_cutoff_features(clean)
    for c in features.DEFAULT_CUTOFFS:
        single = features.build_customer_features(clean, cutoff=c)
        part = multi.where(F.col("cutoff") == F.lit(c).cast("timestamp_ntz")).drop("cutoff")
        assert part.count() == single.count()
        assert part.exceptAll(single).count() == 0
    counts = [r["count"] for r in multi.groupBy("cutoff").count().orderBy("cutoff").collect()]
    assert counts == sorted(counts)


LINE_SCHEMA = ("invoice string, stock_code string, description string, quantity int, "
               "invoice_date string, price double, customer_id long, country string")


def test_feature_values_by_hand(spark):
    # Made-up lines for two customers around a 2024-09-10 cutoff.
    rows = [
        ("1", "A", "a", 2, "2024-05-01 10:00:00", 5.0, 1, "UK"),
        ("2", "B", "b", 1, "2024-08-01 12:00:00", 10.0, 1, "France"),
        ("2", "A", "a", 3, "2024-08-01 12:00:00", 5.0, 1, "France"),
        ("3", "A", "a", 1, "2024-09-09 13:00:00", 5.0, 1, "France"),
        ("C4", "A", "a", -1, "2024-09-01 00:00:00", 5.0, 1, "UK"),
        ("5", "A", "a", 4, "2024-10-01 00:00:00", 5.0, 1, "UK"),
        ("C6", "B", "b", -2, "2024-06-01 00:00:00", 10.0, 2, "Spain"),
        ("7", "B", "b", 2, "2024-12-20 00:00:00", 10.0, 2, "Spain"),
    ]
    clean = cleaning.clean_transactions(spark.createDataFrame(rows, LINE_SCHEMA))
    out = {r.customer_id: r for r in features.build_customer_features(clean).collect()}
    assert set(out) == {"1", "2"}
    a = out["1"]
    assert a.frequency == 3 and a.total_items == 7
    assert a.monetary == pytest.approx(40.0)
    assert a.recency == 0                      # 2024-09-09 13:00 -> cutoff is 11 hours
    assert a.customer_lifetime_days == 131
    assert a.days_since_first_purchase == 131
    assert a.max_days_between_orders == pytest.approx((dt.datetime(2024, 8, 1, 12) - dt.datetime(2024, 5, 1, 10)).total_seconds() / 86400)
    assert a.avg_days_between_orders == pytest.approx((dt.datetime(2024, 9, 9, 13) - dt.datetime(2024, 5, 1, 10)).total_seconds() / 86400 / 2)
    assert a.country == "France"
    assert a.cancellation_count == 1 and a.cancellation_rate == pytest.approx(0.25)
    assert a.recent_spend_90d == pytest.approx(30.0) and a.historical_spend_prior == pytest.approx(10.0)
    assert a.future_orders_90d == 1 and a.churn_label == 0
    b = out["2"]
    assert b.frequency == 0 and b.cancellation_rate == 1.0 and b.country == "Spain"
    assert b.recency == 101 and b.churn_label == 1 and b.future_revenue_90d == 0.0


def test_risk_explanation_rules(spark):
    # Made-up feature rows: an inactive one-order customer and a loyal one.
    feats = spark.createDataFrame(
        [("1", 200, 1, 0.0, 0.5, 3), ("2", 5, 12, 1.5, 0.0, 25)],
        "customer_id string, recency long, frequency long, spend_trend double, cancellation_rate double, "
        "unique_products long")
    scores = spark.createDataFrame([("1", 0.9, "High Risk"), ("2", 0.1, "Low Risk")],
                                   "customer_id string, churn_probability double, risk_level string")
    out = {r.customer_id: r for r in scoring.customer_risk_explanation(feats, scores).collect()}
    assert [d.feature_name for d in out["1"].top_risk_drivers] == [
        "Long pause", "Few orders", "Falling spend"]
    assert out["1"].protective_factors == []
    assert [d.feature_name for d in out["2"].protective_factors] == [
        "Bought lately", "Regular buyer", "Steady spend"]
    assert out["2"].top_risk_drivers == []
