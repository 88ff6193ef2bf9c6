"""Demand series, forecasts, trend rules, price profiles, elasticity and optimisation."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import demand
from orderlens.operators.cleaning import with_clean
from orderlens.plans import jobs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_series_matches_sql(spark, small_dir, con):
    assert_same(jobs.daily_demand_series(spark, small_dir), con, with_clean(demand.DAILY_DEMAND_SERIES_SQL_BODY))


def test_series_gap_free(spark, small_dir):
    s = jobs.daily_demand_series(spark, small_dir)
    spans = s.groupBy("stock_code").agg(F.count("*").alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi"))
    assert spans.where(F.datediff("hi", "lo") + 1 != F.col("n")).count() == 0
    assert s.where(F.col("price").isNull()).count() == 0


def test_lag_features_first_rows(spark, small_dir):
    f = jobs.demand_lag_features(spark, small_dir)
    first = f.groupBy("stock_code").agg(F.min("day").alias("day")).join(f, ["stock_code", "day"])
    assert first.where(F.col("lag_1").isNotNull() | F.col("roll_mean_7").isNotNull()).count() == 0


def _series(spark, values, code="P"):
    start = dt.date(2024, 1, 1)
    rows = [(code, start + dt.timedelta(days=i), int(v), 1.0, 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "stock_code string, day date, units long, price double, orders long")


@pytest.mark.parametrize("values,pct,direction", [
    ([10] * 7 + [15] * 16 + [20] * 7, 100.0, "Rising"),
    ([25] * 7 + [20] * 16 + [15] * 7, -40.0, "Falling"),
    ([20] * 30, 0.0, "Stable"),
    ([0] * 30, 0.0, "Stable"),
    ([10, 15, 5], -50.0, "Falling"),
])
def test_trend_rule(spark, values, pct, direction):
    r = demand.demand_trend_momentum(_series(spark, values)).first()
    assert r.pct_change == pytest.approx(pct) and r.direction == direction


def test_forecast_on_synthetic_series(spark):
    # Made-up daily demand: a weekly pattern around 20 units for 180 days.
    rng = np.random.default_rng(42)
    values = [max(0, int(20 + 5 * (i % 7 >= 5) + rng.normal(0, 2))) for i in range(180)]
    s = _series(spark, values)
    feats = demand.demand_lag_features(s)
    fc = demand.demand_forecast_30d(feats, s).collect()
    assert len(fc) == 30
    assert [r.step for r in sorted(fc, key=lambda r: r.step)] == list(range(1, 31))
    assert all(r.lower <= r.units <= r.upper for r in fc)
    assert 10 < np.mean([r.units for r in fc]) < 35
    bt = demand.demand_baseline_backtest(feats).first()
    assert bt.validation_days == 30 and bt.n_days == 180
    short = demand.short_series_forecast(s).collect()
    assert len(short) == 30


def test_forecast_stays_within_the_highest_demand_so_far(spark):
    # Made-up daily demand that doubles every week, which a linear model carries on.
    s = _series(spark, [int(1.1 ** i) for i in range(120)])
    fc = demand.demand_forecast_30d(demand.demand_lag_features(s), s).collect()
    assert len(fc) == 30
    assert 0 < max(r.units for r in fc) <= int(1.1 ** 119)


def test_demand_reports_run(spark, small_dir):
    lst = jobs.product_demand_list(spark, small_dir).collect()
    assert 0 < len(lst) <= 50
    summ = jobs.demand_summary(spark, small_dir).first()
    assert summ.rising + summ.falling + summ.stable == summ.products
    det = jobs.product_demand_detail(spark, small_dir)
    assert det.where("kind = 'forecast'").groupBy("stock_code").count().where("count != 30").count() == 0


def test_fit_needs_no_column_per_product_of_features(spark, small_dir):
    series = jobs.demand_series(spark, small_dir)
    plan = demand.fit_ridge_per_product(demand.demand_lag_features(series))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("sum(") < len(demand.FEATURES)
