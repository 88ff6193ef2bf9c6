"""Further queries compared with independent DuckDB statements."""

from __future__ import annotations

import pytest

from orderlens.operators import customers, demand, expiry, retention
from orderlens.plans import jobs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name,module", [
    ("latest_customer_purchases", customers), ("apply_clearance_discounts", expiry),
    ("expiry_product_list", expiry), ("expiring_product_buyers", retention), ("retention_summary", retention),
    ("recommended_campaigns", retention), ("demand_trend_momentum", demand), ("short_series_forecast", demand),
    ("demand_lag_features", demand), ("customer_list_page", customers), ("expiry_dashboard", expiry),
    ("demand_baseline_backtest", demand),
])
def test_matches_sql(spark, small_dir, con, name, module):
    assert_same(getattr(jobs, name)(spark, small_dir), con, getattr(module, name.upper() + "_SQL"))
